"""Operations reports over the platform's orders and piles.

Every report is one or two aggregates keyed by a small dimension (a day, a
station, a status), so partial aggregation runs before any shuffle and only
per-group partial sums move between executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltgrid.functions.numeric import attach_row

from voltgrid.functions.numeric import safe_ratio
from voltgrid.operators.ranking import top_per_group
from voltgrid.sources.tables import active_status

PILE_STATUSES = ("AVAILABLE", "RESERVED", "CHARGING", "FAULT", "OFFLINE", "RESTARTING")


def completed(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("status") == "COMPLETED") & F.col("paid_at").isNotNull())


def revenue_summary(orders: DataFrame, as_of: Column) -> DataFrame:
    """Today, month-to-date (through today) and all-time revenue in fen."""
    day = F.to_date(F.col("paid_at"))
    today = F.to_date(as_of)
    month_start = F.trunc(today, "month")
    done = completed(orders)
    return done.agg(
        F.sum(F.when(day == today, F.col("amount_fen")).otherwise(0)).alias("today_fen"),
        F.sum(F.when((day >= month_start) & (day <= today), F.col("amount_fen")).otherwise(0)).alias("month_fen"),
        F.sum("amount_fen").alias("total_fen"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("today_fen", "month_fen", "total_fen")])


def revenue_trend(orders: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Revenue, energy and completed orders per paid day for the last ``days`` days, zeros included."""
    today = F.to_date(as_of)
    recent = (F.col("paid_at") >= F.date_sub(today, days - 1).cast("timestamp_ntz")) & (
        F.col("paid_at") < F.date_add(today, 1).cast("timestamp_ntz"))
    return trend_of_days(daily_totals(orders.where(recent)), as_of, days)


def daily_totals(orders: DataFrame, *keys: str) -> DataFrame:
    """Revenue, energy and number of completed orders per paid day (null where it is missing) and ``keys``."""
    return orders.where(F.col("status") == "COMPLETED").groupBy(*keys, F.to_date("paid_at").alias("day")).agg(
        F.sum("amount_fen").alias("revenue_fen"), F.sum("energy_kwh").alias("energy_kwh"),
        F.count(F.lit(1)).alias("orders"))


def trend_of_days(daily: DataFrame, as_of: Column, days: int) -> DataFrame:
    """The last ``days`` days of ``daily_totals``, zeros included."""
    today = F.to_date(as_of)
    spine = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(today, days - 1), today)).alias("day"))
    return spine.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("revenue_fen"), F.lit(0)).cast("bigint").alias("revenue_fen"),
        (F.coalesce(F.col("revenue_fen"), F.lit(0)) / 100.0).alias("revenue_yuan"),
        F.coalesce(F.col("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
    ).orderBy("day")


def pile_status_summary(piles: DataFrame) -> DataFrame:
    """Count and share of the six statuses in fixed order, zeros included."""
    counts = piles.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("status") == s).alias(s) for s in PILE_STATUSES],
    )
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(s).alias("status"),
                              F.col(s).alias("pile_count")) for i, s in enumerate(PILE_STATUSES)])
    return counts.select("total", F.inline(rows)).select(
        F.col("position").cast("int"), "status", F.col("pile_count").cast("bigint"),
        safe_ratio(F.col("pile_count"), F.col("total")).alias("share"),
    )


def dashboard_summary(orders: DataFrame, piles: DataFrame, as_of: Column) -> DataFrame:
    """One row: today's energy and revenue, all-time completed orders, pile occupancy."""
    today = F.to_date(as_of)
    order_part = orders.agg(
        F.sum(F.when((F.col("status") == "COMPLETED") & (F.to_date("paid_at") == today), F.col("energy_kwh"))
              ).alias("today_energy_kwh"),
        F.sum(F.when((F.col("status") == "COMPLETED") & (F.to_date("paid_at") == today), F.col("amount_fen"))
              ).alias("today_revenue_fen"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed_orders"),
    )
    return _with_occupancy(order_part, piles)


def summary_of_days(daily: DataFrame, piles: DataFrame, as_of: Column) -> DataFrame:
    """``dashboard_summary`` from ``daily_totals``."""
    today = F.col("day") == F.to_date(as_of)
    return _with_occupancy(daily.agg(
        F.sum(F.when(today, F.col("energy_kwh"))).alias("today_energy_kwh"),
        F.sum(F.when(today, F.col("revenue_fen"))).alias("today_revenue_fen"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("completed_orders")), piles)


def _with_occupancy(order_part: DataFrame, piles: DataFrame) -> DataFrame:
    pile_part = piles.agg(
        F.count_if(F.col("status").isin("RESERVED", "CHARGING")).alias("occupied_piles"),
        F.count(F.lit(1)).alias("total_piles"),
    )
    return attach_row(order_part, pile_part).select(
        F.coalesce(F.col("today_energy_kwh"), F.lit(0.0)).alias("today_energy_kwh"),
        F.coalesce(F.col("today_revenue_fen"), F.lit(0)).cast("bigint").alias("today_revenue_fen"),
        F.col("completed_orders").cast("bigint"),
        F.col("occupied_piles").cast("bigint"),
        F.col("total_piles").cast("bigint"),
        safe_ratio(F.col("occupied_piles"), F.col("total_piles")).alias("occupancy_ratio"),
    )


def pile_usage(orders: DataFrame, piles: DataFrame) -> DataFrame:
    """Count, minutes and energy per pile over stopped orders; zeros for idle piles."""
    stopped = orders.where(F.col("status").isin("COMPLETED", "PENDING_PAYMENT")).groupBy("pile_id").agg(
        F.count(F.lit(1)).alias("charge_count"), F.sum("charge_minutes").alias("charge_minutes"),
        F.sum("energy_kwh").alias("energy_kwh"))
    return piles.select(F.col("id").alias("pile_id"), "station_id").join(stopped, "pile_id", "left").select(
        "pile_id", "station_id",
        F.coalesce(F.col("charge_count"), F.lit(0)).cast("bigint").alias("charge_count"),
        F.coalesce(F.col("charge_minutes"), F.lit(0)).cast("bigint").alias("charge_minutes"),
        F.coalesce(F.col("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
    )


def district_revenue_daily(orders: DataFrame, stations: DataFrame) -> DataFrame:
    """Completed revenue, energy, orders and paying users per district and paid day."""
    done = completed(orders).join(stations.select(F.col("id").alias("station_id"), "district"), "station_id", "left")
    return done.groupBy("district", F.to_date("paid_at").alias("day")).agg(
        F.sum("amount_fen").cast("bigint").alias("revenue_fen"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )


def top_stations_by_energy(orders: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Per paid month, the ``k`` stations with the most delivered energy."""
    monthly = orders.where(F.col("status") == "COMPLETED").where(F.col("paid_at").isNotNull()).groupBy(
        F.trunc(F.to_date("paid_at"), "month").alias("month"), "station_id").agg(
        F.sum("energy_kwh").alias("energy_kwh"), F.sum("amount_fen").cast("bigint").alias("revenue_fen"),
        F.count(F.lit(1)).alias("orders"))
    ranked = top_per_group(monthly, ["month"], [F.col("energy_kwh").desc(), F.col("revenue_fen").desc(),
                                                F.col("station_id").asc()], k)
    return ranked.join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")),
                       "station_id", "left").select(
        "month", "rank", "station_id", "station_name", "energy_kwh", "revenue_fen", "orders")


def user_spend_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Lifetime spend per user over completed orders, plus the number of active orders."""
    done = F.col("status") == "COMPLETED"
    per_user = orders.groupBy("user_id").agg(
        F.count_if(done).alias("orders"),
        F.sum(F.when(done, F.col("amount_fen"))).alias("amount_fen"),
        F.sum(F.when(done, F.col("energy_kwh"))).alias("energy_kwh"),
        F.count_if(done & F.col("coupon_id").isNotNull()).alias("coupon_orders"),
        F.min(F.when(done, F.col("paid_at"))).alias("first_paid_at"),
        F.max(F.when(done, F.col("paid_at"))).alias("last_paid_at"),
        F.count_if(active_status(F.col("status"))).alias("active_orders"),
    )
    return users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("amount_fen"), F.lit(0)).cast("bigint").alias("amount_fen"),
        F.coalesce(F.col("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
        F.coalesce(F.col("coupon_orders"), F.lit(0)).cast("bigint").alias("coupon_orders"),
        "first_paid_at", "last_paid_at",
        F.coalesce(F.col("active_orders"), F.lit(0)).cast("bigint").alias("active_orders"),
    )


def distinct_users_per_station(orders: DataFrame) -> DataFrame:
    """Orders and distinct users per station and month of creation.

    Distinct users are counted exactly in two aggregation steps (first by
    station, month and user, then by station and month). Both steps combine
    map-side, so a heavy user's many orders collapse to one row per task
    before the shuffle; no group is ever materialised as a set.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    per_user = orders.groupBy("station_id", month.alias("month"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("station_id", "month").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count(F.lit(1)).cast("bigint").alias("users"))


def order_funnel_daily(events: DataFrame) -> DataFrame:
    """Distinct orders per UTC day with at least one event of each action."""
    actions = {"created": "CREATE", "started": "START", "stopped": "STOP", "settled": "SETTLE",
               "cancelled": "CANCEL"}
    day_orders = events.groupBy(F.to_date("ts").alias("day"), "order_id").agg(
        *[F.max(F.when(F.col("action") == a, 1).otherwise(0)).alias(name) for name, a in actions.items()])
    return day_orders.groupBy("day").agg(*[F.sum(name).cast("bigint").alias(name) for name in actions])


# Results stated in SQL (DuckDB, tables as views under their names) stating what the reports return.
REVENUE_SUMMARY_SQL = """
SELECT CAST(COALESCE(SUM(CASE WHEN CAST(paid_at AS DATE) = DATE '2025-04-30' THEN amount_fen END), 0) AS BIGINT) AS today_fen,
       CAST(COALESCE(SUM(CASE WHEN CAST(paid_at AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
                              THEN amount_fen END), 0) AS BIGINT) AS month_fen,
       CAST(COALESCE(SUM(amount_fen), 0) AS BIGINT) AS total_fen
FROM charging_order WHERE status = 'COMPLETED' AND paid_at IS NOT NULL
"""

REVENUE_TREND_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-04-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
paid AS (SELECT CAST(paid_at AS DATE) AS day, SUM(amount_fen) AS fen, SUM(energy_kwh) AS kwh, COUNT(*) AS n
         FROM charging_order WHERE status = 'COMPLETED' AND paid_at IS NOT NULL GROUP BY 1)
SELECT days.day, CAST(COALESCE(fen, 0) AS BIGINT) AS revenue_fen, COALESCE(fen, 0) / 100.0 AS revenue_yuan,
       COALESCE(kwh, 0.0) AS energy_kwh, CAST(COALESCE(n, 0) AS BIGINT) AS orders
FROM days LEFT JOIN paid USING (day) ORDER BY days.day
"""

PILE_STATUS_SUMMARY_SQL = """
WITH s(position, status) AS (VALUES (1, 'AVAILABLE'), (2, 'RESERVED'), (3, 'CHARGING'), (4, 'FAULT'), (5, 'OFFLINE'),
                                    (6, 'RESTARTING')),
t AS (SELECT COUNT(*) AS total FROM charge_pile)
SELECT s.position, s.status, CAST(COUNT(p.id) AS BIGINT) AS pile_count,
       CASE WHEN MAX(t.total) = 0 THEN 0.0 ELSE COUNT(p.id) * 1.0 / MAX(t.total) END AS share
FROM s CROSS JOIN t LEFT JOIN charge_pile p ON p.status = s.status GROUP BY s.position, s.status ORDER BY s.position
"""

DASHBOARD_SUMMARY_SQL = """
WITH o AS (SELECT COALESCE(SUM(CASE WHEN status = 'COMPLETED' AND CAST(paid_at AS DATE) = DATE '2025-04-30'
                                    THEN energy_kwh END), 0.0) AS today_energy_kwh,
                  CAST(COALESCE(SUM(CASE WHEN status = 'COMPLETED' AND CAST(paid_at AS DATE) = DATE '2025-04-30'
                                         THEN amount_fen END), 0) AS BIGINT) AS today_revenue_fen,
                  CAST(COUNT(*) FILTER (WHERE status = 'COMPLETED') AS BIGINT) AS completed_orders
           FROM charging_order),
p AS (SELECT CAST(COUNT(*) FILTER (WHERE status IN ('RESERVED', 'CHARGING')) AS BIGINT) AS occupied_piles,
             CAST(COUNT(*) AS BIGINT) AS total_piles FROM charge_pile)
SELECT o.*, p.*, CASE WHEN total_piles = 0 THEN 0.0 ELSE occupied_piles * 1.0 / total_piles END AS occupancy_ratio
FROM o, p
"""

PILE_USAGE_SQL = """
SELECT p.id AS pile_id, p.station_id, CAST(COUNT(o.id) AS BIGINT) AS charge_count,
       CAST(COALESCE(SUM(o.charge_minutes), 0) AS BIGINT) AS charge_minutes, COALESCE(SUM(o.energy_kwh), 0.0) AS energy_kwh
FROM charge_pile p LEFT JOIN charging_order o ON o.pile_id = p.id AND o.status IN ('COMPLETED', 'PENDING_PAYMENT')
GROUP BY p.id, p.station_id
"""

USER_SPEND_SUMMARY_SQL = """
SELECT u.id AS user_id,
       CAST(COUNT(o.id) FILTER (WHERE o.status = 'COMPLETED') AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.amount_fen) FILTER (WHERE o.status = 'COMPLETED'), 0) AS BIGINT) AS amount_fen,
       COALESCE(SUM(o.energy_kwh) FILTER (WHERE o.status = 'COMPLETED'), 0.0) AS energy_kwh,
       CAST(COUNT(o.id) FILTER (WHERE o.status = 'COMPLETED' AND o.coupon_id IS NOT NULL) AS BIGINT) AS coupon_orders,
       MIN(o.paid_at) FILTER (WHERE o.status = 'COMPLETED') AS first_paid_at,
       MAX(o.paid_at) FILTER (WHERE o.status = 'COMPLETED') AS last_paid_at,
       CAST(COUNT(o.id) FILTER (WHERE o.status IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT')) AS BIGINT) AS active_orders
FROM app_user u LEFT JOIN charging_order o ON o.user_id = u.id GROUP BY u.id
"""

DISTRICT_REVENUE_DAILY_SQL = """
SELECT s.district, CAST(o.paid_at AS DATE) AS day, CAST(SUM(o.amount_fen) AS BIGINT) AS revenue_fen,
       SUM(o.energy_kwh) AS energy_kwh, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS users
FROM charging_order o LEFT JOIN charge_station s ON s.id = o.station_id
WHERE o.status = 'COMPLETED' AND o.paid_at IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_USERS_PER_STATION_SQL = """
SELECT station_id, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM charging_order GROUP BY 1, 2
"""

ORDER_FUNNEL_DAILY_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM order_event)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE action = 'CREATE') AS BIGINT) AS created,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE action = 'START') AS BIGINT) AS started,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE action = 'STOP') AS BIGINT) AS stopped,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE action = 'SETTLE') AS BIGINT) AS settled,
       CAST(COUNT(DISTINCT order_id) FILTER (WHERE action = 'CANCEL') AS BIGINT) AS cancelled
FROM e GROUP BY 1
"""

TOP_STATIONS_BY_ENERGY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, station_id, SUM(energy_kwh) AS energy_kwh,
                  CAST(SUM(amount_fen) AS BIGINT) AS revenue_fen, CAST(COUNT(*) AS BIGINT) AS orders
           FROM charging_order WHERE status = 'COMPLETED' AND paid_at IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY energy_kwh DESC, revenue_fen DESC, station_id)
                     AS INTEGER) AS rank FROM m)
SELECT r.month, r.rank, r.station_id, s.name AS station_name, r.energy_kwh, r.revenue_fen, r.orders
FROM r LEFT JOIN charge_station s ON s.id = r.station_id WHERE r.rank <= 10
"""


def sanitize_trend(feed: DataFrame) -> DataFrame:
    """Lenient dashboard view of a revenue trend feed given as text.

    ``feed`` has ``day``, ``revenue_fen``, ``energy_kwh`` and ``orders`` as
    text. Rows whose date or any number does not parse are dropped; yuan is
    added.
    """
    typed = feed.select(
        F.try_to_timestamp(F.col("day").cast("string"), F.lit("yyyy-MM-dd")).cast("date").alias("day"),
        F.col("revenue_fen").cast("string").try_cast("bigint").alias("revenue_fen"),
        F.col("energy_kwh").cast("string").try_cast("double").alias("energy_kwh"),
        F.col("orders").cast("string").try_cast("bigint").alias("orders"))
    ok = F.col("day").isNotNull() & F.col("revenue_fen").isNotNull() & F.col("orders").isNotNull() & \
        F.col("energy_kwh").isNotNull() & ~F.isnan("energy_kwh")
    return typed.where(ok).withColumn("revenue_yuan", F.col("revenue_fen") / 100.0)
