"""Account changes derived from the account event log.

Favourite toggles flip a pair, so the current set is the parity of valid
toggles per pair: an associative count, no ordered fold. Logins and renames
keep the latest valid event per key (``max_by``, combined map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.numeric import attach_row

from voltgrid.functions.clock import BUSINESS_ZONE, wall_clock
from voltgrid.functions.text import strip_space
from voltgrid.operators.ranking import position_within
from voltgrid.sources.tables import active_status

PHONE_PATTERN = r"^1[0-9]{10}$"
# Default nickname of a self-registered user: this prefix plus the phone's last four digits.
NEW_USER_PREFIX = "用户"
NICKNAME_MIN, NICKNAME_MAX = 2, 20


def favorite_toggles(events: DataFrame, users: DataFrame, stations: DataFrame) -> DataFrame:
    """Current favourites: pairs with an odd number of valid toggles, time of the last one."""
    toggles = events.where(F.col("action") == "FAVORITE_TOGGLE")
    normal = users.where(F.col("status") == "NORMAL").select(F.col("id").alias("user_id"))
    known = stations.select(F.col("id").alias("station_id"))
    valid = toggles.join(normal, "user_id", "left_semi").join(known, "station_id", "left_semi")
    pairs = valid.groupBy("user_id", "station_id").agg(F.count(F.lit(1)).alias("n"),
                                                        F.max("ts").alias("favorited_at"))
    return pairs.where(F.col("n") % 2 == 1).select("user_id", "station_id", "favorited_at")


def favorite_stations(favorites: DataFrame, stations: DataFrame, pile_counts: DataFrame,
                      locations: DataFrame | None = None) -> DataFrame:
    """Each user's favourites newest first (time, then station id), with availability.

    With ``locations`` (``user_id, latitude, longitude``) each row also gets
    the rounded great-circle distance from the user's position.
    """
    joined = favorites.join(stations.select(F.col("id").alias("station_id"), "status", "latitude", "longitude"),
                            "station_id", "inner").join(pile_counts, "station_id", "left")
    ranked = position_within(joined, ["user_id"], [F.col("favorited_at").desc(), F.col("station_id").desc()],
                             F.to_date("favorited_at"), bucket_descending=True, name="rank")
    extra = []
    if locations is not None:
        from voltgrid.functions.geo import haversine_km, rounded_km

        ranked = ranked.join(locations.select("user_id", F.col("latitude").alias("_ulat"),
                                              F.col("longitude").alias("_ulon")), "user_id", "left")
        extra = [rounded_km(haversine_km(F.col("_ulat"), F.col("_ulon"), F.col("latitude"), F.col("longitude"))
                            ).alias("distance_km")]
    return ranked.select("user_id", "rank", "station_id", "status",
                         F.coalesce(F.col("pile_count"), F.lit(0)).cast("bigint").alias("pile_count"),
                         F.coalesce(F.col("available_pile_count"), F.lit(0)).cast("bigint").alias(
                             "available_pile_count"),
                         "favorited_at", *extra)


def status_changes(events: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply FREEZE / UNFREEZE in order; audit only real changes.

    The status before a command is the target of the previous command (or the
    stored status), so a ``lag`` per user replaces the fold. Returns (audit
    rows, users with their final status).
    """
    commands = events.where(F.col("action").isin("FREEZE", "UNFREEZE")).join(
        users.select(F.col("id").alias("user_id"), F.col("status").alias("stored")), "user_id", "inner")
    target = F.when(F.col("action") == "FREEZE", "FROZEN").otherwise("NORMAL")
    w = Window.partitionBy("user_id").orderBy("ts", "seq")
    with_before = commands.withColumn("after_status", target).withColumn(
        "before_status", F.coalesce(F.lag("after_status").over(w), F.col("stored")))
    audit = with_before.where(F.col("before_status") != F.col("after_status")).select(
        "seq", "user_id", "admin_id", "before_status", "after_status")
    final = with_before.groupBy("user_id").agg(F.max_by("after_status", F.struct("ts", "seq")).alias("final"))
    updated = users.join(final.withColumnRenamed("user_id", "id"), "id", "left").withColumn(
        "status", F.coalesce(F.col("final"), F.col("status"))).drop("final")
    return audit, updated


def user_upsert(events: DataFrame, users: DataFrame, orders: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Apply logins, renames and freezes in order: register unknown phones, set last login, accept valid renames.

    A frozen user can't be renamed, and can log in only while an order is open.
    Returns the whole users table with ``user_id`` for ``id`` and a flag ``registered`` for new users.
    """
    logins = events.where(F.col("action") == "LOGIN").withColumn("phone_clean", strip_space(F.col("phone"))).where(
        F.col("phone_clean").rlike(PHONE_PATTERN))
    last_login = logins.groupBy("phone_clean").agg(
        F.max(F.struct("ts", "seq")).alias("last"), F.min(F.struct("ts", "seq")).alias("first"))
    existing = users.withColumnRenamed("id", "user_id")
    open_orders = orders.where(active_status(F.col("status"))).select("user_id").distinct()
    stored = existing.select("user_id", F.col("status").alias("stored")).join(
        open_orders.withColumn("has_order", F.lit(True)), "user_id", "left")
    by_user = events.where(F.col("action").isin("RENAME", "FREEZE", "UNFREEZE")).select(
        "user_id", "ts", "seq", "action", strip_space(F.col("nickname")).alias("nick")).unionByName(
        logins.drop("user_id").join(existing.select("user_id", F.col("phone").alias("phone_clean")), "phone_clean").select(
            "user_id", "ts", "seq", "action", F.lit(None).cast("string").alias("nick")))
    so_far = Window.partitionBy("user_id").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("action") == "FREEZE", "FROZEN").when(F.col("action") == "UNFREEZE", "NORMAL")
    at = F.struct("ts", "seq")
    then = by_user.withColumn("change", change).withColumn("now", F.last("change", ignorenulls=True).over(so_far)).join(
        stored, "user_id").withColumn("now", F.coalesce("now", "stored"))
    renamed = (F.col("action") == "RENAME") & (F.col("now") == "NORMAL") & F.char_length("nick").between(
        NICKNAME_MIN, NICKNAME_MAX)
    logged_in = (F.col("action") == "LOGIN") & (~F.col("now").eqNullSafe("FROZEN") | F.col("has_order").isNotNull())
    outcome = then.groupBy("user_id").agg(
        F.max_by("nick", F.when(renamed, at)).alias("new_nickname"), F.max(F.when(logged_in, F.col("ts"))).alias("login"),
        F.max_by("change", F.when(F.col("change").isNotNull(), at)).alias("new_status"))
    others = [c for c in existing.columns if c not in ("user_id", "phone", "nickname", "status", "last_login_at")]
    updated = existing.join(outcome, "user_id", "left").select(
        "user_id", "phone", F.coalesce("new_nickname", "nickname").alias("nickname"),
        F.coalesce("new_status", "status").alias("status"),
        F.coalesce(wall_clock(F.col("login"), zone), F.col("last_login_at")).alias("last_login_at"),
        F.lit(False).alias("registered"), *others)
    newcomers = last_login.join(existing.select(F.col("phone").alias("phone_clean")), "phone_clean", "left_anti")
    # New ids sit above every existing id and are a function of the phone
    # (11 digits starting with 1), so they are unique, never reuse an id and
    # need no global numbering pass.
    max_id = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("max_id"))
    registered = attach_row(newcomers, max_id).select(
        (F.col("max_id") + 1 + F.col("phone_clean").cast("bigint") - F.lit(10_000_000_000)).alias("user_id"),
        F.col("phone_clean").alias("phone"),
        F.concat(F.lit(NEW_USER_PREFIX), F.substring("phone_clean", 8, 4)).alias("nickname"),
        F.lit("NORMAL").alias("status"),
        wall_clock(F.col("last.ts"), zone).alias("last_login_at"),
        F.lit(True).alias("registered"), F.lit(0).cast("bigint").alias("balance_fen"), F.lit(False).alias("is_member"),
        F.lit(0).alias("membership_remaining_days"), F.lit(10000).alias("membership_discount_bps"),
        wall_clock(F.col("first.ts"), zone).alias("created_at"), wall_clock(F.col("last.ts"), zone).alias("updated_at"))
    return updated.unionByName(registered, allowMissingColumns=True)


def station_demand_rank(stations: DataFrame, favorites: DataFrame, orders: DataFrame, since: str) -> DataFrame:
    """Per district, NORMAL stations ranked by recent completed orders, then favourites."""
    recent = orders.where((F.col("status") == "COMPLETED") & (F.col("paid_at") >= F.lit(since).cast("timestamp_ntz"))
                          ).groupBy("station_id").agg(F.count(F.lit(1)).alias("orders"))
    favs = favorites.groupBy("station_id").agg(F.count(F.lit(1)).alias("favorites"))
    normal = stations.where(F.col("status") == "NORMAL").select(F.col("id").alias("station_id"), "district")
    joined = normal.join(recent, "station_id", "left").join(favs, "station_id", "left").select(
        "district", "station_id", F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("favorites"), F.lit(0)).cast("bigint").alias("favorites"))
    w = Window.partitionBy("district").orderBy(F.col("orders").desc(), F.col("favorites").desc(),
                                              F.col("station_id").asc())
    return joined.select("district", F.row_number().over(w).cast("int").alias("rank"), "station_id", "orders",
                         "favorites")


# Current favourites as the parity of valid toggles, in SQL (DuckDB).
FAVORITE_TOGGLES_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM account_event),
v AS (SELECT e.user_id, e.station_id, e.ts FROM e
      JOIN app_user u ON u.id = e.user_id AND u.status = 'NORMAL'
      JOIN charge_station s ON s.id = e.station_id
      WHERE e.action = 'FAVORITE_TOGGLE')
SELECT user_id, station_id, MAX(ts) AS favorited_at FROM v GROUP BY 1, 2 HAVING COUNT(*) % 2 = 1
"""


# Freeze and unfreeze audit rows, in SQL.
STATUS_CHANGES_SQL = r"""
WITH c AS (SELECT e.seq, e.ts, e.user_id, e.admin_id, CASE WHEN e.action = 'FREEZE' THEN 'FROZEN' ELSE 'NORMAL' END AS after_status,
                  u.status AS stored
           FROM account_event e JOIN app_user u ON u.id = e.user_id WHERE e.action IN ('FREEZE', 'UNFREEZE')),
b AS (SELECT *, COALESCE(LAG(after_status) OVER (PARTITION BY user_id ORDER BY ts, seq), stored) AS before_status FROM c)
SELECT seq, user_id, admin_id, before_status, after_status FROM b WHERE before_status <> after_status
"""


# Demand ranking per district, in SQL.
STATION_DEMAND_RANK_SQL = r"""
WITH f AS (WITH e AS (SELECT DISTINCT ON (seq) * FROM account_event),
v AS (SELECT e.user_id, e.station_id, e.ts FROM e
      JOIN app_user u ON u.id = e.user_id AND u.status = 'NORMAL'
      JOIN charge_station s ON s.id = e.station_id
      WHERE e.action = 'FAVORITE_TOGGLE')
SELECT user_id, station_id, MAX(ts) AS favorited_at FROM v GROUP BY 1, 2 HAVING COUNT(*) % 2 = 1),
o AS (SELECT station_id, COUNT(*) AS orders FROM charging_order
      WHERE status = 'COMPLETED' AND paid_at >= TIMESTAMP '2025-04-01 00:00:00' GROUP BY 1),
fc AS (SELECT station_id, COUNT(*) AS favorites FROM f GROUP BY 1),
s AS (SELECT s.district, s.id AS station_id, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
             CAST(COALESCE(fc.favorites, 0) AS BIGINT) AS favorites
      FROM charge_station s LEFT JOIN o ON o.station_id = s.id LEFT JOIN fc ON fc.station_id = s.id WHERE s.status = 'NORMAL')
SELECT district, CAST(ROW_NUMBER() OVER (PARTITION BY district ORDER BY orders DESC, favorites DESC, station_id) AS INTEGER) AS rank,
       station_id, orders, favorites FROM s
"""


# Each user's favourites newest first with availability, in SQL.
FAVORITE_STATIONS_SQL = r"""
WITH f AS (WITH e AS (SELECT DISTINCT ON (seq) * FROM account_event),
v AS (SELECT e.user_id, e.station_id, e.ts FROM e
      JOIN app_user u ON u.id = e.user_id AND u.status = 'NORMAL'
      JOIN charge_station s ON s.id = e.station_id
      WHERE e.action = 'FAVORITE_TOGGLE')
SELECT user_id, station_id, MAX(ts) AS favorited_at FROM v GROUP BY 1, 2 HAVING COUNT(*) % 2 = 1),
pc AS (SELECT station_id, COUNT(*) AS pile_count, COUNT(*) FILTER (WHERE status = 'AVAILABLE') AS available FROM charge_pile GROUP BY 1)
SELECT f.user_id, CAST(ROW_NUMBER() OVER (PARTITION BY f.user_id ORDER BY f.favorited_at DESC, f.station_id DESC) AS INTEGER) AS rank,
       f.station_id, s.status, CAST(COALESCE(pc.pile_count, 0) AS BIGINT) AS pile_count,
       CAST(COALESCE(pc.available, 0) AS BIGINT) AS available_pile_count, f.favorited_at
FROM f JOIN charge_station s ON s.id = f.station_id LEFT JOIN pc ON pc.station_id = f.station_id
"""


# Users after logins and renames, in SQL.
USER_UPSERT_SQL = r"""
WITH l AS (SELECT regexp_replace(phone, '^\s+|\s+$', '', 'g') AS p, ts, seq FROM account_event
           WHERE action = 'LOGIN' AND regexp_matches(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '^1[0-9]{10}$')),
last AS (SELECT p, MAX(ts) AS ts FROM l GROUP BY p),
changes AS (SELECT user_id, ts, seq, CASE action WHEN 'FREEZE' THEN 'FROZEN' ELSE 'NORMAL' END AS status
           FROM account_event WHERE action IN ('FREEZE', 'UNFREEZE')),
login AS (SELECT u.id, MAX(l.ts) AS ts FROM l JOIN app_user u ON u.phone = l.p
          WHERE COALESCE((SELECT arg_max(f.status, (f.ts, f.seq)) FROM changes f WHERE f.user_id = u.id AND (f.ts, f.seq) < (l.ts, l.seq)), u.status)
                IS DISTINCT FROM 'FROZEN'
             OR u.id IN (SELECT user_id FROM charging_order WHERE status IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT') AND user_id IS NOT NULL)
          GROUP BY u.id),
rn AS (SELECT e.user_id, arg_max(regexp_replace(e.nickname, '^\s+|\s+$', '', 'g'), (e.ts, e.seq)) AS nick
       FROM account_event e JOIN app_user u ON u.id = e.user_id
       WHERE e.action = 'RENAME' AND length(regexp_replace(e.nickname, '^\s+|\s+$', '', 'g')) BETWEEN 2 AND 20
         AND COALESCE((SELECT arg_max(f.status, (f.ts, f.seq)) FROM changes f WHERE f.user_id = e.user_id AND (f.ts, f.seq) < (e.ts, e.seq)), u.status) = 'NORMAL'
       GROUP BY e.user_id),
newest AS (SELECT user_id, arg_max(status, (ts, seq)) AS status FROM changes GROUP BY user_id),
mx AS (SELECT COALESCE(MAX(id), 0) AS m FROM app_user)
SELECT u.id AS user_id, u.phone, COALESCE(rn.nick, u.nickname) AS nickname, COALESCE(newest.status, u.status) AS status,
       COALESCE(timezone('Asia/Shanghai', login.ts), u.last_login_at) AS last_login_at, false AS registered
FROM app_user u LEFT JOIN login ON login.id = u.id LEFT JOIN rn ON rn.user_id = u.id LEFT JOIN newest ON newest.user_id = u.id
UNION ALL
SELECT mx.m + 1 + CAST(last.p AS BIGINT) - 10000000000, last.p, '用户' || substr(last.p, 8, 4), 'NORMAL', timezone('Asia/Shanghai', last.ts), true
FROM last, mx WHERE last.p NOT IN (SELECT phone FROM app_user WHERE phone IS NOT NULL)
"""
