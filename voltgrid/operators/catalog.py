"""Station, pile, user and order listings, plus the schema-rule audit.

Per-station pile figures are one partial aggregate over piles joined to
stations; the joins are equi-joins on ids, sized at run time by adaptive
execution (broadcast while a side is under the threshold, shuffle beyond).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.geo import valid_coordinates
from voltgrid.functions.numeric import safe_ratio
from voltgrid.functions.text import escape_like, mask_phone, strip_space
from voltgrid.operators.ranking import position_within
from voltgrid.sources.tables import active_status

# Allowed values of each enumerated column.
ENUMS = {
    "app_user": {"status": ("NORMAL", "FROZEN")},
    "charge_station": {"status": ("NORMAL", "DISABLED")},
    "charge_pile": {"type": ("FAST", "SLOW"),
                    "status": ("AVAILABLE", "RESERVED", "CHARGING", "FAULT", "OFFLINE", "RESTARTING")},
    "charging_order": {"status": ("CREATED", "CHARGING", "PENDING_PAYMENT", "COMPLETED", "CANCELLED")},
    "coupon": {"status": ("AVAILABLE", "LOCKED", "USED")},
    "membership_product": {"card_type": ("MONTH", "SEASON"), "status": ("ON_SALE", "OFF_SALE")},
}


def pile_counts(piles: DataFrame) -> DataFrame:
    """Per station: pile count and AVAILABLE count (exact status match)."""
    return piles.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("pile_count"),
        F.count_if(F.col("status") == "AVAILABLE").alias("available_pile_count"),
        F.count_if(F.col("status") != "OFFLINE").alias("online_pile_count"),
    )


def _with_counts(stations: DataFrame, piles: DataFrame) -> DataFrame:
    joined = stations.withColumnRenamed("id", "station_id").join(pile_counts(piles), "station_id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                               for c in ("pile_count", "available_pile_count", "online_pile_count")})


def station_availability(stations: DataFrame, piles: DataFrame, district: str | None = None) -> DataFrame:
    """NORMAL stations with pile count, free piles and total unit price."""
    normal = stations.where(F.col("status") == "NORMAL")
    if district is not None:
        normal = normal.where(F.col("district") == district)
    return _with_counts(normal, piles).select(
        "station_id", "station_no", "name", "district", "longitude", "latitude", "pile_count",
        "available_pile_count",
        (F.col("price_fen_per_kwh") + F.col("service_fee_fen_per_kwh")).alias("unit_price_fen"),
    )


def station_online_rate(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Share of each station's piles that are not OFFLINE; 0 without piles."""
    return _with_counts(stations, piles).select(
        "station_id", "status", "pile_count", "online_pile_count",
        safe_ratio(F.col("online_pile_count"), F.col("pile_count")).alias("online_rate"))


def station_details(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Every station with its piles sorted by number and who may see it.

    A station's pile list is bounded (provisioning allows 1 to 100 piles), so
    collecting it per station is safe.
    """
    lists = piles.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("pile_no"), F.col("id").alias("pile_id"), "type", "power_kw", "status"))).alias("_piles"))
    base = _with_counts(stations, piles).join(lists, "station_id", "left")
    pile_struct = F.transform(F.coalesce(F.col("_piles"), F.array()), lambda p: F.struct(
        p["pile_id"].alias("pile_id"), p["pile_no"].alias("pile_no"), p["type"].alias("type"),
        p["power_kw"].alias("power_kw"), p["status"].alias("status")))
    return base.select(
        "station_id", "status",
        F.when(F.col("status") == "NORMAL", "all").otherwise("favorites").alias("visible_to"),
        "pile_count", "available_pile_count", pile_struct.alias("piles"))


def pile_inventory(piles: DataFrame, stations: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Admin pile list with station name, stored totals and live device fields."""
    named = piles.drop("last_heartbeat_at").join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")),
                       "station_id", "inner")
    if live is None:
        live = piles.sparkSession.createDataFrame(
            [], "pile_id BIGINT, online BOOLEAN, last_heartbeat_at TIMESTAMP, power_kw DOUBLE, "
                "temperature_c DOUBLE, fault_code STRING")
    live = live.select("pile_id", "online", "last_heartbeat_at", F.col("power_kw").alias("power_kw_live"),
                       F.col("temperature_c").alias("temperature_c_live"), "fault_code")
    return named.withColumnRenamed("id", "pile_id").join(live, "pile_id", "left").select(
        "pile_id", "station_id", "station_name", "pile_no", "type", "power_kw", "status", "total_charge_count",
        "total_charge_minutes", "total_energy_kwh", "online", "last_heartbeat_at", "power_kw_live",
        "temperature_c_live", "fault_code")


def order_details(orders: DataFrame, stations: DataFrame, piles: DataFrame, users: DataFrame | None = None
                  ) -> DataFrame:
    """Orders with station name, pile number, rated power and unit price.

    With ``users`` (the admin form) only orders of known users remain and
    their phone and nickname are added; without, every order stays.
    """
    if users is None:
        users = orders.sparkSession.createDataFrame([], "id BIGINT, phone STRING, nickname STRING")
        how = "left"
    else:
        how = "inner"
    return (orders.join(users.select(F.col("id").alias("user_id"), "phone", "nickname"), "user_id", how)
            .join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name")),
                  "station_id", "left")
            .join(piles.select(F.col("id").alias("pile_id"), "pile_no", "power_kw"), "pile_id", "left")
            .select(F.col("id").alias("order_id"), "order_no", "user_id", "phone", "nickname", "station_name",
                    "pile_no", "power_kw", "status",
                    (F.col("price_fen_per_kwh") + F.col("service_fee_fen_per_kwh")).alias("unit_price_fen"),
                    "amount_fen", "created_at"))


def page_orders(orders: DataFrame, page_size: int = 20) -> DataFrame:
    """Each user's orders newest first (created_at, then id), paged, with the total.

    Heavy users are split by creation day (see ``position_within``).
    """
    positioned = position_within(
        orders.select(F.col("id").alias("order_id"), "user_id", "created_at"),
        ["user_id"], [F.col("created_at").desc(), F.col("order_id").desc()],
        F.to_date("created_at"), bucket_descending=True)
    totals = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    return positioned.join(totals, "user_id").select(
        "user_id", "order_id", "position",
        (F.floor((F.col("position") - 1) / page_size) + 1).cast("int").alias("page"),
        F.col("total").cast("bigint"))


def order_page(details: DataFrame, page: int, size: int, user_id: int | None = None, phone: str | None = None,
               status: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One page of order details (newest first by created_at, then id) and the matching total.

    ``size`` is 1 to 50. Filters are optional: a user, a literal phone
    substring and an exact status. The page is a top-(page * size) sort that
    Spark runs as a bounded per-partition sort before a single merge.
    """
    if not 1 <= size <= 50 or page < 1:
        raise ValueError("page must be >= 1 and size within 1..50")
    hits = details
    if user_id is not None:
        hits = hits.where(F.col("user_id") == user_id)
    if phone:
        hits = hits.where(F.col("phone").like(f"%{escape_like(phone)}%"))
    if status:
        hits = hits.where(F.col("status") == status)
    ordered = hits.orderBy(F.col("created_at").desc(), F.col("order_id").desc())
    rows = ordered.offset((page - 1) * size).limit(size)
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    return rows, total


def user_offers(coupons: DataFrame, products: DataFrame) -> DataFrame:
    """Coupons per user newest first, and ON_SALE products by duration."""
    coupon_rows = position_within(
        coupons.select(F.col("id").alias("item_id"), "user_id", "issued_at", "status"),
        ["user_id"], [F.col("issued_at").desc(), F.col("item_id").desc()], F.to_date("issued_at"),
        bucket_descending=True)
    on_sale = products.where(F.col("status") == "ON_SALE")
    w = Window.orderBy(F.col("duration_days").asc(), F.col("id").asc())
    product_rows = on_sale.select(F.lit("product").alias("kind"), F.lit(None).cast("bigint").alias("user_id"),
                                  F.row_number().over(w).cast("int").alias("position"),
                                  F.col("id").alias("item_id"), "status")
    return coupon_rows.select(F.lit("coupon").alias("kind"), "user_id", "position", "item_id",
                              "status").unionByName(product_rows)


def search_users(users: DataFrame, keyword: str, mask: bool = True) -> DataFrame:
    """Users whose phone contains ``keyword`` literally, ordered by id, phone masked."""
    hits = users.where(F.col("phone").like(f"%{escape_like(keyword)}%"))
    return hits.select(
        F.col("id").alias("user_id"), "phone",
        (mask_phone(F.col("phone")) if mask else F.col("phone")).alias("masked_phone"),
        "nickname", "status").orderBy("user_id")


def table_defaults(users: DataFrame) -> DataFrame:
    """Membership fields in the current schema, older-export nulls replaced by defaults."""
    return users.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member"),
        F.coalesce(F.col("membership_remaining_days"), F.lit(0)).alias("membership_remaining_days"),
        F.col("membership_expires_at"),
        F.coalesce(F.col("membership_discount_bps"), F.lit(10000)).alias("membership_discount_bps"))


def account_access(users: DataFrame, orders: DataFrame) -> DataFrame:
    """May each user log in (NORMAL, or FROZEN with an active order) and transact (NORMAL)?"""
    holders = orders.where(active_status(F.col("status"))).select("user_id").distinct().withColumn(
        "has_active_order", F.lit(True))
    joined = users.select(F.col("id").alias("user_id"), "status").join(holders, "user_id", "left")
    active = F.coalesce(F.col("has_active_order"), F.lit(False))
    return joined.select(
        "user_id", "status", active.alias("has_active_order"),
        ((F.col("status") == "NORMAL") | ((F.col("status") == "FROZEN") & active)).alias("can_login"),
        (F.col("status") == "NORMAL").alias("can_transact"))


def table_audit(users: DataFrame, stations: DataFrame, piles: DataFrame, orders: DataFrame,
                coupons: DataFrame, products: DataFrame) -> DataFrame:
    """One row per breach of the business schema rules."""
    tables = {"app_user": users, "charge_station": stations, "charge_pile": piles, "charging_order": orders,
              "coupon": coupons, "membership_product": products}
    parts: list[DataFrame] = []

    def emit(frame: DataFrame, rule: str, table: str, column: str) -> None:
        parts.append(frame.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                                  F.col("id").cast("bigint").alias("row_id"), F.lit(column).alias("column_name")))

    for table, columns in ENUMS.items():
        for column, allowed in columns.items():
            bad = tables[table].where(F.col(column).isNull() | ~F.col(column).isin(*allowed))
            emit(bad, "enum", table, column)

    uniques = {"app_user": [["id"], ["phone"]], "charge_station": [["id"], ["station_no"]],
               "charge_pile": [["id"], ["station_id", "pile_no"]], "charging_order": [["id"], ["order_no"]],
               "coupon": [["id"]], "membership_product": [["id"], ["product_no"]]}
    for table, keysets in uniques.items():
        for keys in keysets:
            w = Window.partitionBy(*keys).orderBy(F.col("id").asc_nulls_last())
            present = F.lit(True)
            for k in keys:
                present = present & F.col(k).isNotNull()
            extra = tables[table].where(present).withColumn(
                "_k", F.row_number().over(w)).where(F.col("_k") > 1)
            emit(extra, "unique", table, "+".join(keys))

    def reference(child: str, column: str, parent: str) -> None:
        ids = tables[parent].select(F.col("id").alias("_ref")).distinct()
        missing = tables[child].where(F.col(column).isNotNull()).join(
            ids, F.col(column) == F.col("_ref"), "left_anti")
        emit(missing, "reference", child, column)

    reference("charge_pile", "station_id", "charge_station")
    reference("charge_pile", "current_order_id", "charging_order")
    reference("charging_order", "user_id", "app_user")
    reference("charging_order", "station_id", "charge_station")
    reference("charging_order", "pile_id", "charge_pile")
    reference("charging_order", "coupon_id", "coupon")
    reference("coupon", "user_id", "app_user")
    reference("coupon", "order_id", "charging_order")

    mismatch = orders.alias("o").join(piles.select(F.col("id").alias("_pid"), F.col("station_id").alias("_sid")),
                                      F.col("pile_id") == F.col("_pid"), "inner").where(
        F.col("station_id") != F.col("_sid"))
    emit(mismatch, "station_mismatch", "charging_order", "station_id")

    multi_user = orders.where(active_status(F.col("status"))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col("user_id").alias("id"))
    emit(multi_user, "multi_active_user", "app_user", "id")
    multi_pile = orders.where(F.col("status").isin("CREATED", "CHARGING")).groupBy("pile_id").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col("pile_id").alias("id"))
    emit(multi_pile, "multi_active_pile", "charge_pile", "id")

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def provision_stations(stations: DataFrame, piles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate station specs and generate numbered piles.

    Returns (piles, audit rows, rejected specs). Odd pile numbers are FAST
    60 kW, even ones SLOW 7 kW; numbers are ``P001``.
    """
    counts = piles.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    specs = stations.withColumnRenamed("id", "station_id").join(counts, "station_id", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)))
    problems = F.filter(F.array(
        F.when(F.coalesce(F.length(strip_space(F.col("name"))), F.lit(0)) == 0, F.lit("name")),
        F.when(F.coalesce(F.length(strip_space(F.col("address"))), F.lit(0)) == 0, F.lit("address")),
        F.when(~F.coalesce(valid_coordinates(F.col("longitude"), F.col("latitude")), F.lit(False)),
               F.lit("coordinates")),
        F.when(~F.col("n").between(1, 100), F.lit("pile_count")),
        F.when(~F.coalesce(F.col("price_fen_per_kwh").between(1, 10000), F.lit(False)), F.lit("price")),
    ), lambda x: x.isNotNull())
    checked = specs.withColumn("problems", problems)
    valid = checked.where(F.size("problems") == 0)
    generated = valid.select("station_id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k")).select(
        "station_id",
        F.concat(F.lit("P"), F.lpad(F.col("k").cast("string"), 3, "0")).alias("pile_no"),
        F.when(F.col("k") % 2 == 1, "FAST").otherwise("SLOW").alias("type"),
        F.when(F.col("k") % 2 == 1, 60.0).otherwise(7.0).alias("power_kw"),
        F.lit("AVAILABLE").alias("status"))
    audit = valid.select(F.lit("STATION_CREATE").alias("action"), F.lit("STATION").alias("target_type"),
                         F.col("station_id").alias("target_id"), F.lit("SUCCESS").alias("result"),
                         F.concat(F.lit("provisioned "), F.col("n").cast("string"), F.lit(" piles")).alias("message"))
    rejected = checked.where(F.size("problems") > 0).select("station_id", "problems")
    return generated, audit, rejected


def active_order_per_user(orders: DataFrame) -> DataFrame:
    """Each user's newest active order (created_at, then id), as one aggregate per user."""
    latest = orders.where(active_status(F.col("status"))).groupBy("user_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in orders.columns]), F.struct("created_at", "id")).alias("o"))
    return latest.select("o.*")


# Results stated in SQL (DuckDB, tables as views under their names) stating what the listings return.
STATION_AVAILABILITY_SQL = """
SELECT s.id AS station_id, s.station_no, s.name, s.district, s.longitude, s.latitude,
       CAST(COUNT(p.id) AS BIGINT) AS pile_count,
       CAST(COUNT(p.id) FILTER (WHERE p.status = 'AVAILABLE') AS BIGINT) AS available_pile_count,
       s.price_fen_per_kwh + s.service_fee_fen_per_kwh AS unit_price_fen
FROM charge_station s LEFT JOIN charge_pile p ON p.station_id = s.id
WHERE s.status = 'NORMAL'
GROUP BY s.id, s.station_no, s.name, s.district, s.longitude, s.latitude, s.price_fen_per_kwh, s.service_fee_fen_per_kwh
"""

STATION_ONLINE_RATE_SQL = """
SELECT s.id AS station_id, s.status, CAST(COUNT(p.id) AS BIGINT) AS pile_count,
       CAST(COUNT(p.id) FILTER (WHERE p.status <> 'OFFLINE') AS BIGINT) AS online_pile_count,
       CASE WHEN COUNT(p.id) = 0 THEN 0.0
            ELSE COUNT(p.id) FILTER (WHERE p.status <> 'OFFLINE') * 1.0 / COUNT(p.id) END AS online_rate
FROM charge_station s LEFT JOIN charge_pile p ON p.station_id = s.id GROUP BY s.id, s.status
"""

ACCOUNT_ACCESS_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM charging_order WHERE status IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT'))
SELECT u.id AS user_id, u.status, a.user_id IS NOT NULL AS has_active_order,
       u.status = 'NORMAL' OR (u.status = 'FROZEN' AND a.user_id IS NOT NULL) AS can_login,
       u.status = 'NORMAL' AS can_transact
FROM app_user u LEFT JOIN a ON a.user_id = u.id
"""

ORDER_DETAILS_SQL = """
SELECT o.id AS order_id, o.order_no, o.user_id, u.phone, u.nickname, s.name AS station_name, p.pile_no, p.power_kw,
       o.status, o.price_fen_per_kwh + o.service_fee_fen_per_kwh AS unit_price_fen, o.amount_fen, o.created_at
FROM charging_order o JOIN app_user u ON u.id = o.user_id
LEFT JOIN charge_station s ON s.id = o.station_id LEFT JOIN charge_pile p ON p.id = o.pile_id
"""

PAGE_ORDERS_SQL = """
SELECT user_id, id AS order_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS position,
       CAST((ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) - 1) // 20 + 1 AS INTEGER) AS page,
       CAST(COUNT(*) OVER (PARTITION BY user_id) AS BIGINT) AS total
FROM charging_order
"""

TABLE_DEFAULTS_SQL = """
SELECT id AS user_id, COALESCE(is_member, false) AS is_member, COALESCE(membership_remaining_days, 0) AS membership_remaining_days,
       membership_expires_at, COALESCE(membership_discount_bps, 10000) AS membership_discount_bps
FROM app_user
"""

SEARCH_USERS_SQL = """
SELECT id AS user_id, phone,
       CASE WHEN length(phone) = 11 THEN substr(phone, 1, 3) || '****' || substr(phone, 8, 4) ELSE phone END AS masked_phone,
       nickname, status
FROM app_user WHERE strpos(phone, '0000') > 0 ORDER BY id
"""


# Coupons per user and products on sale, in SQL.
USER_OFFERS_SQL = r"""
SELECT 'coupon' AS kind, user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY issued_at DESC, id DESC) AS INTEGER) AS position,
       id AS item_id, status FROM coupon
UNION ALL
SELECT 'product', CAST(NULL AS BIGINT), CAST(ROW_NUMBER() OVER (ORDER BY duration_days, id) AS INTEGER), id, status
FROM membership_product WHERE status = 'ON_SALE'
"""


# Generated piles of valid station specs, in SQL.
PROVISION_STATIONS_SQL = r"""
WITH n AS (SELECT station_id, COUNT(*) AS n FROM charge_pile GROUP BY 1),
s AS (SELECT s.id AS station_id, COALESCE(n.n, 0) AS n FROM charge_station s LEFT JOIN n ON n.station_id = s.id
      WHERE length(trim(COALESCE(s.name, ''))) > 0 AND length(trim(COALESCE(s.address, ''))) > 0
        AND s.longitude BETWEEN -180 AND 180 AND s.latitude BETWEEN -90 AND 90
        AND COALESCE(n.n, 0) BETWEEN 1 AND 100 AND s.price_fen_per_kwh BETWEEN 1 AND 10000),
k AS (SELECT station_id, unnest(generate_series(1, n)) AS k FROM s)
SELECT station_id, 'P' || lpad(CAST(k AS VARCHAR), 3, '0') AS pile_no, CASE WHEN k % 2 = 1 THEN 'FAST' ELSE 'SLOW' END AS type,
       CASE WHEN k % 2 = 1 THEN 60.0 ELSE 7.0 END AS power_kw, 'AVAILABLE' AS status
FROM k
"""


# Admin pile list with live device fields, in SQL.
PILE_INVENTORY_SQL = r"""
SELECT p.id AS pile_id, p.station_id, s.name AS station_name, p.pile_no, p.type, p.power_kw, p.status, p.total_charge_count,
       p.total_charge_minutes, p.total_energy_kwh, d.online, d.last_heartbeat_at, d.power_kw AS power_kw_live,
       d.temperature_c AS temperature_c_live, d.fault_code
FROM charge_pile p JOIN charge_station s ON s.id = p.station_id LEFT JOIN (WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
j AS (SELECT e.*, p.id AS known, p.pile_no AS real_no FROM e LEFT JOIN charge_pile p ON p.id = e.pile_id),
r AS (SELECT seq, pile_id, type, ts,
        CASE WHEN type NOT IN ('HELLO', 'HEARTBEAT', 'TELEMETRY', 'STATUS', 'ACK', 'DISCONNECT', 'COMMAND') THEN 'type'
             WHEN known IS NULL THEN 'pile'
             WHEN type = 'HELLO' AND NOT COALESCE(protocol_version = '1.0' AND pile_no = real_no, false) THEN 'hello'
             WHEN type = 'TELEMETRY' AND NOT COALESCE(
               isfinite(power_kw) AND power_kw BETWEEN 0 AND 100000 AND isfinite(voltage_v) AND voltage_v BETWEEN 0 AND 100000
               AND isfinite(current_a) AND current_a BETWEEN 0 AND 100000 AND isfinite(temperature_c) AND temperature_c BETWEEN 0 AND 100000
               AND isfinite(session_energy_kwh) AND session_energy_kwh BETWEEN 0 AND 100000, false) THEN 'measure'
        END AS reason FROM j),
acc AS (SELECT r.reason, e.* FROM r JOIN e USING (seq) WHERE r.reason IS NULL)
,
k AS (SELECT pile_id,
        MAX(CASE WHEN type = 'HELLO' THEN 1 END) AS hello,
        MAX(CASE WHEN type IN ('HELLO', 'HEARTBEAT') THEN ts END) AS last_heartbeat_at,
        arg_max(power_kw, (ts, seq)) FILTER (WHERE type = 'TELEMETRY') AS power_kw,
        arg_max(temperature_c, (ts, seq)) FILTER (WHERE type = 'TELEMETRY') AS temperature_c,
        arg_max(fault_code, (ts, seq)) FILTER (WHERE type = 'STATUS' AND status = 'FAULT') AS fault_code,
        MAX((ts, seq)) FILTER (WHERE type = 'STATUS' AND status = 'FAULT') AS fault_key,
        MAX((ts, seq)) FILTER (WHERE type = 'ACK' AND success) AS clear_key,
        arg_max(type, (ts, seq)) FILTER (WHERE type IN ('HELLO', 'HEARTBEAT', 'DISCONNECT')) AS link
      FROM acc GROUP BY pile_id)
SELECT pile_id, last_heartbeat_at, power_kw, temperature_c,
       CASE WHEN fault_key IS NOT NULL AND (clear_key IS NULL OR clear_key < fault_key) THEN fault_code END AS fault_code,
       COALESCE(link <> 'DISCONNECT', false)
         AND COALESCE(epoch_us(TIMESTAMPTZ '2025-05-01 00:00:00+00') - epoch_us(last_heartbeat_at) <= 6000000, false) AS online
FROM k WHERE hello = 1) d ON d.pile_id = p.id
"""


# Schema-rule breaches, in SQL.
TABLE_AUDIT_SQL = r"""
SELECT 'enum' AS rule, 'app_user' AS table_name, id AS row_id, 'status' AS column_name FROM app_user WHERE status IS NULL OR status NOT IN ('NORMAL', 'FROZEN')
UNION ALL SELECT 'enum', 'charge_station', id, 'status' FROM charge_station WHERE status IS NULL OR status NOT IN ('NORMAL', 'DISABLED')
UNION ALL SELECT 'enum', 'charge_pile', id, 'type' FROM charge_pile WHERE type IS NULL OR type NOT IN ('FAST', 'SLOW')
UNION ALL SELECT 'enum', 'charge_pile', id, 'status' FROM charge_pile WHERE status IS NULL OR status NOT IN ('AVAILABLE', 'RESERVED', 'CHARGING', 'FAULT', 'OFFLINE', 'RESTARTING')
UNION ALL SELECT 'enum', 'charging_order', id, 'status' FROM charging_order WHERE status IS NULL OR status NOT IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT', 'COMPLETED', 'CANCELLED')
UNION ALL SELECT 'enum', 'coupon', id, 'status' FROM coupon WHERE status IS NULL OR status NOT IN ('AVAILABLE', 'LOCKED', 'USED')
UNION ALL SELECT 'enum', 'membership_product', id, 'card_type' FROM membership_product WHERE card_type IS NULL OR card_type NOT IN ('MONTH', 'SEASON')
UNION ALL SELECT 'enum', 'membership_product', id, 'status' FROM membership_product WHERE status IS NULL OR status NOT IN ('ON_SALE', 'OFF_SALE')
UNION ALL SELECT 'unique', 'app_user', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM app_user WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'app_user', id, 'phone' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY phone ORDER BY id) AS k FROM app_user WHERE phone IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charge_station', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM charge_station WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charge_station', id, 'station_no' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY station_no ORDER BY id) AS k FROM charge_station WHERE station_no IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charge_pile', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM charge_pile WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charge_pile', id, 'station_id+pile_no' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY station_id, pile_no ORDER BY id) AS k FROM charge_pile WHERE station_id IS NOT NULL AND pile_no IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charging_order', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM charging_order WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'charging_order', id, 'order_no' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY order_no ORDER BY id) AS k FROM charging_order WHERE order_no IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'coupon', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM coupon WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'membership_product', id, 'id' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS k FROM membership_product WHERE id IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'unique', 'membership_product', id, 'product_no' FROM (SELECT id, ROW_NUMBER() OVER (PARTITION BY product_no ORDER BY id) AS k FROM membership_product WHERE product_no IS NOT NULL) WHERE k > 1
UNION ALL SELECT 'reference', 'charge_pile', id, 'station_id' FROM charge_pile WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM charge_station WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'charge_pile', id, 'current_order_id' FROM charge_pile WHERE current_order_id IS NOT NULL AND current_order_id NOT IN (SELECT id FROM charging_order WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'charging_order', id, 'user_id' FROM charging_order WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'charging_order', id, 'station_id' FROM charging_order WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM charge_station WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'charging_order', id, 'pile_id' FROM charging_order WHERE pile_id IS NOT NULL AND pile_id NOT IN (SELECT id FROM charge_pile WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'charging_order', id, 'coupon_id' FROM charging_order WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT id FROM coupon WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'coupon', id, 'user_id' FROM coupon WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL SELECT 'reference', 'coupon', id, 'order_id' FROM coupon WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM charging_order WHERE id IS NOT NULL)
UNION ALL SELECT 'station_mismatch', 'charging_order', o.id, 'station_id' FROM charging_order o JOIN charge_pile p ON p.id = o.pile_id WHERE o.station_id <> p.station_id
UNION ALL SELECT 'multi_active_user', 'app_user', user_id, 'id' FROM charging_order WHERE status IN ('CREATED', 'CHARGING', 'PENDING_PAYMENT') GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'multi_active_pile', 'charge_pile', pile_id, 'id' FROM charging_order WHERE status IN ('CREATED', 'CHARGING') GROUP BY pile_id HAVING COUNT(*) > 1
"""


# Every station with its pile list sorted by number, in SQL.
STATION_DETAILS_SQL = r"""
WITH pl AS (SELECT station_id, list(struct_pack(pile_id := id, pile_no := pile_no, type := type, power_kw := power_kw, status := status)
                                    ORDER BY pile_no) AS piles,
                   COUNT(*) AS pile_count, COUNT(*) FILTER (WHERE status = 'AVAILABLE') AS available
            FROM charge_pile GROUP BY station_id)
SELECT s.id AS station_id, s.status, CASE WHEN s.status = 'NORMAL' THEN 'all' ELSE 'favorites' END AS visible_to,
       CAST(COALESCE(pl.pile_count, 0) AS BIGINT) AS pile_count, CAST(COALESCE(pl.available, 0) AS BIGINT) AS available_pile_count,
       COALESCE(pl.piles, []) AS piles
FROM charge_station s LEFT JOIN pl ON pl.station_id = s.id
"""
