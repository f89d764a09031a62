"""Declared schemas and readers for the operator's tables.

Every table is read with an explicit schema, so nothing is inferred and a
missing column in an older export becomes a typed null instead of an error.
Business times (``*_at`` columns of snapshot tables) are local wall-clock
``TIMESTAMP_NTZ``; ``ts``/``received_at`` columns of event logs are UTC instants.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.session import pin_utc

SCHEMAS: dict[str, str] = {
    "charge_station": (
        "id BIGINT, station_no STRING, name STRING, address STRING, district STRING, "
        "longitude DOUBLE, latitude DOUBLE, price_fen_per_kwh BIGINT, service_fee_fen_per_kwh BIGINT, "
        "status STRING, source_key STRING, source_port_count INT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "charge_pile": (
        "id BIGINT, station_id BIGINT, pile_no STRING, type STRING, power_kw DOUBLE, status STRING, "
        "current_order_id BIGINT, total_charge_count BIGINT, total_charge_minutes BIGINT, "
        "total_energy_kwh DOUBLE, last_heartbeat_at TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "app_user": (
        "id BIGINT, phone STRING, nickname STRING, avatar_path STRING, balance_fen BIGINT, "
        "is_member BOOLEAN, membership_remaining_days INT, membership_expires_at TIMESTAMP_NTZ, "
        "membership_discount_bps INT, status STRING, last_login_at TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "membership_product": (
        "id BIGINT, product_no STRING, name STRING, card_type STRING, duration_days INT, "
        "sale_price_fen BIGINT, service_fee_discount_bps INT, status STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "coupon": (
        "id BIGINT, user_id BIGINT, discount_rate INT, status STRING, order_id BIGINT, "
        "issued_by BIGINT, issued_at TIMESTAMP_NTZ, used_at TIMESTAMP_NTZ"
    ),
    "charging_order": (
        "id BIGINT, order_no STRING, user_id BIGINT, station_id BIGINT, pile_id BIGINT, status STRING, "
        "price_fen_per_kwh BIGINT, service_fee_fen_per_kwh BIGINT, start_at TIMESTAMP_NTZ, "
        "end_at TIMESTAMP_NTZ, charge_minutes INT, energy_kwh DOUBLE, amount_fen BIGINT, "
        "coupon_id BIGINT, discount_rate INT, paid_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, "
        "cancel_reason STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "raw_session": (
        "start_date STRING, station_name STRING, charging_time_hh_mm_ss STRING, energy_kwh STRING, "
        "address_1 STRING, address_2 STRING, city STRING, state_province STRING, zip_postal_code STRING"
    ),
    "device_event": (
        "seq BIGINT, ts TIMESTAMP, received_at TIMESTAMP, type STRING, pile_id BIGINT, pile_no STRING, "
        "protocol_version STRING, power_kw DOUBLE, voltage_v DOUBLE, current_a DOUBLE, "
        "temperature_c DOUBLE, session_energy_kwh DOUBLE, status STRING, fault_code STRING, "
        "fault_message STRING, command_id STRING, command STRING, success BOOLEAN"
    ),
    "order_event": (
        "seq BIGINT, ts TIMESTAMP, order_id BIGINT, user_id BIGINT, pile_id BIGINT, action STRING, "
        "coupon_id BIGINT, funded BOOLEAN, reason STRING"
    ),
    "wallet_event": (
        "seq BIGINT, ts TIMESTAMP, user_id BIGINT, request_id STRING, kind STRING, "
        "amount_fen BIGINT, product_id BIGINT"
    ),
    "account_event": (
        "seq BIGINT, ts TIMESTAMP, action STRING, user_id BIGINT, phone STRING, nickname STRING, "
        "station_id BIGINT, admin_id BIGINT"
    ),
    "prediction_doc": "batch_id STRING, received_at TIMESTAMP, document STRING",
    "prediction_upload": "batch_id STRING, received_at TIMESTAMP, document STRING",
    "route_response": "route_id BIGINT, requested_at TIMESTAMP, station_id BIGINT, mode STRING, response STRING",
}

# Raw-feed columns a session import cannot do without.
RAW_SESSION_REQUIRED = ("start_date", "charging_time_hh_mm_ss", "energy_kwh", "address_1", "zip_postal_code")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    pin_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Raw session feed with its 1-based position in the delivered file set.

    ``row_number`` comes from Parquet's per-file row index plus the row counts
    of the files before it (a tiny per-file aggregate), so it is exact without
    a global sort or a single-partition window.
    """
    pin_utc(spark)
    raw = spark.read.schema(SCHEMAS["raw_session"]).parquet(table_path(root, "raw_session"))
    return with_file_row_number(raw)


def read_raw_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The public feed as delivered: ``;``-separated UTF-8 text with a header.

    Every column is read as text. A byte-order mark before the first header is
    dropped. Missing required columns fail the read.
    """
    pin_utc(spark)
    frame = spark.read.option("header", True).option("sep", ";").option("encoding", "UTF-8").csv(path)
    renamed = frame.toDF(*[c.lstrip("\ufeff").strip() for c in frame.columns])
    missing = [c for c in RAW_SESSION_REQUIRED if c not in renamed.columns]
    if missing:
        raise ValueError(f"source feed is missing required columns: {missing}")
    cols = [F.col(c).cast("string") if c in renamed.columns else F.lit(None).cast("string").alias(c)
            for c in SCHEMAS["raw_session"].replace(" STRING", "").split(", ")]
    return with_file_row_number(renamed.select(*cols), metadata=False)


def with_file_row_number(frame: DataFrame, metadata: bool = True) -> DataFrame:
    """Add an exact 1-based ``row_number`` in file order.

    Parquet sources use ``_metadata.row_index``; other sources fall back to a
    partition-offset numbering, also exact and also free of a global sort.
    """
    if metadata:
        indexed = frame.select("*", F.col("_metadata.file_path").alias("_file"),
                               F.col("_metadata.row_index").alias("_pos"))
    else:
        indexed = frame.select("*", F.lpad(F.spark_partition_id().cast("string"), 10, "0").alias("_file"),
                               (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_pos"))
    sizes = indexed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    # One row per file: a window over this small frame is cheap.
    offsets = sizes.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    numbered = indexed.join(offsets, "_file").select(
        *frame.columns,
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("bigint").alias("row_number"),
    )
    return numbered


def orders_current(orders: DataFrame) -> DataFrame:
    """Orders in the current schema: a null ``discount_rate`` means 100 (no discount)."""
    return orders.withColumn("discount_rate", F.coalesce(F.col("discount_rate"), F.lit(100)))


def active_status(status: Column) -> Column:
    """An order still holds its user: CREATED, CHARGING or PENDING_PAYMENT."""
    return status.isin("CREATED", "CHARGING", "PENDING_PAYMENT")


def dedupe_seq(events: DataFrame) -> DataFrame:
    """Redelivered copies share ``seq``; keep one row per ``seq``.

    Copies are identical, so any survivor is right; ``dropDuplicates`` does a
    partial (map-side) de-duplication before it shuffles.
    """
    return events.dropDuplicates(["seq"])


MAPPING_SCHEMA = ("schemaVersion STRING, calendarTimezone STRING, stations ARRAY<STRUCT<sourceKey: STRING, "
                  "stationId: BIGINT, sourcePortCount: INT, projectPileCount: INT, label: STRING>>")


def read_station_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Station mapping document -> one row per station entry, after checking it.

    The document is ``{schemaVersion, calendarTimezone, stations[]}``. It must
    be version 1.0, name a time zone and hold at least one station with
    positive port and pile counts, unique keys and unique station ids. One
    checking aggregate runs over the entries; a broken mapping raises.
    """
    pin_utc(spark)
    doc = spark.read.schema(MAPPING_SCHEMA).option("multiLine", True).json(path)
    entries = doc.select("schemaVersion", "calendarTimezone", F.inline_outer("stations"))
    check = entries.agg(
        F.count_if(F.col("schemaVersion").isNull() | (F.col("schemaVersion") != "1.0")).alias("bad_version"),
        F.count_if(F.coalesce(F.length("calendarTimezone"), F.lit(0)) == 0).alias("no_zone"),
        F.count("stationId").alias("stations"),
        F.count_if(~(F.coalesce(F.col("sourcePortCount"), F.lit(0)) > 0)
                   | ~(F.coalesce(F.col("projectPileCount"), F.lit(0)) > 0)).alias("bad_counts"),
        (F.count("sourceKey") - F.count_distinct("sourceKey")).alias("dup_keys"),
        (F.count("stationId") - F.count_distinct("stationId")).alias("dup_ids"),
    ).collect()[0]
    problems = [name for name in ("bad_version", "no_zone", "bad_counts", "dup_keys", "dup_ids") if check[name]]
    if check["stations"] == 0:
        problems.append("empty")
    if problems:
        raise ValueError(f"station mapping is invalid: {problems}")
    return entries.select(F.col("sourceKey").alias("source_key"), F.col("stationId").alias("station_id"),
                          F.col("sourcePortCount").alias("port_count"),
                          F.col("projectPileCount").alias("project_pile_count"), "label",
                          F.col("calendarTimezone").alias("calendar_zone"))


HISTORY_SCHEMA = ("timestamp STRING, station_id BIGINT, total_pile_count INT, source_port_count INT, "
                  "session_starts INT, energy_kwh DOUBLE, charging_minutes DOUBLE, average_occupied_count DOUBLE, "
                  "peak_occupied_count INT, average_available_count DOUBLE, station_load DOUBLE")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Hourly history CSV (with header) -> typed series for forecasting.

    Times may separate date and hour with 'T' or a blank and carry an offset
    or 'Z'. Capacity is ``total_pile_count``, else ``source_port_count``.
    Missing optional columns read as null.
    """
    pin_utc(spark)
    frame = spark.read.option("header", True).csv(path)
    cols = []
    for spec in HISTORY_SCHEMA.split(", "):
        name, kind = spec.split(" ")
        cols.append((F.col(name).try_cast(kind) if name in frame.columns else F.lit(None).cast(kind)).alias(name))
    typed = frame.select(*cols)
    stamp = F.regexp_replace(F.regexp_replace(F.col("timestamp"), " ", "T"), "Z$", "+00:00")
    return typed.select(
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXXXX][XXX]")).alias("hour_start"),
        "station_id",
        F.coalesce(F.col("total_pile_count"), F.col("source_port_count")).alias("total_pile_count"),
        "session_starts", "energy_kwh", "station_load")
