"""Session ETL jobs over a table folder: classification, hourly load, import and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.functions.clock import CALENDAR_ZONE
from voltgrid.operators import congestion
from voltgrid.operators import sessions as ops
from voltgrid.operators.ranking import spread
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_raw_sessions, read_table

CLASSIFIED_COLUMNS = ("row_number", "status", "start_utc", "duration_seconds", "energy_kwh", "source_key",
                      "station_id")
HOURLY_COLUMNS = ("station_id", "hour_start", "total_pile_count", "session_starts", "energy_kwh",
                  "charging_pile_minutes", "average_occupied_count", "peak_occupied_count",
                  "average_available_count", "station_load")


def _classified(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    raw = read_raw_sessions(spark, root) if numbered else read_table(spark, root, "raw_session")
    mapping = ops.mapping_from_stations(read_table(spark, root, "charge_station"))
    return ops.classify(raw, mapping)


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sessions, materialised once: every hourly job reads them several times."""
    return _dealt_sessions(_classified(spark, root, numbered=False))


def _dealt_sessions(classified: DataFrame) -> DataFrame:
    """Accepted sessions, stored in all shuffle partitions: a small file can hold millions, which one task would sum up."""
    return spread(ops.accepted_sessions(classified), "station_id", "start_s").checkpoint(eager=True)


def hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """The gap-free hourly station series of the session feed (not written)."""
    return ops.hourly_load(_sessions(spark, root)).select(*HOURLY_COLUMNS)


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of medium or high load per station, to decide where more piles are needed."""
    return congestion.congestion_episodes(hourly_series(spark, root))


def classify_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with exactly one status and its parsed fields."""
    return _classified(spark, root).select(*CLASSIFIED_COLUMNS)


def hourly_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Accepted sessions split over the UTC hours they overlap."""
    return ops.allocate_hourly(_sessions(spark, root))


def hourly_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak concurrency per station and UTC hour, idle hours 0."""
    return ops.hourly_peak(_sessions(spark, root)).select(
        "station_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"), "peak_occupied_count")


def station_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    return ops.mapping_violations(read_table(spark, root, "charge_station"))


def unmapped_source_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmapped_keys(_classified(spark, root, numbered=False))


def raw_session_repeats(spark: SparkSession, root: str) -> DataFrame:
    return ops.repeated_rows(read_table(spark, root, "raw_session"))


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.duration_quantiles(_sessions(spark, root))


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    classified = _classified(spark, root, numbered=False).checkpoint(eager=True)
    return ops.quality_report(classified, ops.hourly_load(_dealt_sessions(classified)))


def station_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.utilization_daily(hourly_series(spark, root))


def peak_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_profile(hourly_series(spark, root), CALENDAR_ZONE)


def validate_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.history_violations(hourly_series(spark, root))


def order_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_hourly_load(read_table(spark, root, "charging_order"), read_table(spark, root, "charge_pile"))


# ---------------------------------------------------------------------------
# The import job: sessions, hourly metrics and lineage, all or nothing.


def row_hash(raw: DataFrame) -> DataFrame:
    """Add ``row_hash``: a 64-bit hash of a row's position and all its columns."""
    cols = [F.coalesce(F.col(c), F.lit("\u0000")) for c in ops.RAW_COLUMNS]
    return raw.withColumn("row_hash", F.xxhash64(F.col("row_number"), *cols))


def digest_of(hashed: DataFrame) -> str:
    """Order-sensitive digest of a feed from its row hashes.

    The hashes are folded with XOR (associative, so it aggregates partially per
    partition). Together with the row count it identifies a delivery without
    pulling the file anywhere.
    """
    row = hashed.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("row_hash").alias("x")).collect()[0]
    return f"{row['n']:x}-{(row['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def source_digest(raw: DataFrame) -> str:
    return digest_of(row_hash(raw))


def session_rows(classified: DataFrame) -> DataFrame:
    """Accepted sessions with a stable key; identical raw rows are numbered 1, 2, ..."""
    acc = classified.where(F.col("status") == ops.STATUS_ACCEPTED)
    same = Window.partitionBy("station_id", "start_utc", "duration_seconds", "energy_kwh").orderBy("row_number")
    numbered = acc.withColumn("occurrence", F.row_number().over(same))
    key = F.sha2(F.concat_ws("|", F.col("occurrence").cast("string"), F.col("station_id").cast("string"),
                             F.date_format("start_utc", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                             F.col("duration_seconds").cast("string"), F.col("energy_kwh").cast("string")), 256)
    return numbered.select(
        key.alias("source_session_key"), "station_id", "start_utc",
        (F.col("start_utc") + F.make_interval(secs=F.col("duration_seconds"))).alias("end_utc"),
        "duration_seconds", "energy_kwh", "row_number",
    )


def run_session_import(spark: SparkSession, root: str, workspace: Workspace, batch_no: str,
                       from_date: str = ops.DEFAULT_FROM_DATE) -> dict:
    """Import the raw feed of ``root`` as batch ``batch_no`` into ``workspace``.

    Writes ``sessions``, ``hourly`` and ``quality`` under a new attempt, then
    the commit marker (the lineage row) last. A committed batch is not
    imported again. Returns the lineage values.
    """
    done = workspace.committed_attempt(batch_no)
    if done is not None:
        return {"batch_no": batch_no, "attempt": done, "already_imported": True}
    stations = read_table(spark, root, "charge_station")
    problems = ops.mapping_violations(stations).limit(5).collect()
    if problems:
        raise ValueError(f"station mapping is invalid: {[r.asDict() for r in problems]}")
    raw = read_raw_sessions(spark, root)
    # The row hashes for the lineage digest ride along in the classification pass,
    # so the feed is scanned once.
    classified = ops.classify(row_hash(raw), ops.mapping_from_stations(stations), from_date,
                              keep=("row_hash",)).checkpoint(eager=True)
    attempt = workspace.new_attempt()
    written = []
    try:
        sessions_path = workspace.attempt_path("sessions", attempt)
        written.append(sessions_path)
        session_rows(classified).write.parquet(sessions_path)
        sessions = _dealt_sessions(classified)
        hourly = ops.hourly_load(sessions).select(*HOURLY_COLUMNS)
        hourly_path = workspace.attempt_path("hourly", attempt)
        written.append(hourly_path)
        hourly.write.partitionBy().parquet(hourly_path)
        stored_hourly = spark.read.parquet(hourly_path)
        quality_path = workspace.attempt_path("quality", attempt)
        written.append(quality_path)
        ops.quality_report(classified, stored_hourly).write.parquet(quality_path)
        q = spark.read.parquet(quality_path).collect()[0]
        lineage = {
            "source_name": "raw_session",
            "source_digest": digest_of(classified),
            "source_row_count": q["source_rows"],
            "accepted_row_count": q["accepted_rows"],
            "hourly_rows": q["hourly_rows"],
        }
    except Exception:
        for path in written:
            workspace.remove_own(path)
        raise
    workspace.commit(batch_no, attempt, lineage)
    return {"batch_no": batch_no, "attempt": attempt, "already_imported": False, **lineage}


def session_import(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole session import into a fresh workspace and return its hourly table."""
    workspace = Workspace.fresh(spark, "session_import")
    info = run_session_import(spark, root, workspace, batch_no="raw-session-import")
    return spark.read.parquet(workspace.attempt_path("hourly", info["attempt"])).select(*HOURLY_COLUMNS)


def export_history(spark: SparkSession, workspace: Workspace, batch_no: str, path: str) -> DataFrame:
    """Write one committed batch's hourly rows as a CSV history sorted by station and hour."""
    hourly = workspace.read_committed("hourly", batch_no)
    history = hourly.select(
        F.col("hour_start").alias("timestamp"), "station_id", "total_pile_count", "session_starts", "energy_kwh",
        F.col("charging_pile_minutes").alias("charging_minutes"), "average_occupied_count",
        "peak_occupied_count", "average_available_count", "station_load",
    )
    if history.limit(1).count() == 0:
        raise ValueError(f"batch {batch_no} has no hourly rows to export")
    (history.repartitionByRange("station_id", "timestamp").sortWithinPartitions("station_id", "timestamp")
     .write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ssXXX").csv(path))
    return history


def history_export(spark: SparkSession, root: str) -> DataFrame:
    """Import the feed, export its batch as a header CSV, and return the exported rows."""
    workspace = Workspace.fresh(spark, "history_export")
    run_session_import(spark, root, workspace, batch_no="raw-session-import")
    target = workspace.path("history_csv")
    export_history(spark, workspace, "raw-session-import", target)
    schema = ("timestamp TIMESTAMP, station_id BIGINT, total_pile_count INT, session_starts INT, energy_kwh DOUBLE, "
              "charging_minutes DOUBLE, average_occupied_count DOUBLE, peak_occupied_count INT, "
              "average_available_count DOUBLE, station_load DOUBLE")
    return spark.read.schema(schema).option("header", True).csv(target)
