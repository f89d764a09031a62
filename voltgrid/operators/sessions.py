"""Session ETL: raw feed rows -> classified sessions -> gap-free hourly station load.

The work is hour-bucketed: a session is exploded only over the hours it
overlaps (bounded by its own duration), every aggregate is keyed by
``(station_id, hour)`` and partially aggregated before the shuffle, and the
only per-station ordered pass runs over the hourly grid, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.numeric import attach_row

from voltgrid.functions.text import source_key, strip_space
from voltgrid.operators.ranking import spread

# Sessions starting before this instant are too early for the series.
DEFAULT_FROM_DATE = "2025-03-01T00:00:00Z"
# Tolerance above full load before a port count is judged too small.
LOAD_TOLERANCE = 1e-9

STATUS_INVALID = "invalid"
STATUS_UNMAPPED = "unmapped"
STATUS_EARLY = "before_from_date"
STATUS_ACCEPTED = "accepted"

# ISO 8601 local date-time with a UTC offset ('T' or a blank between date and time).
_START_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$"
_INT_PART = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^[+-]?((\d+(_\d+)*)?\.?\d+(_\d+)*|\d+(_\d+)*\.)([eE][+-]?\d+)?$|^[+-]?(?i)(nan|inf|infinity)$"


def mapping_from_stations(stations: DataFrame) -> DataFrame:
    """Station mapping of the session feed: stations that name a ``source_key``."""
    return stations.where(F.col("source_key").isNotNull()).select(
        "source_key", F.col("id").alias("station_id"), F.col("source_port_count").alias("port_count")
    )


ISO_PARSE = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXXXX][XXX]"


def parse_start(text: Column) -> Column:
    """ISO 8601 text with an offset -> UTC instant; null when the form or the values are wrong."""
    normalised = F.regexp_replace(F.regexp_replace(text, " ", "T"), "Z$", "+00:00")
    return F.when(text.rlike(_START_PATTERN), F.try_to_timestamp(normalised, F.lit(ISO_PARSE)))


_DURATION = r"^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$"


def parse_duration_seconds(text: Column) -> Column:
    """``H:MM:SS`` (hours may exceed 23; minutes and seconds 0-59) -> seconds; null if malformed or over 64 bits."""
    part = [F.regexp_extract(text, _DURATION, i).try_cast("bigint") for i in (1, 2, 3)]
    h, m, s = part
    ok = text.rlike(_DURATION) & h.isNotNull() & m.between(0, 59) & s.between(0, 59)
    return F.when(ok, F.try_add(F.try_multiply(h, F.lit(3600)), m * 60 + s))


def parse_energy(text: Column) -> Column:
    """Decimal text (blanks around, exponent, NaN and inf allowed) -> double, else null."""
    trimmed = strip_space(text)
    return F.when(trimmed.rlike(_DECIMAL), F.regexp_replace(trimmed, "_", "").try_cast("double"))


def classify(raw: DataFrame, mapping: DataFrame, from_date: str = DEFAULT_FROM_DATE,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Give every raw row exactly one status, first rule wins.

    1. invalid: start without offset or unparsable, duration or energy unparsable;
    2. unmapped: the normalised ``ADDRESS|POSTCODE`` key names no station;
    3. invalid: duration <= 0, or energy negative, NaN or infinite;
    4. before_from_date: start earlier than ``from_date``;
    5. accepted.

    ``keep`` names extra columns of ``raw`` to carry through.

    The mapping is a dimension table joined on the key; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join beyond it.
    """
    parsed = raw.withColumns({
        "start_utc": parse_start(F.col("start_date")),
        "duration_seconds": parse_duration_seconds(F.col("charging_time_hh_mm_ss")),
        "energy_value": parse_energy(F.col("energy_kwh")),
        "source_key": source_key(F.col("address_1"), F.col("zip_postal_code")),
    })
    joined = parsed.join(mapping, "source_key", "left")
    parses = F.col("start_utc").isNotNull() & F.col("duration_seconds").isNotNull() & F.col("energy_value").isNotNull()
    energy = F.col("energy_value")
    bad_energy = (energy < 0) | F.isnan(energy) | (F.abs(energy) == F.lit(float("inf")))
    status = (
        F.when(~parses, STATUS_INVALID)
        .when(F.col("station_id").isNull(), STATUS_UNMAPPED)
        .when((F.col("duration_seconds") <= 0) | bad_energy, STATUS_INVALID)
        .when(F.col("start_utc") < F.lit(from_date).cast("timestamp"), STATUS_EARLY)
        .otherwise(STATUS_ACCEPTED)
    )
    def when_parsed(column: Column) -> Column:
        return F.when(parses, column)

    number = F.col("row_number") if "row_number" in raw.columns else F.lit(None).cast("bigint")
    return joined.select(
        number.alias("row_number"),
        status.alias("status"),
        when_parsed(F.col("start_utc")).alias("start_utc"),
        when_parsed(F.col("duration_seconds")).alias("duration_seconds"),
        when_parsed(energy).alias("energy_kwh"),
        when_parsed(F.col("source_key")).alias("source_key"),
        "station_id",
        "port_count",
        *keep,
    )


def accepted_sessions(classified: DataFrame) -> DataFrame:
    """Accepted rows as sessions ``[start, start + duration)``, repeats kept."""
    return classified.where(F.col("status") == STATUS_ACCEPTED).select(
        "row_number", "station_id", "port_count", "start_utc", "duration_seconds", "energy_kwh",
        F.unix_seconds("start_utc").alias("start_s"),
        (F.unix_seconds("start_utc") + F.col("duration_seconds")).alias("end_s"),
    )


def allocate_hourly(sessions: DataFrame) -> DataFrame:
    """Split each session over the UTC hours it overlaps.

    ``sessions`` needs ``station_id, start_s, end_s, energy_kwh`` (epoch seconds,
    half-open). A session ending exactly on the hour does not touch the next.
    One row per station and touched hour: overlap seconds, minutes, energy
    share and starts.
    """
    hours = sessions.select(
        "station_id", "start_s", "end_s", "energy_kwh",
        F.explode(F.sequence(F.floor(F.col("start_s") / 3600), F.floor((F.col("end_s") - 1) / 3600))).alias("h"),
    )
    overlap = F.least(F.col("end_s"), (F.col("h") + 1) * 3600) - F.greatest(F.col("start_s"), F.col("h") * 3600)
    duration = F.col("end_s") - F.col("start_s")
    pieces = hours.select(
        "station_id", "h",
        overlap.alias("overlap"),
        (F.col("energy_kwh") * overlap / duration).alias("energy_share"),
        F.when(F.col("h") == F.floor(F.col("start_s") / 3600), 1).otherwise(0).alias("is_start"),
    )
    return pieces.groupBy("station_id", "h").agg(
        F.sum("overlap").cast("bigint").alias("overlap_seconds"),
        F.sum("energy_share").alias("energy_kwh"),
        F.sum("is_start").cast("int").alias("session_starts"),
    ).select(
        "station_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        "overlap_seconds",
        (F.col("overlap_seconds") / 60.0).alias("charging_minutes"),
        "energy_kwh",
        "session_starts",
    )


def fill_quiet_hours(hours: DataFrame, busy: Sequence[str]) -> DataFrame:
    """Adds the hours that lie between a station's rows (``station_id, h``); the ``busy`` columns are null there.

    Each row brings the quiet hours after it, so a long series is built where
    its rows are. Joins come before this step, as Spark takes its result to be
    as small as its input and might broadcast it.
    """
    following = F.lead("h").over(Window.partitionBy("station_id").orderBy("h"))
    filled = hours.withColumn("_next", F.coalesce(following, F.col("h") + 1)).withColumn(
        "_hour", F.explode(F.sequence(F.col("h"), F.col("_next") - 1)))
    return filled.select("station_id", F.col("_hour").alias("h"), *[
        F.when(F.col("_hour") == F.col("h"), F.col(c)).alias(c) if c in busy else F.col(c)
        for c in hours.columns if c not in ("station_id", "h")])


def hourly_peak(sessions: DataFrame) -> DataFrame:
    """Highest concurrency per station-hour, back-to-back sessions not overlapping.

    Sweep line over +1/-1 deltas netted per instant. The level at each hour's
    start is a prefix sum over per-hour net deltas (one row per station-hour,
    small), and the peak inside the hour is that level plus the highest running
    sum within the hour (a window over one station-hour's events only). No
    ordered pass runs over a whole station's raw events, so a hot station does
    not land in one task.
    """
    deltas = sessions.select("station_id", F.col("start_s").alias("t"), F.lit(1).alias("d")).unionByName(
        sessions.select("station_id", F.col("end_s").alias("t"), F.lit(-1).alias("d")))
    net = deltas.groupBy("station_id", "t").agg(F.sum("d").alias("d")).withColumn("h", F.floor(F.col("t") / 3600))
    inner = Window.partitionBy("station_id", "h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    within = net.withColumn("run", F.sum("d").over(inner))
    per_hour = within.groupBy("station_id", "h").agg(
        F.sum("d").alias("hour_net"),
        F.max("run").alias("max_run"),
        F.max(F.when(F.col("t") == F.col("h") * 3600, 1).otherwise(0)).alias("event_at_start"),
        F.max("t").alias("last_event"),
    )
    # Few busy hours make a long series, whose tasks grow with it unless all shuffle partitions are used.
    per_hour = spread(per_hour, "station_id")
    by_hour = Window.partitionBy("station_id").orderBy("h")
    after = F.sum("hour_net").over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    best_inner = F.when(F.col("event_at_start") == 1, F.col("max_run")).otherwise(F.greatest(F.col("max_run"), F.lit(0)))
    # An end exactly on an hour boundary does not touch the hour it opens, so the series may stop before it.
    untouched = F.lead("h").over(by_hour).isNull() & (F.col("last_event") == F.col("h") * 3600)
    levels = per_hour.select("station_id", "h", after.alias("after"), (after - F.col("hour_net") + best_inner).alias("peak"),
                             untouched.alias("untouched"))
    return fill_quiet_hours(levels, ["peak"]).where(~F.col("untouched")).select(
        "station_id", "h", F.coalesce("peak", "after").cast("int").alias("peak_occupied_count"))


def hourly_load(sessions: DataFrame, tolerance: float = LOAD_TOLERANCE) -> DataFrame:
    """Gap-free hourly station load from accepted sessions.

    ``sessions`` needs ``station_id, port_count, start_s, end_s, energy_kwh``.
    Minutes round to 4 places and other doubles to 6 (half-even). A load above
    ``1 + tolerance`` raises when the frame is evaluated.
    """
    alloc = allocate_hourly(sessions).withColumn("h", (F.unix_seconds("hour_start") / 3600).cast("bigint"))
    ports = sessions.groupBy("station_id").agg(F.max("port_count").alias("ports"))
    peaks = hourly_peak(sessions)
    # Peaks have a row for every hour of the series, so they are never the side to broadcast.
    joined = peaks.join(alloc, ["station_id", "h"], "left").join(ports, "station_id", "left")
    minutes = F.coalesce(F.col("overlap_seconds"), F.lit(0)) / 60.0
    occupied = minutes / 60.0
    load = occupied / F.col("ports")
    checked = F.when(load > 1.0 + tolerance, F.raise_error(F.concat(
        F.lit("port count too small for station "), F.col("station_id").cast("string"),
        F.lit(" at hour "), F.col("h").cast("string")))).otherwise(F.least(F.lit(1.0), load))
    return joined.select(
        "station_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        F.col("ports").cast("int").alias("total_pile_count"),
        F.coalesce(F.col("session_starts"), F.lit(0)).cast("int").alias("session_starts"),
        F.bround(F.coalesce(F.col("energy_kwh"), F.lit(0.0)), 6).alias("energy_kwh"),
        F.bround(minutes, 4).alias("charging_pile_minutes"),
        F.bround(occupied, 6).alias("average_occupied_count"),
        "peak_occupied_count",
        F.bround(F.greatest(F.lit(0.0), F.col("ports") - occupied), 6).alias("average_available_count"),
        F.bround(checked, 6).alias("station_load"),
    )


def quality_report(classified: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row: rows per status, hourly rows, stations with sessions, global first and last hour."""
    counts = classified.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("status") == STATUS_INVALID).alias("invalid_rows"),
        F.count_if(F.col("status") == STATUS_UNMAPPED).alias("unmapped_rows"),
        F.count_if(F.col("status") == STATUS_EARLY).alias("before_from_date_rows"),
        F.count_if(F.col("status") == STATUS_ACCEPTED).alias("accepted_rows"),
    )
    hours = hourly.agg(
        F.count(F.lit(1)).alias("hourly_rows"),
        F.sort_array(F.collect_set("station_id")).alias("station_ids"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )
    return attach_row(counts, hours).select(
        *[F.col(c).cast("bigint") for c in ("source_rows", "invalid_rows", "unmapped_rows",
                                            "before_from_date_rows", "accepted_rows", "hourly_rows")],
        "station_ids", "first_hour", "last_hour",
    )


def mapping_violations(stations: DataFrame) -> DataFrame:
    """Broken mapping rules: empty, port_count, duplicate_key, duplicate_station."""
    entries = stations.where(F.col("source_key").isNotNull()).select(
        F.col("id").alias("station_id"), "source_key", "source_port_count")
    port = entries.where(F.col("source_port_count").isNull() | (F.col("source_port_count") <= 0)).select(
        F.lit("port_count").alias("rule"), "station_id", "source_key")
    by_key = Window.partitionBy("source_key")
    dup_key = entries.withColumn("n", F.count(F.lit(1)).over(by_key)).where(F.col("n") > 1).select(
        F.lit("duplicate_key").alias("rule"), "station_id", "source_key")
    by_station = Window.partitionBy("station_id")
    dup_station = entries.withColumn("n", F.count(F.lit(1)).over(by_station)).where(F.col("n") > 1).select(
        F.lit("duplicate_station").alias("rule"), "station_id", "source_key")
    empty = entries.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit("empty").alias("rule"), F.lit(None).cast("bigint").alias("station_id"),
        F.lit(None).cast("string").alias("source_key"))
    return empty.unionByName(port).unionByName(dup_key).unionByName(dup_station)


def unmapped_keys(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == STATUS_UNMAPPED).groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("start_utc").alias("first_start"),
        F.max("start_utc").alias("last_start"),
    )


RAW_COLUMNS = ("start_date", "station_name", "charging_time_hh_mm_ss", "energy_kwh", "address_1",
               "address_2", "city", "state_province", "zip_postal_code")


def repeated_rows(raw: DataFrame) -> DataFrame:
    """Groups of identical raw rows (null equals null), two or more copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2).select(
        "start_date", "address_1", "zip_postal_code", "charging_time_hh_mm_ss", "copies")


def duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 duration per station (rank error about 1/accuracy)."""
    return sessions.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "station_id", "sessions",
        F.col("q")[0].cast("bigint").alias("p50_seconds"),
        F.col("q")[1].cast("bigint").alias("p90_seconds"),
        F.col("q")[2].cast("bigint").alias("p99_seconds"),
    )


def utilization_daily(hourly: DataFrame) -> DataFrame:
    """Daily summary per station: sums, mean load, peak and the busiest hour (earliest on ties)."""
    return hourly.groupBy("station_id", F.to_date("hour_start").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum("session_starts").cast("bigint").alias("session_starts"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.avg("station_load").alias("mean_load"),
        F.max("peak_occupied_count").cast("int").alias("peak_occupied_count"),
        F.min_by("hour_start", F.struct(-F.col("station_load"), F.col("hour_start"))).alias("busiest_hour"),
    )


def weekly_profile(hourly: DataFrame, zone: str) -> DataFrame:
    """Mean and max load per station, local weekday (Monday 0) and local hour."""
    local = F.from_utc_timestamp("hour_start", zone)
    return hourly.groupBy(
        "station_id",
        ((F.dayofweek(local) + 5) % 7).alias("weekday"),
        F.hour(local).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("station_load").alias("mean_load"),
        F.max("station_load").alias("max_load"),
    )


def history_violations(history: DataFrame) -> DataFrame:
    """Rules an hourly history breaks: load_range, negative, capacity, duplicate_hour, step.

    All rules are checked in one pass, so the history is computed once.
    """
    by_station = Window.partitionBy("station_id")
    before, piles = F.lag("hour_start").over(by_station.orderBy("hour_start")), F.col("total_pile_count")
    place = F.row_number().over(by_station.orderBy("hour_start"))
    h = history.select(
        "station_id", "hour_start", "station_load", "session_starts", "energy_kwh", "total_pile_count", before.alias("before"),
        place.alias("place"), (F.min(piles).over(by_station) != F.max(piles).over(by_station)).alias("capacity_varies"))
    load, hour = F.col("station_load"), F.col("hour_start")
    rules = {
        "load_range": load.isNull() | (load < 0) | (load > 1),
        "negative": (F.col("session_starts") < 0) | (F.col("energy_kwh") < 0),
        "capacity": (piles <= 0) | piles.isNull() | F.col("capacity_varies"),
        "duplicate_hour": (F.col("place") > 1) & hour.eqNullSafe(F.col("before")),
        "step": hour != F.col("before") + F.expr("INTERVAL 1 HOUR"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in rules.items()]))
    return h.select(F.explode(broken).alias("rule"), "station_id", "hour_start")


def order_sessions(orders: DataFrame) -> DataFrame:
    """Stopped orders as sessions on their station, wall clock read as UTC."""
    return orders.where(
        F.col("start_at").isNotNull() & F.col("end_at").isNotNull() & (F.col("end_at") > F.col("start_at"))
    ).select(
        "station_id",
        F.unix_seconds(F.col("start_at").cast("timestamp")).alias("start_s"),
        F.unix_seconds(F.col("end_at").cast("timestamp")).alias("end_s"),
        "energy_kwh",
    )


def order_hourly_load(orders: DataFrame, piles: DataFrame) -> DataFrame:
    """Hourly load from the platform's own orders: minutes / (piles * 60); may exceed 1."""
    sessions = order_sessions(orders)
    alloc = allocate_hourly(sessions).withColumn("h", (F.unix_seconds("hour_start") / 3600).cast("bigint"))
    pile_count = piles.groupBy("station_id").agg(F.count(F.lit(1)).alias("piles"))
    hours = fill_quiet_hours(alloc.join(pile_count, "station_id"), ["overlap_seconds", "session_starts", "energy_kwh"])
    minutes = F.coalesce(F.col("overlap_seconds"), F.lit(0)) / 60.0
    return hours.select(
        "station_id",
        F.timestamp_seconds(F.col("h") * 3600).alias("hour_start"),
        F.coalesce(F.col("session_starts"), F.lit(0)).cast("int").alias("session_starts"),
        F.bround(minutes, 4).alias("charging_pile_minutes"),
        F.coalesce(F.col("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
        F.bround(minutes / (F.col("piles") * 60.0), 6).alias("station_load"),
    )


# Results stated in SQL (DuckDB, tables as views under their names).
STATION_MAPPING_CHECK_SQL = """
WITH e AS (SELECT id AS station_id, source_key, source_port_count FROM charge_station WHERE source_key IS NOT NULL)
SELECT 'empty' AS rule, CAST(NULL AS BIGINT) AS station_id, CAST(NULL AS VARCHAR) AS source_key
WHERE (SELECT COUNT(*) FROM e) = 0
UNION ALL SELECT 'port_count', station_id, source_key FROM e WHERE source_port_count IS NULL OR source_port_count <= 0
UNION ALL SELECT 'duplicate_key', station_id, source_key FROM e
  WHERE source_key IN (SELECT source_key FROM e GROUP BY 1 HAVING COUNT(*) > 1)
UNION ALL SELECT 'duplicate_station', station_id, source_key FROM e
  WHERE station_id IN (SELECT station_id FROM e GROUP BY 1 HAVING COUNT(*) > 1)
"""

RAW_SESSION_REPEATS_SQL = """
SELECT start_date, address_1, zip_postal_code, charging_time_hh_mm_ss, CAST(COUNT(*) AS BIGINT) AS copies
FROM raw_session
GROUP BY start_date, station_name, charging_time_hh_mm_ss, energy_kwh, address_1, address_2, city, state_province,
         zip_postal_code
HAVING COUNT(*) >= 2
"""

# Accepted sessions split over UTC hours, with the feed's parsing rules written out in SQL.
HOURLY_ALLOCATION_SQL = r"""
WITH m AS (SELECT source_key, id AS station_id FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
h AS (SELECT station_id, s0, dur, energy, unnest(generate_series(s0 // 3600, (s0 + dur - 1) // 3600)) AS h FROM acc),
o AS (SELECT station_id, h, LEAST(s0 + dur, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS overlap, energy, dur,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS is_start FROM h)
SELECT station_id, timezone('UTC', to_timestamp(h * 3600)) AS hour_start, CAST(SUM(overlap) AS BIGINT) AS overlap_seconds,
       SUM(overlap) / 60.0 AS charging_minutes, SUM(energy * overlap / dur) AS energy_kwh,
       CAST(SUM(is_start) AS INTEGER) AS session_starts
FROM o GROUP BY station_id, h
"""

# Peak concurrency per station and UTC hour: each level holds between consecutive event instants.
HOURLY_PEAK_SQL = r"""
WITH m AS (SELECT source_key, id AS station_id FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
ev AS (SELECT station_id, s0 AS t, 1 AS d FROM acc UNION ALL SELECT station_id, s0 + dur, -1 FROM acc),
net AS (SELECT station_id, t, SUM(d) AS d FROM ev GROUP BY station_id, t),
lv AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS level,
              LEAD(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM net),
span AS (SELECT station_id, unnest(generate_series(t // 3600, (t_next - 1) // 3600)) AS h, level
         FROM lv WHERE t_next IS NOT NULL),
bounds AS (SELECT station_id, MIN(s0 // 3600) AS h0, MAX((s0 + dur - 1) // 3600) AS h1 FROM acc GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM bounds)
SELECT g.station_id, timezone('UTC', to_timestamp(g.h * 3600)) AS hour_start,
       CAST(COALESCE(MAX(s.level), 0) AS INTEGER) AS peak_occupied_count
FROM grid g LEFT JOIN span s ON s.station_id = g.station_id AND s.h = g.h
GROUP BY g.station_id, g.h
"""

# The gap-free hourly station series of a session import, rounding included.
HOURLY_SERIES_SQL = r"""
WITH m AS (SELECT source_key, id AS station_id, source_port_count AS ports FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, m.ports, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
h AS (SELECT station_id, s0, dur, energy, unnest(generate_series(s0 // 3600, (s0 + dur - 1) // 3600)) AS h FROM acc),
o AS (SELECT station_id, h, LEAST(s0 + dur, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS overlap, energy, dur,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS is_start FROM h),
ev AS (SELECT station_id, s0 AS t, 1 AS d FROM acc UNION ALL SELECT station_id, s0 + dur, -1 FROM acc),
net AS (SELECT station_id, t, SUM(d) AS d FROM ev GROUP BY station_id, t),
lv AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS level,
              LEAD(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM net),
span AS (SELECT station_id, unnest(generate_series(t // 3600, (t_next - 1) // 3600)) AS h, level
         FROM lv WHERE t_next IS NOT NULL),
bounds AS (SELECT station_id, MIN(s0 // 3600) AS h0, MAX((s0 + dur - 1) // 3600) AS h1 FROM acc GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM bounds),
a AS (SELECT station_id, h, SUM(overlap) AS overlap, SUM(energy * overlap / dur) AS energy,
             SUM(is_start) AS starts FROM o GROUP BY station_id, h),
pk AS (SELECT g.station_id, g.h, COALESCE(MAX(s.level), 0) AS peak FROM grid g
       LEFT JOIN span s ON s.station_id = g.station_id AND s.h = g.h GROUP BY g.station_id, g.h),
pt AS (SELECT station_id, MAX(ports) AS ports FROM acc GROUP BY station_id),
j AS (SELECT g.station_id, g.h, pt.ports, COALESCE(a.starts, 0) AS starts, COALESCE(a.energy, 0.0) AS energy,
             COALESCE(a.overlap, 0) / 60.0 AS minutes, pk.peak
      FROM grid g JOIN pt USING (station_id) LEFT JOIN a ON a.station_id = g.station_id AND a.h = g.h
      LEFT JOIN pk ON pk.station_id = g.station_id AND pk.h = g.h)
SELECT station_id, timezone('UTC', to_timestamp(h * 3600)) AS hour_start, CAST(ports AS INTEGER) AS total_pile_count,
       CAST(starts AS INTEGER) AS session_starts, round_even(energy, 6) AS energy_kwh,
       round_even(minutes, 4) AS charging_pile_minutes, round_even(minutes / 60.0, 6) AS average_occupied_count,
       CAST(peak AS INTEGER) AS peak_occupied_count, round_even(GREATEST(0.0, ports - minutes / 60.0), 6) AS average_available_count,
       round_even(LEAST(1.0, minutes / 60.0 / ports), 6) AS station_load
FROM j
"""

# The exported history: the hourly series under its export column names.
HISTORY_EXPORT_SQL = """
SELECT hour_start AS timestamp, station_id, total_pile_count, session_starts, energy_kwh,
       charging_pile_minutes AS charging_minutes, average_occupied_count, peak_occupied_count,
       average_available_count, station_load
FROM (""" + HOURLY_SERIES_SQL + """)
"""

# Daily utilisation per station from the hourly series.
STATION_UTILIZATION_DAILY_SQL = """
SELECT station_id, CAST(hour_start AS DATE) AS day, CAST(COUNT(*) AS INTEGER) AS hours,
       CAST(SUM(session_starts) AS BIGINT) AS session_starts, SUM(energy_kwh) AS energy_kwh,
       AVG(station_load) AS mean_load, CAST(MAX(peak_occupied_count) AS INTEGER) AS peak_occupied_count,
       FIRST(hour_start ORDER BY station_load DESC, hour_start) AS busiest_hour
FROM (""" + HOURLY_SERIES_SQL + """)
GROUP BY station_id, CAST(hour_start AS DATE)
"""

# Normalised feed keys that no station maps, over rows whose fields parse.
UNMAPPED_SOURCE_KEYS_SQL = r"""
WITH m AS (SELECT source_key, id AS station_id FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session)
SELECT p.source_key, CAST(COUNT(*) AS BIGINT) AS rows, MIN(p.start_ts) AS first_start, MAX(p.start_ts) AS last_start
FROM p WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
  AND p.source_key NOT IN (SELECT source_key FROM m)
GROUP BY p.source_key
"""

# One-row quality summary: rows per status (first rule wins) and the hourly series' extent.
SESSION_QUALITY_REPORT_SQL = r"""
WITH m AS (SELECT source_key, id AS station_id FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
s AS (SELECT CASE WHEN p.start_ts IS NULL OR p.dur IS NULL OR p.energy IS NULL THEN 'invalid'
                  WHEN p.source_key NOT IN (SELECT source_key FROM m) THEN 'unmapped'
                  WHEN p.dur <= 0 OR p.energy < 0 OR isnan(p.energy) OR isinf(p.energy) THEN 'invalid'
                  WHEN p.start_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'before_from_date'
                  ELSE 'accepted' END AS status FROM p),
c AS (SELECT CAST(COUNT(*) AS BIGINT) AS source_rows,
             CAST(COUNT(*) FILTER (WHERE status = 'invalid') AS BIGINT) AS invalid_rows,
             CAST(COUNT(*) FILTER (WHERE status = 'unmapped') AS BIGINT) AS unmapped_rows,
             CAST(COUNT(*) FILTER (WHERE status = 'before_from_date') AS BIGINT) AS before_from_date_rows,
             CAST(COUNT(*) FILTER (WHERE status = 'accepted') AS BIGINT) AS accepted_rows FROM s),
hs AS (SELECT CAST(COUNT(*) AS BIGINT) AS hourly_rows, list_sort(list(DISTINCT station_id)) AS station_ids,
              MIN(hour_start) AS first_hour, MAX(hour_start) AS last_hour FROM (WITH m AS (SELECT source_key, id AS station_id, source_port_count AS ports FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, m.ports, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
h AS (SELECT station_id, s0, dur, energy, unnest(generate_series(s0 // 3600, (s0 + dur - 1) // 3600)) AS h FROM acc),
o AS (SELECT station_id, h, LEAST(s0 + dur, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS overlap, energy, dur,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS is_start FROM h),
ev AS (SELECT station_id, s0 AS t, 1 AS d FROM acc UNION ALL SELECT station_id, s0 + dur, -1 FROM acc),
net AS (SELECT station_id, t, SUM(d) AS d FROM ev GROUP BY station_id, t),
lv AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS level,
              LEAD(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM net),
span AS (SELECT station_id, unnest(generate_series(t // 3600, (t_next - 1) // 3600)) AS h, level
         FROM lv WHERE t_next IS NOT NULL),
bounds AS (SELECT station_id, MIN(s0 // 3600) AS h0, MAX((s0 + dur - 1) // 3600) AS h1 FROM acc GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM bounds),
a AS (SELECT station_id, h, SUM(overlap) AS overlap, SUM(energy * overlap / dur) AS energy,
             SUM(is_start) AS starts FROM o GROUP BY station_id, h),
pk AS (SELECT g.station_id, g.h, COALESCE(MAX(s.level), 0) AS peak FROM grid g
       LEFT JOIN span s ON s.station_id = g.station_id AND s.h = g.h GROUP BY g.station_id, g.h),
pt AS (SELECT station_id, MAX(ports) AS ports FROM acc GROUP BY station_id),
j AS (SELECT g.station_id, g.h, pt.ports, COALESCE(a.starts, 0) AS starts, COALESCE(a.energy, 0.0) AS energy,
             COALESCE(a.overlap, 0) / 60.0 AS minutes, pk.peak
      FROM grid g JOIN pt USING (station_id) LEFT JOIN a ON a.station_id = g.station_id AND a.h = g.h
      LEFT JOIN pk ON pk.station_id = g.station_id AND pk.h = g.h)
SELECT station_id, timezone('UTC', to_timestamp(h * 3600)) AS hour_start, CAST(ports AS INTEGER) AS total_pile_count,
       CAST(starts AS INTEGER) AS session_starts, round_even(energy, 6) AS energy_kwh,
       round_even(minutes, 4) AS charging_pile_minutes, round_even(minutes / 60.0, 6) AS average_occupied_count,
       CAST(peak AS INTEGER) AS peak_occupied_count, round_even(GREATEST(0.0, ports - minutes / 60.0), 6) AS average_available_count,
       round_even(LEAST(1.0, minutes / 60.0 / ports), 6) AS station_load
FROM j
))
SELECT c.*, hs.* FROM c, hs
"""


# Hourly station load from stopped orders, in SQL.
ORDER_HOURLY_LOAD_SQL = r"""
WITH s AS (SELECT station_id, CAST(epoch(start_at) AS BIGINT) AS s0, CAST(epoch(end_at) AS BIGINT) AS s1, energy_kwh AS e
           FROM charging_order WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND end_at > start_at),
h AS (SELECT station_id, s0, s1, e, unnest(generate_series(s0 // 3600, (s1 - 1) // 3600)) AS h FROM s),
o AS (SELECT station_id, h, LEAST(s1, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS ov, e * (LEAST(s1, (h + 1) * 3600) - GREATEST(s0, h * 3600)) / (s1 - s0) AS en,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS st FROM h),
a AS (SELECT station_id, h, SUM(ov) AS ov, SUM(en) AS en, SUM(st) AS st FROM o GROUP BY 1, 2),
b AS (SELECT station_id, MIN(h) AS h0, MAX(h) AS h1 FROM a GROUP BY 1),
g AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM b),
p AS (SELECT station_id, COUNT(*) AS piles FROM charge_pile GROUP BY 1)
SELECT g.station_id, timezone('UTC', to_timestamp(g.h * 3600)) AS hour_start, CAST(COALESCE(a.st, 0) AS INTEGER) AS session_starts,
       round_even(COALESCE(a.ov, 0) / 60.0, 4) AS charging_pile_minutes, COALESCE(a.en, 0.0) AS energy_kwh,
       round_even(COALESCE(a.ov, 0) / 60.0 / (p.piles * 60.0), 6) AS station_load
FROM g JOIN p USING (station_id) LEFT JOIN a ON a.station_id = g.station_id AND a.h = g.h
"""


# Weekly load shape in local time, in SQL.
PEAK_HOUR_PROFILE_SQL = r"""
WITH s AS (WITH m AS (SELECT source_key, id AS station_id, source_port_count AS ports FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, m.ports, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
h AS (SELECT station_id, s0, dur, energy, unnest(generate_series(s0 // 3600, (s0 + dur - 1) // 3600)) AS h FROM acc),
o AS (SELECT station_id, h, LEAST(s0 + dur, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS overlap, energy, dur,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS is_start FROM h),
ev AS (SELECT station_id, s0 AS t, 1 AS d FROM acc UNION ALL SELECT station_id, s0 + dur, -1 FROM acc),
net AS (SELECT station_id, t, SUM(d) AS d FROM ev GROUP BY station_id, t),
lv AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS level,
              LEAD(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM net),
span AS (SELECT station_id, unnest(generate_series(t // 3600, (t_next - 1) // 3600)) AS h, level
         FROM lv WHERE t_next IS NOT NULL),
bounds AS (SELECT station_id, MIN(s0 // 3600) AS h0, MAX((s0 + dur - 1) // 3600) AS h1 FROM acc GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM bounds),
a AS (SELECT station_id, h, SUM(overlap) AS overlap, SUM(energy * overlap / dur) AS energy,
             SUM(is_start) AS starts FROM o GROUP BY station_id, h),
pk AS (SELECT g.station_id, g.h, COALESCE(MAX(s.level), 0) AS peak FROM grid g
       LEFT JOIN span s ON s.station_id = g.station_id AND s.h = g.h GROUP BY g.station_id, g.h),
pt AS (SELECT station_id, MAX(ports) AS ports FROM acc GROUP BY station_id),
j AS (SELECT g.station_id, g.h, pt.ports, COALESCE(a.starts, 0) AS starts, COALESCE(a.energy, 0.0) AS energy,
             COALESCE(a.overlap, 0) / 60.0 AS minutes, pk.peak
      FROM grid g JOIN pt USING (station_id) LEFT JOIN a ON a.station_id = g.station_id AND a.h = g.h
      LEFT JOIN pk ON pk.station_id = g.station_id AND pk.h = g.h)
SELECT station_id, timezone('UTC', to_timestamp(h * 3600)) AS hour_start, CAST(ports AS INTEGER) AS total_pile_count,
       CAST(starts AS INTEGER) AS session_starts, round_even(energy, 6) AS energy_kwh,
       round_even(minutes, 4) AS charging_pile_minutes, round_even(minutes / 60.0, 6) AS average_occupied_count,
       CAST(peak AS INTEGER) AS peak_occupied_count, round_even(GREATEST(0.0, ports - minutes / 60.0), 6) AS average_available_count,
       round_even(LEAST(1.0, minutes / 60.0 / ports), 6) AS station_load
FROM j),
l AS (SELECT station_id, station_load, timezone('America/New_York', timezone('UTC', hour_start)) AS lt FROM s)
SELECT station_id, CAST(isodow(lt) - 1 AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS hours,
       AVG(station_load) AS mean_load, MAX(station_load) AS max_load
FROM l GROUP BY 1, 2, 3
"""


# History rule breaches, in SQL.
VALIDATE_HISTORY_SQL = r"""
WITH s AS (WITH m AS (SELECT source_key, id AS station_id, source_port_count AS ports FROM charge_station WHERE source_key IS NOT NULL),
p AS (
  SELECT
    CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2}(:\d{2})?)$')
          AND strftime(try_strptime(substr(start_date, 1, 10), '%Y-%m-%d'), '%Y-%m-%d') = substr(start_date, 1, 10)
         THEN try_strptime(replace(replace(start_date, ' ', 'T'), 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M%z']) END AS start_ts,
    CASE WHEN regexp_matches(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$')
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) BETWEEN 0 AND 59
          AND CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) BETWEEN 0 AND 59
         THEN CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 1) AS BIGINT) * 3600
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 2) AS BIGINT) * 60
            + CAST(regexp_extract(charging_time_hh_mm_ss, '^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$', 3) AS BIGINT) END AS dur,
    CASE WHEN regexp_matches(trim(energy_kwh), '^[+-]?((\d+)?\.?\d+|\d+\.)([eE][+-]?\d+)?$')
           OR regexp_matches(lower(trim(energy_kwh)), '^[+-]?(nan|inf|infinity)$')
         THEN TRY_CAST(trim(energy_kwh) AS DOUBLE) END AS energy,
    upper(regexp_replace(trim(coalesce(address_1, '')), '\s+', ' ', 'g')) || '|' ||
    upper(regexp_replace(trim(coalesce(zip_postal_code, '')), '\s+', ' ', 'g')) AS source_key
  FROM raw_session),
acc AS (
  SELECT m.station_id, m.ports, CAST(epoch(p.start_ts) AS BIGINT) AS s0, p.dur, p.energy
  FROM p JOIN m USING (source_key)
  WHERE p.start_ts IS NOT NULL AND p.dur IS NOT NULL AND p.energy IS NOT NULL
    AND p.dur > 0 AND p.energy >= 0 AND NOT isnan(p.energy) AND NOT isinf(p.energy)
    AND p.start_ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00'),
h AS (SELECT station_id, s0, dur, energy, unnest(generate_series(s0 // 3600, (s0 + dur - 1) // 3600)) AS h FROM acc),
o AS (SELECT station_id, h, LEAST(s0 + dur, (h + 1) * 3600) - GREATEST(s0, h * 3600) AS overlap, energy, dur,
             CASE WHEN h = s0 // 3600 THEN 1 ELSE 0 END AS is_start FROM h),
ev AS (SELECT station_id, s0 AS t, 1 AS d FROM acc UNION ALL SELECT station_id, s0 + dur, -1 FROM acc),
net AS (SELECT station_id, t, SUM(d) AS d FROM ev GROUP BY station_id, t),
lv AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS level,
              LEAD(t) OVER (PARTITION BY station_id ORDER BY t) AS t_next FROM net),
span AS (SELECT station_id, unnest(generate_series(t // 3600, (t_next - 1) // 3600)) AS h, level
         FROM lv WHERE t_next IS NOT NULL),
bounds AS (SELECT station_id, MIN(s0 // 3600) AS h0, MAX((s0 + dur - 1) // 3600) AS h1 FROM acc GROUP BY station_id),
grid AS (SELECT station_id, unnest(generate_series(h0, h1)) AS h FROM bounds),
a AS (SELECT station_id, h, SUM(overlap) AS overlap, SUM(energy * overlap / dur) AS energy,
             SUM(is_start) AS starts FROM o GROUP BY station_id, h),
pk AS (SELECT g.station_id, g.h, COALESCE(MAX(s.level), 0) AS peak FROM grid g
       LEFT JOIN span s ON s.station_id = g.station_id AND s.h = g.h GROUP BY g.station_id, g.h),
pt AS (SELECT station_id, MAX(ports) AS ports FROM acc GROUP BY station_id),
j AS (SELECT g.station_id, g.h, pt.ports, COALESCE(a.starts, 0) AS starts, COALESCE(a.energy, 0.0) AS energy,
             COALESCE(a.overlap, 0) / 60.0 AS minutes, pk.peak
      FROM grid g JOIN pt USING (station_id) LEFT JOIN a ON a.station_id = g.station_id AND a.h = g.h
      LEFT JOIN pk ON pk.station_id = g.station_id AND pk.h = g.h)
SELECT station_id, timezone('UTC', to_timestamp(h * 3600)) AS hour_start, CAST(ports AS INTEGER) AS total_pile_count,
       CAST(starts AS INTEGER) AS session_starts, round_even(energy, 6) AS energy_kwh,
       round_even(minutes, 4) AS charging_pile_minutes, round_even(minutes / 60.0, 6) AS average_occupied_count,
       CAST(peak AS INTEGER) AS peak_occupied_count, round_even(GREATEST(0.0, ports - minutes / 60.0), 6) AS average_available_count,
       round_even(LEAST(1.0, minutes / 60.0 / ports), 6) AS station_load
FROM j),
c AS (SELECT station_id, COUNT(DISTINCT total_pile_count) AS n FROM s GROUP BY 1),
d AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, hour_start) AS k,
             LAG(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) AS prev FROM s)
SELECT 'load_range' AS rule, station_id, hour_start FROM s WHERE station_load IS NULL OR station_load < 0 OR station_load > 1
UNION ALL SELECT 'negative', station_id, hour_start FROM s WHERE session_starts < 0 OR energy_kwh < 0
UNION ALL SELECT 'capacity', s.station_id, hour_start FROM s JOIN c USING (station_id)
  WHERE total_pile_count IS NULL OR total_pile_count <= 0 OR c.n > 1
UNION ALL SELECT 'duplicate_hour', station_id, hour_start FROM d WHERE k > 1
UNION ALL SELECT 'step', station_id, hour_start FROM d WHERE prev IS NOT NULL AND hour_start <> prev + INTERVAL 1 HOUR
"""
