"""Device gateway log: validation, live state, offline episodes, restarts and telemetry reports.

Device time ``ts`` orders events per pile, ties by arrival ``seq``. Latest-value
state is an aggregate of ``max_by`` over ``(ts, seq)``: associative, so it
combines map-side and a chatty pile does not concentrate memory. Episodes need
neighbouring events and use per-pile windows over the liveness events only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.numeric import is_finite, safe_ratio

MESSAGE_TYPES = ("HELLO", "HEARTBEAT", "TELEMETRY", "STATUS", "ACK", "DISCONNECT", "COMMAND")
LIVENESS = ("HELLO", "HEARTBEAT")
MEASURES = ("power_kw", "voltage_v", "current_a", "temperature_c", "session_energy_kwh")
MEASURE_MAX = 100000.0
PROTOCOL_VERSION = "1.0"
OFFLINE_AFTER_SECONDS = 6
ACK_WINDOW_SECONDS = 5
LATE_AFTER_SECONDS = 30
BUSY_FOR_RESTART = ("RESERVED", "CHARGING", "RESTARTING")


def rejection_reason(events: DataFrame, piles: DataFrame) -> DataFrame:
    """Each message with the first rule it breaks (null when accepted).

    Rules in order: type, pile, hello, measure. ``piles`` joins on id for the
    pile check and the HELLO pile number.
    """
    known = piles.select(F.col("id").alias("pile_id"), F.col("pile_no").alias("_pile_no"), F.lit(True).alias("_known"))
    joined = events.join(known, "pile_id", "left")
    measure_ok = F.lit(True)
    for m in MEASURES:
        measure_ok = measure_ok & is_finite(F.col(m)) & (F.col(m) >= 0) & (F.col(m) <= MEASURE_MAX)
    reason = (F.when(~F.coalesce(F.col("type").isin(*MESSAGE_TYPES), F.lit(False)), "type")
              .when(F.col("_known").isNull(), "pile")
              .when((F.col("type") == "HELLO") & ~F.coalesce(
                  (F.col("protocol_version") == PROTOCOL_VERSION) & (F.col("pile_no") == F.col("_pile_no")),
                  F.lit(False)), "hello")
              .when((F.col("type") == "TELEMETRY") & ~F.coalesce(measure_ok, F.lit(False)), "measure"))
    return joined.withColumn("reason", reason).drop("_pile_no", "_known").withColumn(
        "accepted", F.col("reason").isNull())


def _key() -> Column:
    return F.struct("ts", "seq")


def snapshot_state(accepted: DataFrame) -> DataFrame:
    """Per pile, the latest keys and values that the live snapshot is made of.

    Every column is a max / max_by, so this is also a valid streaming
    aggregation and merges across batches by taking maxima again.
    """
    t = F.col("type")
    return accepted.groupBy("pile_id").agg(
        F.max(F.when(t == "HELLO", _key())).alias("hello_key"),
        F.max(F.when(t.isin(*LIVENESS), F.col("ts"))).alias("last_heartbeat_at"),
        F.max_by(F.when(t == "TELEMETRY", F.struct("power_kw", "temperature_c")),
                 F.when(t == "TELEMETRY", _key())).alias("telemetry"),
        F.max_by(F.when((t == "STATUS") & (F.col("status") == "FAULT"), F.col("fault_code")),
                 F.when((t == "STATUS") & (F.col("status") == "FAULT"), _key())).alias("fault_code"),
        F.max(F.when((t == "STATUS") & (F.col("status") == "FAULT"), _key())).alias("fault_key"),
        F.max(F.when((t == "ACK") & (F.col("success") == F.lit(True)), _key())).alias("clear_key"),
        F.max_by(F.when(t.isin("HELLO", "HEARTBEAT", "DISCONNECT"), t),
                 F.when(t.isin("HELLO", "HEARTBEAT", "DISCONNECT"), _key())).alias("link_type"),
    )


def snapshot_from_state(state: DataFrame, as_of: Column) -> DataFrame:
    """Live snapshot at ``as_of`` for piles that sent an accepted HELLO."""
    fault = F.when(F.col("fault_key").isNotNull() & (F.col("clear_key").isNull() | (F.col("clear_key") < F.col(
        "fault_key"))), F.col("fault_code"))
    online = (F.coalesce(F.col("link_type") != "DISCONNECT", F.lit(False))
              & F.coalesce(F.unix_micros(as_of) - F.unix_micros("last_heartbeat_at") <= OFFLINE_AFTER_SECONDS * 1_000_000,
                           F.lit(False)))
    return state.where(F.col("hello_key").isNotNull()).select(
        "pile_id", "last_heartbeat_at", F.col("telemetry.power_kw").alias("power_kw"),
        F.col("telemetry.temperature_c").alias("temperature_c"), fault.alias("fault_code"), online.alias("online"))


def device_snapshot(accepted: DataFrame, as_of: Column) -> DataFrame:
    return snapshot_from_state(snapshot_state(accepted), as_of)


def link_events(accepted: DataFrame) -> DataFrame:
    """HELLO, HEARTBEAT and DISCONNECT rows at or after each pile's first accepted HELLO."""
    first = accepted.where(F.col("type") == "HELLO").groupBy("pile_id").agg(F.min(_key()).alias("first_hello"))
    return accepted.where(F.col("type").isin("HELLO", "HEARTBEAT", "DISCONNECT")).join(first, "pile_id").where(
        _key() >= F.col("first_hello")).select("pile_id", "ts", "seq", "type")


def neighbours(events: DataFrame, live: Column) -> DataFrame:
    """Each event with the previous event, the next event and the next ``live`` event of its pile.

    A pile's timeline is split by UTC day, so a chatty pile is spread over as
    many tasks as it has days. Lookups run inside ``(pile, day)``; the first
    and last rows of a day take their missing neighbour from a per-(pile, day)
    summary (one row per pile and day), whose own ordered pass is short.
    """
    tagged = events.withColumn("_day", F.to_date("ts")).withColumn("_live", live)
    fwd = Window.partitionBy("pile_id", "_day").orderBy("ts", "seq")
    back = Window.partitionBy("pile_id", "_day").orderBy(F.col("ts").desc(), F.col("seq").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = tagged.withColumns({
        "prev_ts": F.lag("ts").over(fwd), "prev_type": F.lag("type").over(fwd),
        "next_ts": F.lead("ts").over(fwd),
        "next_live_ts": F.min(F.when(F.col("_live"), F.col("ts"))).over(back),
    })
    days = tagged.groupBy("pile_id", "_day").agg(
        F.min_by(F.struct("ts", "type"), F.struct("ts", "seq")).alias("first"),
        F.max_by(F.struct("ts", "type"), F.struct("ts", "seq")).alias("last"),
        F.min(F.when(F.col("_live"), F.col("ts"))).alias("first_live"))
    by_day = Window.partitionBy("pile_id").orderBy("_day")
    later_days = Window.partitionBy("pile_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    edges = days.select(
        "pile_id", "_day",
        F.lag("last").over(by_day).alias("_prev_day"), F.lead("first").over(by_day).alias("_next_day"),
        F.min("first_live").over(later_days).alias("_next_live_day"))
    joined = inner.join(edges, ["pile_id", "_day"], "left")
    return joined.select(
        *events.columns,
        F.coalesce(F.col("prev_ts"), F.col("_prev_day.ts")).alias("prev_ts"),
        F.when(F.col("prev_ts").isNotNull(), F.col("prev_type")).otherwise(F.col("_prev_day.type")).alias("prev_type"),
        F.coalesce(F.col("next_ts"), F.col("_next_day.ts")).alias("next_ts"),
        F.coalesce(F.col("next_live_ts"), F.col("_next_live_day")).alias("next_live_ts"))


def offline_episodes(accepted: DataFrame, timeout_seconds: int = OFFLINE_AFTER_SECONDS) -> DataFrame:
    """Every offline episode: by DISCONNECT while online, or by more than ``timeout`` s of silence.

    Among HELLO/HEARTBEAT/DISCONNECT events after a pile's first HELLO, a
    liveness event starts a timeout episode when the next such event comes more
    than ``timeout`` s later (or never); a DISCONNECT starts one when the event
    before it was a liveness event at most ``timeout`` s earlier. The pile is
    back at the next liveness event. Neighbours come from ``neighbours``, which
    keeps a chatty pile from landing in one task.
    """
    live = F.col("type").isin(*LIVENESS)
    marked = neighbours(link_events(accepted), live)
    gap = F.unix_micros(F.col("next_ts")) - F.unix_micros("ts")
    prev_gap = F.unix_micros("ts") - F.unix_micros(F.col("prev_ts"))
    limit = timeout_seconds * 1_000_000
    timeouts = marked.where(live & (F.col("next_ts").isNull() | (gap > limit))).select(
        "pile_id", (F.col("ts") + F.make_interval(secs=F.lit(timeout_seconds))).alias("offline_at"),
        F.lit("timeout").alias("cause"), F.col("next_live_ts").alias("online_at"))
    disconnects = marked.where((F.col("type") == "DISCONNECT") & F.col("prev_type").isin(*LIVENESS)
                               & (prev_gap <= limit)).select(
        "pile_id", F.col("ts").alias("offline_at"), F.lit("disconnect").alias("cause"),
        F.col("next_live_ts").alias("online_at"))
    return timeouts.unionByName(disconnects)


def restart_outcomes(events: DataFrame, accepted: DataFrame, piles: DataFrame, episodes: DataFrame) -> DataFrame:
    """Outcome of each restart command: refused, unmanaged, acked (within 5 s) or timeout.

    The first case that applies decides. Commands to unknown or busy piles are
    refused. A pile without an earlier HELLO is unmanaged. Nothing reaches a pile
    that is offline, so its command times out whatever ACKs follow. ACKs match on
    command id and pile within ``[command ts, ts + 5 s]``.
    """
    commands = events.where(F.col("type") == "COMMAND").select(
        "command_id", "pile_id", F.col("ts").alias("command_ts"), F.col("seq").alias("command_seq"))
    status = piles.select(F.col("id").alias("pile_id"), F.col("status").alias("before_status"), F.lit(True).alias("known"))
    acks = accepted.where(F.col("type") == "ACK").select(
        F.col("command_id").alias("acked_id"), F.col("pile_id").alias("ack_pile"), F.col("ts").alias("ack_ts"),
        F.col("seq").alias("ack_seq"), "success")
    window_end = F.col("command_ts") + F.make_interval(secs=F.lit(ACK_WINDOW_SECONDS))
    answers = commands.join(acks, (F.col("command_id") == F.col("acked_id")) & (F.col("pile_id") == F.col("ack_pile"))
                            & F.col("ack_ts").between(F.col("command_ts"), window_end)).groupBy("command_seq").agg(
        F.min(F.struct("ack_ts", "ack_seq", "success")).alias("ack"))
    first_hello = accepted.where(F.col("type") == "HELLO").groupBy("pile_id").agg(F.min(_key()).alias("first_hello"))
    full = (_with_outage(commands, episodes).join(answers, "command_seq", "left").join(status, "pile_id", "left")
            .join(first_hello, "pile_id", "left"))
    refused = F.col("known").isNull() | F.coalesce(F.col("before_status").isin(*BUSY_FOR_RESTART), F.lit(False))
    managed = F.coalesce(F.col("first_hello") < F.struct(F.col("command_ts").alias("ts"), F.col("command_seq").alias("seq")),
                         F.lit(False))
    acked = F.col("ack").isNotNull()
    outcome = (F.when(refused, "refused").when(~managed, "unmanaged").when(F.col("offline"), "timeout")
               .when(acked, "acked").otherwise("timeout"))
    new_status = (F.when(refused | ~managed, F.col("before_status")).when(F.col("offline"), "OFFLINE")
                  .when(F.coalesce(F.col("ack.success"), F.lit(False)), "AVAILABLE").otherwise("FAULT"))
    return full.select("command_id", "pile_id", "before_status", outcome.alias("outcome"),
                       new_status.alias("new_status"), "command_ts", "command_seq", F.when(
                           outcome == "acked", F.col("ack.ack_ts")).alias("ack_ts"))


def _with_outage(commands: DataFrame, episodes: DataFrame) -> DataFrame:
    """``commands`` with ``offline``: whether the pile was down at that instant.

    A pile's episodes don't overlap, so the last one that began by then decides.
    One ordered pass over both replaces comparing each command with each episode.
    """
    begun = episodes.select("pile_id", F.col("offline_at").alias("command_ts"), F.lit(0).alias("kind"), F.struct(
        F.col("offline_at"), F.col("online_at").isNull().alias("open"), F.col("online_at")).alias("episode"))
    order = Window.partitionBy("pile_id").orderBy("command_ts", "kind").rowsBetween(Window.unboundedPreceding, 0)
    timeline = commands.withColumn("kind", F.lit(1)).unionByName(begun, allowMissingColumns=True).withColumn(
        "episode", F.max("episode").over(order))
    down = F.col("episode.open") | (F.col("episode.online_at") > F.col("command_ts"))
    return timeline.where("kind = 1").withColumn("offline", F.coalesce(down, F.lit(False))).select(
        *commands.columns, "offline")


def telemetry_parts(accepted: DataFrame, minutes: int = 5) -> DataFrame:
    """Sums and maxima per pile and aligned window of device time; parts of several batches can be merged."""
    return accepted.where(F.col("type") == "TELEMETRY").groupBy(
        "pile_id", F.window("ts", f"{minutes} minutes")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("power_kw").alias("power_kw"),
        F.max("temperature_c").alias("temperature_c"), F.max("session_energy_kwh").alias("session_energy_kwh"))


def merge_telemetry(parts: DataFrame) -> DataFrame:
    """Per pile and window: readings, mean power, highest temperature and session energy."""
    return parts.groupBy("pile_id", "window_start").agg(
        F.sum("readings").alias("readings"), (F.sum("power_kw") / F.sum("readings")).alias("mean_power_kw"),
        F.max("temperature_c").alias("max_temperature_c"), F.max("session_energy_kwh").alias("max_session_energy_kwh"))


def fault_rate_daily(accepted: DataFrame, piles: DataFrame) -> DataFrame:
    """Faults per pile type and UTC day with reporting and faulty pile counts.

    Per (type, day, pile) first, so distinct piles are plain counts afterwards.
    """
    typed = accepted.join(piles.select(F.col("id").alias("pile_id"), F.col("type").alias("pile_type")), "pile_id")
    is_fault = (F.col("type") == "STATUS") & (F.col("status") == "FAULT")
    per_pile = typed.groupBy("pile_type", F.to_date("ts").alias("day"), "pile_id").agg(
        F.count_if(is_fault).alias("faults"))
    return per_pile.groupBy(F.col("pile_type").alias("type"), "day").agg(
        F.count(F.lit(1)).alias("reporting_piles"), F.sum("faults").cast("bigint").alias("faults"),
        F.count_if(F.col("faults") > 0).alias("faulty_piles"),
    ).withColumn("fault_rate", safe_ratio(F.col("faulty_piles"), F.col("reporting_piles")))


def heartbeat_gaps(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pile, gaps between consecutive liveness messages: count, max, approximate p50 and p99."""
    live = accepted.where(F.col("type").isin(*LIVENESS)).select("pile_id", "ts", "seq", "type")
    gaps = neighbours(live, F.lit(True)).withColumn(
        "gap", (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1e6).where(F.col("gap").isNotNull())
    return gaps.groupBy("pile_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.max("gap").alias("max_gap_s"),
        F.percentile_approx("gap", [0.5, 0.99], accuracy).alias("q"),
    ).select("pile_id", "gaps", "max_gap_s", F.col("q")[0].alias("p50_gap_s"), F.col("q")[1].alias("p99_gap_s"))


def telemetry_power_quantiles(accepted: DataFrame, piles: DataFrame, accuracy: int = 10000) -> DataFrame:
    tel = accepted.where(F.col("type") == "TELEMETRY").join(
        piles.select(F.col("id").alias("pile_id"), "station_id"), "pile_id")
    return tel.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("power_kw").alias("mean_power_kw"),
        F.percentile_approx("power_kw", [0.5, 0.95], accuracy).alias("q"),
    ).select("station_id", "day", "readings", "mean_power_kw", F.col("q")[0].alias("p50_power_kw"),
             F.col("q")[1].alias("p95_power_kw"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, late ones (> 30 s), the largest delay and negative delays."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    return events.groupBy(F.date_trunc("hour", "received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(delay > LATE_AFTER_SECONDS).alias("late_messages"),
        F.max(delay).alias("max_delay_s"), F.count_if(delay < 0).alias("negative_delay"))


def chatty_piles(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` piles with the most messages and their share of the day's traffic."""
    per = events.where(F.col("pile_id").isNotNull()).groupBy(F.to_date("ts").alias("day"), "pile_id").agg(
        F.count(F.lit(1)).alias("messages"))
    totals = per.groupBy("day").agg(F.sum("messages").alias("total"))
    w = Window.partitionBy("day").orderBy(F.col("messages").desc(), F.col("pile_id").asc())
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "day").select("day", F.col("rank").cast("int"), "pile_id", "messages",
                                          (F.col("messages") / F.col("total")).alias("share"))


# Results stated in SQL (DuckDB, tables as views under their names) for the log reports.
LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
d AS (SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start,
             (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM e)
SELECT hour_start, CAST(COUNT(*) AS BIGINT) AS messages, CAST(COUNT(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_messages,
       MAX(delay) AS max_delay_s, CAST(COUNT(*) FILTER (WHERE delay < 0) AS BIGINT) AS negative_delay
FROM d GROUP BY 1
"""

CHATTY_PILES_DAILY_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event WHERE pile_id IS NOT NULL),
c AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, pile_id, COUNT(*) AS messages FROM e GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY messages DESC, pile_id) AS rank,
             SUM(messages) OVER (PARTITION BY day) AS total FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, pile_id, CAST(messages AS BIGINT) AS messages, messages * 1.0 / total AS share
FROM r WHERE rank <= 10
"""


# Device messages as JSON Lines (one object per line), mapped onto the gateway-log columns.
MESSAGE_SCHEMA = (
    "seq BIGINT, ts STRING, type STRING, pileId BIGINT, pileNo STRING, protocolVersion STRING, powerKw DOUBLE, "
    "voltageV DOUBLE, currentA DOUBLE, temperatureC DOUBLE, sessionEnergyKwh DOUBLE, status STRING, "
    "faultCode STRING, faultMessage STRING, commandId STRING, command STRING, success BOOLEAN")


def parse_device_lines(lines: DataFrame, received_at: Column | None = None) -> DataFrame:
    """Raw message lines (a ``value`` text column) -> gateway-log rows.

    Lines that are not JSON objects come back with ``type`` null (they fail
    the ``type`` rule of ``rejection_reason``). Works the same on a stream from
    ``readStream.text``.
    """
    msg = F.from_json(F.col("value"), MESSAGE_SCHEMA)
    parsed = lines.select(msg.alias("m"), (received_at if received_at is not None else F.current_timestamp()
                                           ).alias("received_at"))
    stamp = F.regexp_replace(F.regexp_replace(F.col("m.ts"), " ", "T"), "Z$", "+00:00")
    return parsed.select(
        F.col("m.seq").alias("seq"),
        F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXXXX][XXX]")).alias("ts"),
        "received_at", F.col("m.type").alias("type"), F.col("m.pileId").alias("pile_id"),
        F.col("m.pileNo").alias("pile_no"), F.col("m.protocolVersion").alias("protocol_version"),
        F.col("m.powerKw").alias("power_kw"), F.col("m.voltageV").alias("voltage_v"),
        F.col("m.currentA").alias("current_a"), F.col("m.temperatureC").alias("temperature_c"),
        F.col("m.sessionEnergyKwh").alias("session_energy_kwh"), F.col("m.status").alias("status"),
        F.col("m.faultCode").alias("fault_code"), F.col("m.faultMessage").alias("fault_message"),
        F.col("m.commandId").alias("command_id"), F.col("m.command").alias("command"),
        F.col("m.success").alias("success"))


# Message checks, first rule wins, one row per seq, in SQL.
DEVICE_EVENT_PARSE_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
j AS (SELECT e.*, p.id AS known, p.pile_no AS real_no FROM e LEFT JOIN charge_pile p ON p.id = e.pile_id),
r AS (SELECT seq, pile_id, type, ts,
        CASE WHEN type NOT IN ('HELLO', 'HEARTBEAT', 'TELEMETRY', 'STATUS', 'ACK', 'DISCONNECT', 'COMMAND') THEN 'type'
             WHEN known IS NULL THEN 'pile'
             WHEN type = 'HELLO' AND NOT COALESCE(protocol_version = '1.0' AND pile_no = real_no, false) THEN 'hello'
             WHEN type = 'TELEMETRY' AND NOT COALESCE(
               isfinite(power_kw) AND power_kw BETWEEN 0 AND 100000 AND isfinite(voltage_v) AND voltage_v BETWEEN 0 AND 100000
               AND isfinite(current_a) AND current_a BETWEEN 0 AND 100000 AND isfinite(temperature_c) AND temperature_c BETWEEN 0 AND 100000
               AND isfinite(session_energy_kwh) AND session_energy_kwh BETWEEN 0 AND 100000, false) THEN 'measure'
        END AS reason FROM j)
SELECT seq, pile_id, type, ts, reason IS NULL AS accepted, reason FROM r
"""


# Live pile state from accepted messages, in SQL.
DEVICE_SNAPSHOT_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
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
FROM k WHERE hello = 1
"""


# Faults per pile type and day, in SQL.
FAULT_RATE_DAILY_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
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
t AS (SELECT p.type AS ptype, CAST(timezone('UTC', a.ts) AS DATE) AS day, a.pile_id,
             COUNT(*) FILTER (WHERE a.type = 'STATUS' AND a.status = 'FAULT') AS faults
      FROM acc a JOIN charge_pile p ON p.id = a.pile_id GROUP BY 1, 2, 3)
SELECT ptype AS type, day, CAST(COUNT(*) AS BIGINT) AS reporting_piles, CAST(SUM(faults) AS BIGINT) AS faults,
       CAST(COUNT(*) FILTER (WHERE faults > 0) AS BIGINT) AS faulty_piles,
       COUNT(*) FILTER (WHERE faults > 0) * 1.0 / COUNT(*) AS fault_rate
FROM t GROUP BY 1, 2
"""


# Five-minute telemetry windows per pile, in SQL.
TELEMETRY_WINDOWS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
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

SELECT pile_id, timezone('UTC', to_timestamp((CAST(floor(epoch(ts)) AS BIGINT) // 300) * 300)) AS window_start, CAST(COUNT(*) AS BIGINT) AS readings,
       AVG(power_kw) AS mean_power_kw, MAX(temperature_c) AS max_temperature_c, MAX(session_energy_kwh) AS max_session_energy_kwh
FROM acc WHERE type = 'TELEMETRY' GROUP BY pile_id, CAST(floor(epoch(ts)) AS BIGINT) // 300
"""


# Offline episodes from neighbouring liveness events, in SQL.
OFFLINE_EPISODES_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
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
acc AS (SELECT e.* FROM r JOIN e USING (seq) WHERE r.reason IS NULL),
fh AS (SELECT pile_id, MIN((ts, seq)) AS first FROM acc WHERE type = 'HELLO' GROUP BY pile_id),
ev AS (SELECT a.pile_id, a.ts, a.seq, a.type FROM acc a JOIN fh USING (pile_id)
       WHERE a.type IN ('HELLO', 'HEARTBEAT', 'DISCONNECT') AND (a.ts, a.seq) >= fh.first),
w AS (SELECT *, LEAD(ts) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS next_ts,
             LAG(ts) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS prev_ts,
             LAG(type) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS prev_type FROM ev),
x AS (SELECT pile_id, ts + INTERVAL 6 SECOND AS offline_at, 'timeout' AS cause, ts AS at FROM w
      WHERE type IN ('HELLO', 'HEARTBEAT') AND (next_ts IS NULL OR epoch_us(next_ts) - epoch_us(ts) > 6000000)
      UNION ALL
      SELECT pile_id, ts, 'disconnect', ts FROM w
      WHERE type = 'DISCONNECT' AND prev_type IN ('HELLO', 'HEARTBEAT') AND epoch_us(ts) - epoch_us(prev_ts) <= 6000000)
SELECT x.pile_id, x.offline_at, x.cause,
       (SELECT MIN(v.ts) FROM ev v WHERE v.pile_id = x.pile_id AND v.type IN ('HELLO', 'HEARTBEAT') AND v.ts > x.at) AS online_at
FROM x
"""


# Restart command outcomes, in SQL.
RESTART_OUTCOMES_SQL = r"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM device_event),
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
acc AS (SELECT e.* FROM r JOIN e USING (seq) WHERE r.reason IS NULL),
fh AS (SELECT pile_id, MIN((ts, seq)) AS first FROM acc WHERE type = 'HELLO' GROUP BY pile_id),
ev AS (SELECT a.pile_id, a.ts, a.seq, a.type FROM acc a JOIN fh USING (pile_id)
       WHERE a.type IN ('HELLO', 'HEARTBEAT', 'DISCONNECT') AND (a.ts, a.seq) >= fh.first),
w AS (SELECT *, LEAD(ts) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS next_ts,
             LAG(ts) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS prev_ts,
             LAG(type) OVER (PARTITION BY pile_id ORDER BY ts, seq) AS prev_type FROM ev),
x AS (SELECT pile_id, ts + INTERVAL 6 SECOND AS offline_at, 'timeout' AS cause, ts AS at FROM w
      WHERE type IN ('HELLO', 'HEARTBEAT') AND (next_ts IS NULL OR epoch_us(next_ts) - epoch_us(ts) > 6000000)
      UNION ALL
      SELECT pile_id, ts, 'disconnect', ts FROM w
      WHERE type = 'DISCONNECT' AND prev_type IN ('HELLO', 'HEARTBEAT') AND epoch_us(ts) - epoch_us(prev_ts) <= 6000000),
eps AS (SELECT x.pile_id, x.offline_at,
               (SELECT MIN(v.ts) FROM ev v WHERE v.pile_id = x.pile_id AND v.type IN ('HELLO', 'HEARTBEAT') AND v.ts > x.at) AS online_at
        FROM x),
cmd AS (SELECT command_id, pile_id, ts, seq FROM e WHERE type = 'COMMAND'),
ack AS (SELECT c.seq, arg_min(COALESCE(a.success, false), (a.ts, a.seq)) AS ok
        FROM cmd c JOIN acc a ON a.type = 'ACK' AND a.command_id = c.command_id AND a.pile_id = c.pile_id
             AND a.ts >= c.ts AND a.ts <= c.ts + INTERVAL 5 SECOND
        GROUP BY c.seq),
cj AS (SELECT c.command_id, c.pile_id, p.status AS before_status, k.seq IS NOT NULL AS acked, k.ok,
             p.id IS NULL OR COALESCE(p.status IN ('RESERVED', 'CHARGING', 'RESTARTING'), false) AS refused,
             COALESCE(fh.first < (c.ts, c.seq), false) AS managed,
             EXISTS (SELECT 1 FROM eps WHERE eps.pile_id = c.pile_id AND eps.offline_at <= c.ts
                     AND (eps.online_at IS NULL OR eps.online_at > c.ts)) AS down
      FROM cmd c LEFT JOIN charge_pile p ON p.id = c.pile_id LEFT JOIN ack k ON k.seq = c.seq
      LEFT JOIN fh ON fh.pile_id = c.pile_id)
SELECT command_id, pile_id, before_status,
       CASE WHEN refused THEN 'refused' WHEN NOT managed THEN 'unmanaged' WHEN acked AND NOT down THEN 'acked' ELSE 'timeout' END AS outcome,
       CASE WHEN refused OR NOT managed THEN before_status WHEN down THEN 'OFFLINE'
            WHEN acked AND ok THEN 'AVAILABLE' ELSE 'FAULT' END AS new_status
FROM cj
"""
