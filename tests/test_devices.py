"""Device log: offline episodes against a Python scan, stream against batch with a restart."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows_of
from voltgrid.operators import devices as ops
from voltgrid.plans import devices as plans
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_table
from voltgrid.streaming import devices as stream


def _episodes_by_hand(events):
    out = set()
    for pile, g in events.groupby("pile_id"):
        g = g.sort_values(["ts", "seq"])
        hellos = g[g.type == "HELLO"]
        if hellos.empty:
            continue
        first = (hellos.iloc[0].ts, hellos.iloc[0].seq)
        g = g[[(t, s) >= first for t, s in zip(g.ts, g.seq)]]
        g = g[g.type.isin(["HELLO", "HEARTBEAT", "DISCONNECT"])]
        online, last_live, open_episode = False, None, None
        for e in g.itertuples():
            if online and e.ts - last_live > pd.Timedelta(seconds=6):
                open_episode = (last_live + pd.Timedelta(seconds=6), "timeout")
                online = False
            if e.type == "DISCONNECT":
                if online:
                    open_episode = (e.ts, "disconnect")
                    online = False
            else:
                if open_episode is not None:
                    out.add((pile, open_episode[0], open_episode[1], e.ts))
                    open_episode = None
                online, last_live = True, e.ts
        if online:
            open_episode = (last_live + pd.Timedelta(seconds=6), "timeout")
        if open_episode is not None:
            out.add((pile, open_episode[0], open_episode[1], None))
    return out


def test_offline_episodes_match_scan(spark, small):
    accepted = plans.accepted_events(spark, small)
    events = accepted.select("pile_id", "ts", "seq", "type").toPandas()
    events["ts"] = pd.to_datetime(events["ts"])
    want = _episodes_by_hand(events)
    got = set()
    for r in ops.offline_episodes(accepted).collect():
        got.add((r.pile_id, pd.Timestamp(r.offline_at), r.cause, None if r.online_at is None else pd.Timestamp(r.online_at)))
    assert got == want


def test_stream_equals_batch_across_restart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    src = tempfile.mkdtemp(prefix="voltgrid-stream-src-")
    log = spark.read.parquet(os.path.join(root, "device_event.parquet"))
    parts = log.withColumn("_p", F.floor(F.col("seq") % 4)).repartition(4, "_p")
    parts.drop("_p").write.parquet(os.path.join(src, "all"))
    files = sorted(f for f in os.listdir(os.path.join(src, "all")) if f.endswith(".parquet"))
    feed = os.path.join(src, "feed")
    os.makedirs(feed)
    workspace = Workspace.fresh(spark, "test_stream")
    # First run sees half of the files, then the query stops; the second run resumes from its checkpoint.
    for f in files[: len(files) // 2]:
        os.link(os.path.join(src, "all", f), os.path.join(feed, f))
    stream.run_monitor(spark, root, workspace, source=feed, max_files_per_trigger=1)
    for f in files[len(files) // 2:]:
        os.link(os.path.join(src, "all", f), os.path.join(feed, f))
    stream.run_monitor(spark, root, workspace, source=feed, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in stream.monitor_snapshot(spark, workspace, plans.DEVICE_AS_OF).collect())
    want = sorted(tuple(r) for r in plans.device_snapshot(spark, root).collect())
    assert got == want
    accepted = spark.read.parquet(workspace.path("accepted"))
    columns = ["seq", "pile_id", "type", "ts"]
    streamed = sorted(map(tuple, accepted.select(*columns).collect()))
    assert streamed == sorted(map(tuple, plans.accepted_events(spark, root).select(*columns).collect()))


def test_telemetry_windows_in_several_batches(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    feed = os.path.join(tempfile.mkdtemp(prefix="voltgrid-telemetry-"), "feed")
    log = spark.read.parquet(os.path.join(root, "device_event.parquet"))
    log.union(log.where("seq % 5 = 0")).repartition(5).write.parquet(feed)
    workspace = Workspace.fresh(spark, "test_telemetry")
    stream.start_gateway(spark, stream.gateway_stream(spark, feed, 1), read_table(spark, root, "charge_pile"), workspace,
                         summaries={"telemetry": ops.telemetry_parts}).awaitTermination()
    parts = spark.read.parquet(workspace.path("telemetry"))
    assert parts.select("batch").distinct().count() > 1
    assert_same(rows_of(ops.merge_telemetry(parts)),
                rows_of(ops.merge_telemetry(ops.telemetry_parts(plans.accepted_events(spark, root)))))


def test_status_hours(spark):
    from voltgrid.operators.interruptions import station_status_hours

    # Made-up piles and status changes.
    piles = spark.createDataFrame([(1, 7, "AVAILABLE"), (2, 7, "FAULT"), (3, 8, "OFFLINE")], "id BIGINT, station_id BIGINT, status STRING")
    changes = spark.createDataFrame([
        (1, "2026-05-04 10:15:00", 5, "CHARGING"), (1, "2026-05-04 11:30:00", 6, "RESERVED"),
        (1, "2026-05-04 11:30:00", 7, "AVAILABLE"), (2, "2026-05-04 12:59:30", 9, "AVAILABLE")],
        "pile_id BIGINT, ts STRING, place INT, after_status STRING").withColumn("ts", F.to_timestamp("ts"))
    got = {(r.station_id, r.hour_start.hour): r for r in station_status_hours(changes, piles).collect()}
    assert set(got) == {(s, h) for s in (7, 8) for h in (10, 11, 12)}
    assert (got[7, 10].available_minutes, got[7, 10].charging_minutes, got[7, 10].fault_minutes) == (15, 45, 60)
    assert (got[7, 11].available_minutes, got[7, 11].charging_minutes, got[7, 11].reserved_minutes) == (30, 30, 0)
    assert (got[7, 12].available_minutes, got[7, 12].fault_minutes, got[7, 11].station_load) == (60.5, 59.5, 0.25)
    assert got[8, 12].offline_minutes == 60 and got[8, 12].total_pile_count == 1
    assert station_status_hours(changes.limit(0), piles).count() == 0


def test_reasons(spark, small):
    parsed = plans.device_event_parse(spark, small)
    assert parsed.count() == parsed.select("seq").distinct().count()
    reasons = {r.reason for r in parsed.select("reason").distinct().collect()}
    assert reasons <= {None, "type", "pile", "hello", "measure"}


def test_heartbeat_gaps_match_scan(spark, small):
    accepted = plans.accepted_events(spark, small)
    live = accepted.where(F.col("type").isin("HELLO", "HEARTBEAT")).select("pile_id", "ts", "seq").toPandas()
    want = {}
    for pile, g in live.sort_values(["ts", "seq"]).groupby("pile_id"):
        gaps = g.ts.diff().dropna().dt.total_seconds()
        if len(gaps):
            want[pile] = (len(gaps), round(gaps.max(), 6))
    got = {r.pile_id: (r.gaps, round(r.max_gap_s, 6)) for r in ops.heartbeat_gaps(accepted).collect()}
    assert got == want


def test_json_lines_parse_to_log_rows(spark, small):
    from voltgrid.sources.tables import read_table

    # Made-up device messages, one malformed.
    lines = spark.createDataFrame([
        ('{"seq": 1, "ts": "2025-03-01T08:00:00Z", "type": "HELLO", "pileId": 1, "pileNo": "P001", '
         '"protocolVersion": "1.0"}',),
        ('{"seq": 2, "ts": "2025-03-01T08:00:02Z", "type": "TELEMETRY", "pileId": 1, "powerKw": 20.5, '
         '"voltageV": 380, "currentA": 50, "temperatureC": 30, "sessionEnergyKwh": 0.1}',),
        ('not json',),
    ], "value STRING")
    rows = ops.parse_device_lines(lines).collect()
    assert rows[0].type == "HELLO" and rows[0].pile_no == "P001" and rows[1].power_kw == 20.5
    checked = ops.rejection_reason(ops.parse_device_lines(lines), read_table(spark, small, "charge_pile")).collect()
    assert [r.reason for r in checked][2] == "type"
