"""Pile status: rules by hand, and the stream against the batch replay."""

import os
import tempfile

from pyspark.sql import functions as F

from voltgrid.operators import interruptions
from voltgrid.operators import pile_status as ops
from voltgrid.plans import devices as plans
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_table
from voltgrid.streaming import piles as stream

PILE = "id BIGINT, status STRING, current_order_id BIGINT"


def replayed(spark, events, status="AVAILABLE", clock=None):
    """Transitions of one pile from (second, event, order, command, success) rows; orders and messages are told apart by name."""
    rows = [(1, int(second * 1_000_000), ops.ORDER if event in ("CREATE", "START", "STOP", "CANCEL") else ops.MESSAGE, number, event, *more,
             *[None] * (3 - len(more))) for number, (second, event, *more) in enumerate(events)]
    states = ops.stored_states(spark.createDataFrame([(1, status, None)], PILE))
    found = ops.replay(spark.createDataFrame(rows, ops.EVENTS).repartition(3), states, clock)
    return [(r.at / 1_000_000, r.event, r.order_id, r.after_status) for r in found.orderBy("at", "place").collect()]


def test_rules(spark):
    # Made-up logs of one pile.
    down = (None, "DEVICE_OFFLINE", None, "OFFLINE")
    assert replayed(spark, [(0, "HELLO"), (1, "CREATE", 7), (2, "START", 7), (2, "START", 8), (4, "HEARTBEAT"), (20, "HELLO"), (21, "DISCONNECT")]) == [
        (1, "ORDER_CREATED", 7, "RESERVED"), (2, "CHARGING_STARTED", 7, "CHARGING"), (10, "DEVICE_OFFLINE", 7, "OFFLINE"),
        (20, "DEVICE_RECONNECTED", None, "AVAILABLE"), (21, *down[1:])]
    # A fault of an offline pile counts, and a HELLO doesn't mend it.
    assert replayed(spark, [(0, "HELLO"), (1, "DISCONNECT"), (2, "FAULT"), (3, "HELLO"), (4, "CREATE", 7), (5, "DISCONNECT")]) == [
        (1, *down[1:]), (2, "DEVICE_FAULT", None, "FAULT"), (5, *down[1:])]
    # A restart ends with its own ACK or after five seconds, and silence meanwhile changes nothing.
    assert replayed(spark, [(0, "HELLO"), (1, "COMMAND", None, "a"), (2, "ACK", None, "b", True), (6, "ACK", None, "a", True), (6, "DISCONNECT"),
                            (7, "HELLO"), (8, "COMMAND", None, "c"), (9, "DISCONNECT"), (14, "ACK", None, "c", True)]) == [
        (1, "PILE_RESTART", None, "RESTARTING"), (6, "PILE_RESTART", None, "AVAILABLE"), (6, *down[1:]),
        (7, "DEVICE_RECONNECTED", None, "AVAILABLE"), (8, "PILE_RESTART", None, "RESTARTING"), (13, "PILE_RESTART", None, "FAULT")]


def test_silence_is_noticed_by_the_clock(spark):
    beats = [(0, "HELLO"), (2, "HEARTBEAT"), (4, "HEARTBEAT")]
    assert replayed(spark, beats, clock=10_000_000) == []
    assert replayed(spark, beats, clock=10_000_001) == [(10, "DEVICE_OFFLINE", None, "OFFLINE")]


def _rows(frame):
    return sorted(map(tuple, frame.select(*stream.AUDIT).collect()), key=repr)


def test_stream_equals_replay_in_any_order(spark, data_dir):
    """Rows in random order, delivered copies, many batches and a restart give the transitions of the whole log."""
    root = os.path.join(data_dir, "odd")
    feed, held = tempfile.mkdtemp(prefix="voltgrid-piles-"), tempfile.mkdtemp(prefix="voltgrid-held-")
    for name in ("device_event", "order_event"):
        log = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        log.union(log.where("seq % 7 = 0")).repartition(3, F.xxhash64("seq", F.rand(4))).write.parquet(os.path.join(held, f"{name}.parquet"))
        os.makedirs(os.path.join(feed, f"{name}.parquet"))
    piles, workspace = read_table(spark, root, "charge_pile"), Workspace.fresh(spark, "test_piles")
    for some in (slice(0, 1), slice(1, None)):
        for name in os.listdir(feed):
            for file in sorted(f for f in os.listdir(os.path.join(held, name)) if f.endswith(".parquet"))[some]:
                os.link(os.path.join(held, name, file), os.path.join(feed, name, file))
        stream.start_pile_status(spark, stream.pile_events(spark, feed, piles, 1), piles, workspace).awaitTermination()
    stream.close_stream(spark, piles, workspace)
    whole = plans.pile_transitions(spark, root)
    assert _rows(stream.audit_log(spark, workspace)) == _rows(whole)
    assert spark.read.parquet(workspace.path("progress")).count() >= 3


def test_open_outage_is_logged_once(spark):
    """A pile that falls silent is reported while another goes on, and a delayed heartbeat takes the report back."""
    piles, workspace = spark.createDataFrame([(1, "AVAILABLE", None), (2, "AVAILABLE", None)], PILE), Workspace.fresh(spark, "test_outage")

    def batch(number, rows):
        # Made-up messages: (pile, second, event).
        events = [(pile, second * 1_000_000, ops.MESSAGE, 100 * pile + second, event, None, None, None) for pile, second, event in rows]
        spark.createDataFrame(events, ops.EVENTS).write.parquet(f"{workspace.path('events')}/batch={number}")
        stream._advance(spark, workspace, piles, number)
        return [(r.pile_id, r.after_status, r.change) for r in spark.read.parquet(f"{workspace.path('audit')}/batch={number}").collect()]

    assert batch(0, [(1, 0, "HELLO"), (2, 0, "HELLO")]) == []
    assert batch(1, [(2, 5, "HEARTBEAT"), (2, 9, "HEARTBEAT")]) == [(1, "OFFLINE", 1)]
    assert batch(2, [(2, 12, "HEARTBEAT")]) == []
    assert batch(3, [(1, 6, "HEARTBEAT")]) == [(1, "OFFLINE", -1)]


def test_hours_are_summed_by_station_in_many_tasks(spark):
    # Made-up piles whose single change makes long spells: a few rows that grow into thousands of hours.
    piles = spark.createDataFrame([(i, i % 40, "AVAILABLE") for i in range(80)], "id BIGINT, station_id BIGINT, status STRING")
    changes = spark.createDataFrame([(i, 0, "CHARGING", i * 3600) for i in range(80)],
                                    "pile_id BIGINT, place INT, after_status STRING, s BIGINT")
    hours = interruptions.station_status_hours(changes.withColumn("ts", F.timestamp_seconds("s")), piles)
    rows = hours.collect()
    assert len(rows) == 40 * 80
    assert sum(r.charging_minutes for r in rows) == 60 * sum(range(1, 81))
    plan = hours._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    grown = next(i for i, line in enumerate(plan) if "Generate explode(sequence(" in line)
    below = next(line for line in plan[grown:] if "Exchange" in line)
    assert "hashpartitioning(station_id" in below and "REPARTITION_BY_NUM" in below
