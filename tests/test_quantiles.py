"""Approximate percentiles: each reported value must rank within 1% of n of the exact rank ceil(p * n)."""

import math

from pyspark.sql import functions as F

from voltgrid.plans import devices as device_plans
from voltgrid.plans import sessions as session_plans


def _rank_ok(values, reported, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = sum(1 for v in values if v < reported) + 1
    hi = sum(1 for v in values if v <= reported)
    slack = 0.01 * n
    return lo - slack <= target <= hi + slack


def test_duration_quantiles(spark, medium):
    sessions = session_plans._sessions(spark, medium).select("station_id", "duration_seconds").collect()
    by_station = {}
    for s in sessions:
        by_station.setdefault(s.station_id, []).append(s.duration_seconds)
    for r in session_plans.session_duration_quantiles(spark, medium).collect():
        values = by_station[r.station_id]
        assert r.sessions == len(values)
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _rank_ok(values, v, p), (r.station_id, p)


def test_power_quantiles(spark, small):
    accepted = device_plans.accepted_events(spark, small).where(F.col("type") == "TELEMETRY")
    from voltgrid.sources.tables import read_table

    piles = {r.id: r.station_id for r in read_table(spark, small, "charge_pile").collect()}
    groups = {}
    for e in accepted.select("pile_id", "ts", "power_kw").collect():
        groups.setdefault((piles[e.pile_id], e.ts.date()), []).append(e.power_kw)
    for r in device_plans.telemetry_power_quantiles(spark, small).collect():
        values = groups[(r.station_id, r.day)]
        assert r.readings == len(values)
        assert math.isclose(r.mean_power_kw, sum(values) / len(values), rel_tol=1e-9)
        assert _rank_ok(values, r.p50_power_kw, 0.5) and _rank_ok(values, r.p95_power_kw, 0.95)


def test_heartbeat_gap_quantiles(spark, small):
    accepted = device_plans.accepted_events(spark, small).where(F.col("type").isin("HELLO", "HEARTBEAT"))
    by_pile = {}
    for e in accepted.select("pile_id", "ts", "seq").orderBy("pile_id", "ts", "seq").collect():
        by_pile.setdefault(e.pile_id, []).append(e.ts)
    for r in device_plans.heartbeat_gap_quantiles(spark, small).collect():
        times = by_pile[r.pile_id]
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert r.gaps == len(gaps) and math.isclose(r.max_gap_s, max(gaps), rel_tol=1e-9)
        assert _rank_ok(gaps, r.p50_gap_s, 0.5) and _rank_ok(gaps, r.p99_gap_s, 0.99)
