"""Session ETL: parsing, classification order, hourly allocation, peaks and the gap-free series."""

import datetime as dt

from pyspark.sql import functions as F

from voltgrid.operators import sessions as ops
from voltgrid.plans import sessions as session_plans
from voltgrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _raw(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMAS["raw_session"])
    return frame.withColumn("row_number", F.monotonically_increasing_id() + 1)


def _mapping(spark, key="HARBOUR QUAY|04999", station=1, ports=2):
    return spark.createDataFrame([(key, station, ports)], "source_key STRING, station_id BIGINT, port_count INT")


def _row(start, duration, energy, address="Harbour Quay", postcode="04999"):
    # A made-up feed row for the tests.
    return (start, "DOCK 7", duration, energy, address, None, "Seahaven", "ME", postcode)


def test_overlapping_sessions_share_an_hour(spark):
    raw = _raw(spark, [_row("2024-06-10T07:15:00+00:00", "01:30:00", "6.0"),
                       _row("2024-06-10T08:30:00+00:00", "00:20:00", "1.2")])
    classified = ops.classify(raw, _mapping(spark, ports=3), from_date="2024-01-01T00:00:00Z")
    first, second = ops.hourly_load(ops.accepted_sessions(classified)).orderBy("hour_start").collect()
    assert (first.session_starts, first.peak_occupied_count, second.session_starts, second.peak_occupied_count) == (1, 1, 1, 2)
    assert (first.charging_pile_minutes, first.energy_kwh, first.average_available_count) == (45.0, 3.0, 2.25)
    assert abs(second.charging_pile_minutes - 65) < 1e-9 and abs(second.energy_kwh - 4.2) < 1e-9
    assert first.station_load == 0.25 and abs(second.station_load - 65 / 180) < 1e-3


def test_parsers(spark):
    from voltgrid.functions.text import source_key

    frame = spark.createDataFrame([("31:07:45", "  12   mill Lane ", "0456", " 25e-1 ")],
                                  "d STRING, a STRING, z STRING, e STRING")
    row = frame.select(ops.parse_duration_seconds(F.col("d")).alias("s"), ops.parse_energy(F.col("e")).alias("e"),
                       source_key(F.col("a"), F.col("z")).alias("k")).collect()[0]
    assert row.s == 112065
    assert row.e == 2.5
    assert row.k == "12 MILL LANE|0456"


def test_absurd_duration_is_invalid(spark):
    # Made-up rows: hours that fit 64 bits, but not as seconds.
    rows = [_row("2025-04-01T10:00:00-04:00", f"{hours}:00:00", "5") for hours in ("9999999999999999", "30")]
    assert [r.status for r in ops.classify(_raw(spark, rows), _mapping(spark)).orderBy("duration_seconds").collect()] == ["invalid", "accepted"]


def test_first_status_wins(spark):
    # Made-up feed rows covering each rule.
    rows = [
        _row("2025-03-02T10:00:00", "01:00:00", "1.0"),               # no offset -> invalid
        _row("2025-03-02T10:00:00-05:00", "1:75:00", "1.0"),          # minutes out of range -> invalid
        _row("2025-03-02T10:00:00-05:00", "00:00:00", "1.0", "Nowhere"),  # unmapped beats zero duration
        _row("2025-03-02T10:00:00-05:00", "00:00:00", "1.0"),         # zero duration -> invalid
        _row("2025-03-02T10:00:00-05:00", "01:00:00", "NaN"),         # NaN energy -> invalid
        _row("2025-02-20T10:00:00-05:00", "01:00:00", "1.0"),         # too early
        _row("2025-03-02 10:00:00-05:00", " 01:00:00 ", " 2.5 "),     # space separator, padding -> accepted
        _row("garbage", "01:00:00", "1.0"),
    ]
    got = [r.status for r in ops.classify(_raw(spark, rows), _mapping(spark)).orderBy("row_number").collect()]
    assert got == ["invalid", "invalid", "unmapped", "invalid", "invalid", "before_from_date", "accepted", "invalid"]


def test_back_to_back_sessions_do_not_overlap(spark):
    raw = _raw(spark, [_row("2025-03-02T10:00:00+00:00", "01:00:00", "1.0"),
                       _row("2025-03-02T11:00:00+00:00", "01:00:00", "1.0"),
                       _row("2025-03-02T10:30:00+00:00", "00:10:00", "1.0")])
    sessions = ops.accepted_sessions(ops.classify(raw, _mapping(spark)))
    peaks = {r.h: r.peak_occupied_count for r in ops.hourly_peak(sessions).collect()}
    base = int(dt.datetime(2025, 3, 2, 10, tzinfo=UTC).timestamp()) // 3600
    assert peaks == {base: 2, base + 1: 1}


def test_level_carries_through_idle_hours(spark):
    raw = _raw(spark, [_row("2025-03-02T10:30:00+00:00", "03:00:00", "3.0"),
                       _row("2025-03-02T10:40:00+00:00", "00:05:00", "1.0")])
    sessions = ops.accepted_sessions(ops.classify(raw, _mapping(spark)))
    peaks = sorted((r.h, r.peak_occupied_count) for r in ops.hourly_peak(sessions).collect())
    assert [p for _, p in peaks] == [2, 1, 1, 1]


def _broadcast_parts(frame):
    """The text of every broadcast step in the plan that ``frame`` was run with, with all steps below it."""
    frame.collect()
    lines = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            yield "\n".join(lines[i:end])


def _broadcasts_series(frame):
    return sum("sequence(" in part and "min(h" in part or "sequence(h#" in part for part in _broadcast_parts(frame))


def _year_apart(spark):
    # Two made-up sessions, a year apart: two rows that grow into thousands.
    hour, year = 3600, 365 * 24
    return spark.createDataFrame([(1, 2, 0, hour, 1.0), (1, 2, year * hour, (year + 1) * hour, 1.0)], (
        "station_id BIGINT, port_count INT, start_s BIGINT, end_s BIGINT, energy_kwh DOUBLE")).checkpoint()


def test_filled_series_is_not_broadcast(spark):
    year = 365 * 24
    hourly = ops.hourly_load(_year_apart(spark))
    assert not _broadcasts_series(hourly)
    rows = hourly.orderBy("hour_start").collect()
    assert len(rows) == year + 1
    assert [r.peak_occupied_count for r in rows] == [1] + [0] * (year - 1) + [1]
    assert [r.session_starts for r in rows] == [1] + [0] * (year - 1) + [1]


def test_quality_report_does_not_broadcast_the_series(spark):
    classified = spark.createDataFrame([("accepted",)] * 2, "status STRING")
    report = ops.quality_report(classified, ops.hourly_load(_year_apart(spark)))
    # Only the series' one-row summary may be broadcast.
    assert _broadcasts_series(report) <= 1
    assert report.first().hourly_rows == 365 * 24 + 1


def test_weekly_profile_does_not_broadcast_the_series(spark):
    profile = ops.weekly_profile(ops.hourly_load(_year_apart(spark)), "UTC")
    assert not _broadcasts_series(profile)
    assert sum(r.hours for r in profile.collect()) == 365 * 24 + 1


def test_history_rules_share_one_pass(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [(1, 0, 0.5, 1, 1.0, 4), (1, 0, 0.5, 1, 1.0, 4), (1, 1, 1.5, 1, 1.0, 4), (1, 3, 0.5, -1, 1.0, 4),
            (2, 0, 0.5, 1, 1.0, 4), (2, 1, None, 1, 1.0, 5), (3, 0, 0.1, 0, 0.0, 2), (3, 1, 0.1, 0, 0.0, 2)]
    history = spark.createDataFrame([(s, start + dt.timedelta(hours=h), *rest) for s, h, *rest in rows], (
        "station_id BIGINT, hour_start TIMESTAMP, station_load DOUBLE, session_starts INT, energy_kwh DOUBLE, total_pile_count INT"))
    found = ops.history_violations(history)
    first = int(start.timestamp())
    assert sorted((r.rule, r.station_id, (r.at - first) // 3600) for r in found.select(
        "rule", "station_id", F.unix_seconds("hour_start").alias("at")).collect()) == [
        ("capacity", 2, 0), ("capacity", 2, 1), ("duplicate_hour", 1, 0), ("load_range", 1, 1), ("load_range", 2, 1),
        ("negative", 1, 3), ("step", 1, 0), ("step", 1, 3)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1


def test_allocation_conserves_time_and_energy(spark, small):
    from voltgrid.plans import sessions as plans

    alloc = plans.hourly_allocation(spark, small)
    sessions = plans._sessions(spark, small)
    a = alloc.groupBy("station_id").agg(F.sum("overlap_seconds").alias("s"), F.sum("energy_kwh").alias("e"))
    b = sessions.groupBy("station_id").agg(F.sum("duration_seconds").alias("s"), F.sum("energy_kwh").alias("e"))
    got = {r.station_id: (r.s, r.e) for r in a.collect()}
    want = {r.station_id: (r.s, r.e) for r in b.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 1e-6


def test_peak_matches_brute_force(spark, small):
    """Peak per hour against a direct scan of every session boundary."""
    from voltgrid.plans import sessions as plans

    sessions = plans._sessions(spark, small).select("station_id", "start_s", "end_s").collect()
    got = {(r.station_id, r.h): r.peak_occupied_count for r in ops.hourly_peak(plans._sessions(spark, small)).collect()}
    by_station = {}
    for s in sessions:
        by_station.setdefault(s.station_id, []).append((s.start_s, s.end_s))
    for station, spans in by_station.items():
        instants = sorted({t for span in spans for t in span})
        for (st, h), peak in got.items():
            if st != station:
                continue
            lo, hi = h * 3600, (h + 1) * 3600
            probes = [lo] + [t for t in instants if lo <= t < hi]
            want = max(sum(1 for a, b in spans if a <= t < b) for t in probes)
            assert peak == want, (station, h)


def test_session_import_is_all_or_nothing_and_idempotent(spark, small):
    from voltgrid.plans import sessions as plans
    from voltgrid.plans.store import Workspace

    ws = Workspace.fresh(spark, "test_import")
    first = plans.run_session_import(spark, small, ws, "batch-1")
    again = plans.run_session_import(spark, small, ws, "batch-1")
    assert again["already_imported"] and again["attempt"] == first["attempt"]
    assert spark.read.parquet(ws.path("_commits")).count() == 1
    hourly = ws.read_committed("hourly", "batch-1")
    assert hourly.count() == first["hourly_rows"]
    assert hourly.where("station_load > 1").count() == 0


def test_quality_counts_add_up(spark, small):
    from voltgrid.plans import sessions as plans

    q = plans.session_quality_report(spark, small).collect()[0]
    assert q.source_rows == q.invalid_rows + q.unmapped_rows + q.before_from_date_rows + q.accepted_rows


def test_mapping_document_and_history_reader(spark, tmp_path):
    import json

    from voltgrid.sources.tables import read_history, read_station_mapping

    good = {"schemaVersion": "1.0", "calendarTimezone": "America/New_York",
            "stations": [{"sourceKey": "HARBOUR QUAY|04999", "stationId": 1, "sourcePortCount": 2, "projectPileCount": 4}]}
    path = tmp_path / "mapping.json"
    path.write_text(json.dumps(good))
    rows = read_station_mapping(spark, str(path)).collect()
    assert [(r.source_key, r.station_id, r.port_count, r.project_pile_count) for r in rows] == [
        ("HARBOUR QUAY|04999", 1, 2, 4)]
    bad = dict(good, stations=good["stations"] * 2)
    path.write_text(json.dumps(bad))
    import pytest

    with pytest.raises(ValueError):
        read_station_mapping(spark, str(path))
    hist = tmp_path / "history.csv"
    hist.write_text("timestamp,station_id,source_port_count,session_starts,energy_kwh,station_load\n"
                    "2025-01-01T00:00:00Z,1,4,1,2.0,0.25\n2025-01-01 01:00:00+00:00,1,4,0,0.0,0.0\n")
    got = read_history(spark, str(hist)).orderBy("hour_start").collect()
    assert [r.total_pile_count for r in got] == [4, 4]
    assert got[1].hour_start - got[0].hour_start == dt.timedelta(hours=1)


def test_csv_feed_reader(spark, tmp_path):
    from voltgrid.sources.tables import read_raw_sessions_csv

    # A made-up feed file with a byte-order mark and no optional columns.
    path = tmp_path / "feed.csv"
    path.write_bytes("﻿start_date;charging_time_hh_mm_ss;energy_kwh;address_1;zip_postal_code\n"
                     "2023-01-01T00:30:00+00:00;01:00:00;4.0;Harbour Quay;00000\n"
                     "2023-01-01T02:00:00+00:00;00:30:00;2.0;Harbour Quay;00000\n".encode("utf-8"))
    rows = read_raw_sessions_csv(spark, str(path)).orderBy("row_number").collect()
    assert [r.row_number for r in rows] == [1, 2]
    assert rows[0].start_date == "2023-01-01T00:30:00+00:00" and rows[0].station_name is None
    bad = tmp_path / "bad.csv"
    bad.write_text("start_date;energy_kwh\nx;1\n")
    import pytest

    with pytest.raises(ValueError):
        read_raw_sessions_csv(spark, str(bad))


def test_stored_sessions_use_all_shuffle_partitions(spark, small):
    # Its one small file is read by a single task.
    assert session_plans._sessions(spark, small).rdd.getNumPartitions() == 4


def test_quality_report_deals_its_sessions_out(spark, small, monkeypatch):
    parts, load = [], ops.hourly_load
    monkeypatch.setattr(ops, "hourly_load", lambda sessions: parts.append(sessions.rdd.getNumPartitions()) or load(sessions))
    assert session_plans.session_quality_report(spark, small).count() == 1 and parts == [4]
