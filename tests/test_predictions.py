"""Prediction document rules and the idempotent import."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from voltgrid.plans import geo as geo_plans
from voltgrid.plans import predictions as plans
from voltgrid.plans.store import Workspace


def _doc(**item_changes):
    # Made-up prediction batch for the test.
    item = {"stationId": 8, "predictionTime": "2027-02-10T06:00:00+08:00", "horizon": "6h", "predictedLoad": 0.31,
            "predictedAvailableCount": 2, "peakLevel": "LOW", "modelName": "trees-6h", "mae": 0.05, "rmse": 0.07,
            "generatedAt": "2027-02-10T00:00:00+08:00"}
    item.update(item_changes)
    item = {k: v for k, v in item.items() if v is not ...}
    return json.dumps({"schemaVersion": "1.0", "batchId": "b1", "predictions": [item]})


def test_levels(spark):
    from voltgrid.functions.numeric import load_level

    frame = spark.createDataFrame([(0.399,), (0.4,), (0.699,), (0.7,)], "x DOUBLE")
    assert [r[0] for r in frame.select(load_level(F.col("x"))).collect()] == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up stations, piles and uploads: two batches that import, one sent twice, one for an unknown station."""
    folder = str(tmp_path_factory.mktemp("uploads"))

    def item(station, horizon, load, free, level):
        return json.loads(_doc(stationId=station, horizon=horizon, predictedLoad=load, predictedAvailableCount=free,
                               peakLevel=level))["predictions"][0]

    first = [item(1, "1h", 0.2, 2, "LOW"), item(2, "1h", 0.75, 1, "HIGH"), item(1, "6h", 0.5, 1, "LOW")]
    batches = [("a", first), ("a", first), ("b", [item(2, "1h", 0.5, 1, "MEDIUM")]), ("c", [item(99, "1h", 0.5, 1, "MEDIUM")])]
    tables = {
        "prediction_doc": [(name, dt.datetime(2027, 2, 9, 20, i), json.dumps(
            {"schemaVersion": "1.0", "batchId": name, "predictions": items})) for i, (name, items) in enumerate(batches)],
        "charge_station": [(1, "North", 31.9, 118.7, "NORMAL"), (2, "South", 31.8, 118.7, "NORMAL")],
        "charge_pile": [(i, 1 if i < 4 else 2, "AVAILABLE") for i in range(1, 6)]}
    schemas = {"prediction_doc": "batch_id STRING, received_at TIMESTAMP, document STRING",
               "charge_station": "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, status STRING",
               "charge_pile": "id BIGINT, station_id BIGINT, status STRING"}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _imported(workspace):
    rows = workspace.read_all_committed("prediction", plans.IMPORTS).collect()
    return sorted((r.prediction_id, r.batch_id, r.station_id, r.horizon, r.predicted_load) for r in rows)


def test_import_is_idempotent_and_survives_a_stop(spark, root, monkeypatch):
    clean, stopped = Workspace.fresh(spark, "import_clean"), Workspace.fresh(spark, "import_stopped")
    outcomes = {(r.batch_id, r.received_at.minute): (r.outcome, r.rows_imported)
                for r in plans.run_prediction_import(spark, root, clean).collect()}
    assert outcomes == {("a", 0): ("imported", 3), ("a", 1): ("already_imported", 0), ("b", 2): ("imported", 1),
                        ("c", 3): ("rejected", 0)}
    want = _imported(clean)
    assert want == [(1, "a", 1, "1h", 0.2), (2, "a", 2, "1h", 0.75), (3, "a", 1, "6h", 0.5), (4, "b", 2, "1h", 0.5)]
    assert all(r.outcome != "imported" for r in plans.run_prediction_import(spark, root, clean).collect())
    assert _imported(clean) == want

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "commit", stop)
        with pytest.raises(RuntimeError):
            plans.run_prediction_import(spark, root, stopped)
    plans.run_prediction_import(spark, root, stopped)
    assert _imported(stopped) == want


def test_readers_of_imported_predictions(spark, root):
    def rows(job, *columns):
        return sorted(tuple(r[c] for c in columns) for r in job(spark, root).collect())

    assert rows(plans.latest_predictions, "station_id", "horizon", "prediction_id") == [(1, "1h", 1), (1, "6h", 3), (2, "1h", 4)]
    assert rows(plans.list_predictions, "station_name", "horizon", "rank", "prediction_id") == [
        ("North", "1h", 1, 1), ("North", "6h", 1, 3), ("South", "1h", 1, 2), ("South", "1h", 2, 4)]
    assert rows(plans.load_warnings, "horizon", "rank", "prediction_id") == [("1h", 1, 2)]
    assert rows(plans.rank_free_capacity, "horizon", "rank", "prediction_id") == [
        ("1h", 1, 1), ("1h", 2, 4), ("1h", 3, 2), ("6h", 1, 3)]
    assert rows(plans.prediction_level_audit, "prediction_id", "expected_level") == [(3, "MEDIUM")]
    both = [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2)]
    assert rows(geo_plans.recommend_stations, "origin_id", "rank", "station_id") == both
    assert rows(geo_plans.station_feed, "origin_id", "rank", "station_id", "recommended") == [
        (1, 1, 1, True), (1, 2, 2, True), (2, 1, 2, True), (2, 2, 1, True)]


def test_watched_forecasts_match_plain_means(spark, medium):
    from voltgrid.plans.sessions import hourly_series

    loads = {(r.station_id, r.hour_start): r.station_load for r in hourly_series(spark, medium).collect()}
    workspace, hour, groups = Workspace.fresh(spark, "test_watch"), dt.timedelta(hours=1), {}
    plans.run_prediction_import(spark, medium, workspace, "prediction_upload")
    for p in workspace.read_all_committed("prediction", plans.IMPORTS).collect():
        h = int(p.horizon[:-1])
        now, before = ([loads.get((p.station_id, p.prediction_time - hour * (i + week))) for i in range(h)] for week in (0, 168))
        if None not in now + before:
            actual, baseline = sum(now) / h, sum(before) / h
            groups.setdefault((p.batch_id, p.horizon, p.model_name), []).append((abs(p.predicted_load - actual), abs(baseline - actual)))
    found = {(r.batch_id, r.horizon, r.model_name): r for r in plans.forecast_watch(spark, medium).collect()}
    assert found.keys() == groups.keys() and found
    for key, pairs in groups.items():
        mae, baseline = (sum(column) / len(pairs) for column in zip(*pairs))
        row = found[key]
        assert row.pairs == len(pairs) and row.retrain == (row.mae >= 0.99 * row.baseline_mae)
        assert abs(row.mae - mae) < 1e-9 and abs(row.baseline_mae - baseline) < 1e-9


def test_documents_are_dealt_out(spark, tmp_path):
    from voltgrid.plans import predictions as plans

    # Made-up documents in a single file, which one task would read and parse.
    spark.range(40).selectExpr("concat('b', id) AS batch_id", "timestamp_seconds(id) AS received_at", "'[{}]' AS document").coalesce(
        1).write.parquet(str(tmp_path / "prediction_doc.parquet"))
    name = "spark.sql.parquet.columnarReaderBatchSize"
    usual = spark.conf.get(name)
    found = plans._documents(spark, str(tmp_path), "prediction_doc")
    assert found.selectExpr("spark_partition_id() AS task").distinct().count() > 1
    assert found.count() == 40 and spark.conf.get(name) == usual
