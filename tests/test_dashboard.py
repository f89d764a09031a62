"""The dashboard follows changed, new and removed order files, piles and predictions."""

import json
import time

from pyspark.sql import functions as F

from voltgrid.functions.clock import ntz
from voltgrid.operators import reports
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_table
from voltgrid.streaming.dashboard import Dashboard, latest_topics

AS_OF = "2025-04-30 12:00:00"


def _payloads(spark, workspace):
    return {row.topic: json.loads(row.payload) for row in latest_topics(spark, workspace).collect()}


def _expected(spark, root):
    orders, piles, now = read_table(spark, root, "charging_order"), read_table(spark, root, "charge_pile"), ntz(AS_OF)
    frames = {"summary": reports.dashboard_summary(orders, piles, now), "pile_status": reports.pile_status_summary(piles),
              "trend_7": reports.revenue_trend(orders, now, 7), "trend_30": reports.revenue_trend(orders, now, 30)}
    return {name: [json.loads(text) for text in frame.toJSON().collect()] for name, frame in frames.items()}


def _same(got, expected):
    """Equal but for the order in which energies were added."""
    rounded = lambda rows: [{k: round(v, 6) if isinstance(v, float) else v for k, v in row.items()} for row in rows]
    return all(rounded(got[name]) == rounded(rows) for name, rows in expected.items())


def test_topics_follow_the_tables(spark, small, tmp_path):
    root, workspace = str(tmp_path / "tables"), Workspace(spark, str(tmp_path / "out"))
    orders, piles = read_table(spark, small, "charging_order"), read_table(spark, small, "charge_pile")
    orders_at, piles_at = f"{root}/charging_order.parquet", f"{root}/charge_pile.parquet"
    third = lambda n: orders.where(F.col("id") % 3 == n).coalesce(1)
    third(0).write.parquet(orders_at)
    piles.write.parquet(piles_at)
    predictions = []
    board = Dashboard(spark, root, workspace, AS_OF, lambda: spark.createDataFrame(
        predictions, "prediction_id long, station_id long, horizon int, prediction_time timestamp, predicted_load double, "
                     "predicted_available_count int, peak_level string"))
    board.refresh(0)
    got = _payloads(spark, workspace)
    assert _same(got, _expected(spark, root)) and got["predictions"] == []

    # A new file, changed piles and a new prediction.
    third(1).write.mode("append").parquet(orders_at)
    piles.withColumn("status", F.lit("FAULT")).write.mode("overwrite").parquet(piles_at)
    predictions.append((1, 2, 6, None, 0.5, 3, "LOW"))
    board.refresh(1)
    got = _payloads(spark, workspace)
    assert _same(got, _expected(spark, root)) and len(got["predictions"]) == 1
    totals = spark.read.parquet(workspace.path("totals"))
    assert totals.select("file").distinct().count() == 2

    # All orders rewritten in other files; the service was started anew.
    third(2).withColumn("amount_fen", F.col("amount_fen") + 7).write.mode("overwrite").parquet(orders_at)
    board = Dashboard(spark, root, workspace, AS_OF)
    for refresh in (2, 2, 3):
        board.refresh(refresh)
        assert _same(_payloads(spark, workspace), _expected(spark, root))
    # Nothing had changed before the last refresh, so it stored no totals.
    assert totals.sparkSession.read.parquet(workspace.path("totals")).agg(F.max("refresh")).first()[0] == 2


def test_refreshes_on_a_timer(spark, small, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))
    query = Dashboard(spark, small, workspace).start("1 second")
    try:
        until = time.time() + 120
        while time.time() < until and query.exception() is None and not workspace.exists(workspace.path("topics/batch=1/_SUCCESS")):
            time.sleep(0.5)
    finally:
        query.stop()
    assert set(_payloads(spark, workspace)) == {"summary", "pile_status", "trend_7", "trend_30"}
