"""Live operations dashboard: topic snapshots refreshed from changing tables.

Every three seconds the topics are written as a new version: the summary, the
pile status counts, the 7- and 30-day revenue trends and the latest 100
predictions. Each is a small aggregate, stored as JSON text.

Orders are read only where they changed. The totals of each paid day are kept
per file of the order table, with the file's time and size. A refresh lists
the files, reads those that are new or rewritten, and sums the totals of all
files that are there now. Old values thus leave with their file's old totals,
and no rounding errors add up. Piles and predictions are read anew each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.functions.clock import BUSINESS_ZONE, ntz
from voltgrid.operators import reports
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import SCHEMAS, read_table, table_path

REFRESH = "3 seconds"
PREDICTION_ROWS = 100
FILE_VERSION = ["file", "modified", "size"]


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``file``, ``modified`` and ``size`` of a table's files. Nothing of their content is read."""
    return spark.read.format("binaryFile").load(path).select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"))


class Dashboard:
    """Refreshes the topics of the tables under ``root`` in ``workspace``.

    ``as_of`` fixes the clock; without it each refresh takes the present time.
    ``predictions`` is called at each refresh for the stored predictions.
    """

    def __init__(self, spark: SparkSession, root: str, workspace: Workspace, as_of: str | None = None,
                 predictions: Callable[[], DataFrame] | None = None):
        self._spark, self._root, self._workspace = spark, root, workspace
        self._as_of, self._predictions = as_of, predictions
        self._newest = None
        if workspace.exists(workspace.path("totals")):
            self._newest = spark.read.parquet(workspace.path("totals")).agg(F.max("refresh")).first()[0]

    def _stored_totals(self, refresh: int) -> DataFrame | None:
        """The totals that refreshes before this one stored last."""
        if self._newest is not None and self._newest >= refresh:
            # This refresh is repeated after a failure.
            stored = self._spark.read.parquet(self._workspace.path("totals")).where(F.col("refresh") < refresh)
            self._newest = stored.agg(F.max("refresh")).first()[0]
        if self._newest is None:
            return None
        return self._spark.read.parquet(f"{self._workspace.path('totals')}/refresh={self._newest}")

    def daily_totals(self, refresh: int) -> DataFrame:
        """Revenue, energy and number of completed orders per paid day, after reading the order files that changed."""
        source = table_path(self._root, "charging_order")
        files = table_files(self._spark, source)
        stored = self._stored_totals(refresh)
        changed, paths = files, [source]
        if stored is not None:
            changed = files.join(stored, FILE_VERSION, "left_anti")
            # As in any scan, the paths of the files to read pass through Spark's driver.
            paths = [row.path for row in changed.select("path").collect()]
        if paths:
            orders = self._spark.read.schema(SCHEMAS["charging_order"]).parquet(*paths)
            fresh = reports.daily_totals(orders.withColumn("file", F.col("_metadata.file_path")), "file")
            # A file without completed orders keeps one empty row, so that it counts as read.
            totals = changed.drop("path").join(fresh, "file", "left")
            if stored is not None:
                totals = totals.unionByName(stored.join(files, FILE_VERSION, "left_semi"))
            target = f"{self._workspace.path('totals')}/refresh={refresh}"
            totals.write.mode("overwrite").parquet(target)
            self._newest, stored = refresh, self._spark.read.schema(totals.schema).parquet(target)
        return stored.join(files, FILE_VERSION, "left_semi").where("orders > 0").groupBy("day").agg(
            *[F.sum(name).alias(name) for name in ("revenue_fen", "energy_kwh", "orders")])

    def refresh(self, refresh: int) -> None:
        """Write version number ``refresh`` of all topics. Numbers rise; repeating the last one replaces it."""
        now = ntz(self._as_of) if self._as_of else F.convert_timezone(
            None, F.lit(BUSINESS_ZONE), F.current_timestamp().cast("timestamp_ntz"))
        days = self.daily_totals(refresh)
        piles = read_table(self._spark, self._root, "charge_pile")
        frames = {
            "summary": reports.summary_of_days(days, piles, now),
            "pile_status": reports.pile_status_summary(piles),
            "trend_7": reports.trend_of_days(days, now, 7),
            "trend_30": reports.trend_of_days(days, now, 30),
        }
        if self._predictions is not None:
            frames["predictions"] = self._predictions().orderBy("prediction_time", "prediction_id").limit(
                PREDICTION_ROWS).select("prediction_id", "station_id", "horizon", "prediction_time", "predicted_load",
                                        "predicted_available_count", "peak_level")
        topics = None
        for name, frame in frames.items():
            topic = frame.agg(F.to_json(F.collect_list(F.struct(*frame.columns))).alias("payload")).select(
                F.lit(name).alias("topic"), "payload", F.current_timestamp().alias("refreshed_at"))
            topics = topic if topics is None else topics.unionByName(topic)
        topics.write.mode("overwrite").parquet(f"{self._workspace.path('topics')}/batch={refresh}")

    def start(self, every: str = REFRESH):
        """Refresh on a timer until the returned query is stopped."""
        ticks = self._spark.readStream.format("rate").load()
        return ticks.writeStream.foreachBatch(lambda _, batch_id: self.refresh(batch_id)).option(
            "checkpointLocation", self._workspace.path("_ckpt_dashboard")).trigger(processingTime=every).start()


def latest_topics(spark: SparkSession, workspace: Workspace) -> DataFrame:
    frame = spark.read.parquet(workspace.path("topics"))
    newest = frame.agg(F.max("batch")).collect()[0][0]
    return frame.where(F.col("batch") == newest).drop("batch")
