"""Prediction-document jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.operators import predictions as ops
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_table

# Instant before which predictions count as past in the warning and free-capacity lists.
PREDICTION_AS_OF = "2025-04-15T00:00:00Z"
# Commit key of the imports in a workspace.
IMPORTS = "prediction-import"
DOCUMENTS_AT_ONCE = 4


def _documents(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Uploaded documents, dealt out over all tasks.

    A document names every station, so that a few of them can fill a file. The Parquet reader
    holds thousands of rows at once by default, and one task would get and parse them all.
    """
    name, tasks = "spark.sql.parquet.columnarReaderBatchSize", int(spark.conf.get("spark.sql.shuffle.partitions"))
    usual = spark.conf.get(name)
    spark.conf.set(name, str(DOCUMENTS_AT_ONCE))
    try:
        return read_table(spark, root, table).repartition(tasks, "batch_id", "received_at").checkpoint()
    finally:
        spark.conf.set(name, usual)


def _parsed(spark: SparkSession, root: str, table: str = "prediction_doc") -> tuple[DataFrame, DataFrame]:
    """Uploads with their broken document rules, and their items. Both are read several times, but parsed once."""
    uploads = ops.parse_uploads(_documents(spark, root, table))
    return uploads.drop("doc", "items").checkpoint(), ops.upload_items(uploads).checkpoint()


def imported_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predictions an import of every upload would store, with their ids (not written)."""
    uploads, items = _parsed(spark, root)
    outcomes = ops.import_outcomes(uploads, items, read_table(spark, root, "charge_station"),
                                   read_table(spark, root, "charge_pile"))
    return ops.number_predictions(outcomes, items)


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    uploads, items = _parsed(spark, root)
    return ops.validation_report(uploads, items)


def run_prediction_import(spark: SparkSession, root: str, workspace: Workspace, table: str = "prediction_doc") -> DataFrame:
    """Import every upload of ``table`` into ``workspace`` idempotently; returns the outcome per upload.

    Predictions and batch rows are written under an attempt of their own, and the
    commit marker follows last. Readers see committed attempts only, so a run
    that stops midway leaves nothing behind. Batch ids already committed are
    ``already_imported`` and new prediction ids continue after the largest
    stored one, so re-running adds no rows.
    """
    uploads, items = _parsed(spark, root, table)
    uploads = uploads.persist()
    stations = read_table(spark, root, "charge_station")
    piles = read_table(spark, root, "charge_pile")
    outcomes = ops.import_outcomes(uploads, items, stations, piles)
    first_id = 1
    batches = workspace.read_all_committed("prediction_batch", IMPORTS)
    if batches is not None:
        done = batches.select("batch_id").distinct()
        outcomes = outcomes.join(done.withColumn("_done", F.lit(True)), "batch_id", "left").withColumn(
            "outcome", F.when(F.col("_done") & (F.col("outcome") == "imported"), "already_imported").otherwise(
                F.col("outcome"))).withColumn(
            "rows_imported", F.when(F.col("outcome") == "imported", F.col("rows_imported")).otherwise(0)).drop("_done")
        stored = workspace.read_all_committed("prediction", IMPORTS)
        first_id = (stored.agg(F.max("prediction_id")).collect()[0][0] or 0) + 1
    outcomes = outcomes.persist()
    try:
        attempt = workspace.new_attempt()
        ops.number_predictions(outcomes, items, first_id).write.parquet(workspace.attempt_path("prediction", attempt))
        outcomes.where(F.col("outcome") == "imported").select(
            "batch_id", F.lit("IMPORTED").alias("status"), "received_at", "rows_imported").write.parquet(
            workspace.attempt_path("prediction_batch", attempt))
        workspace.commit(IMPORTS, attempt)
        return outcomes.select("batch_id", "received_at", "outcome", "rows_imported")
    finally:
        uploads.unpersist()


def prediction_import(spark: SparkSession, root: str) -> DataFrame:
    workspace = Workspace.fresh(spark, "prediction_import")
    out_path = workspace.path("import_outcomes")
    run_prediction_import(spark, root, workspace).write.parquet(out_path)
    return spark.read.parquet(out_path)


def sanitize_prediction_feed(spark: SparkSession, root: str) -> DataFrame:
    return ops.sanitize_feed(_parsed(spark, root)[1])


def latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_predictions(imported_predictions(spark, root))


def list_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ops.list_predictions(imported_predictions(spark, root), read_table(spark, root, "charge_station"))


def load_warnings(spark: SparkSession, root: str) -> DataFrame:
    return ops.load_warnings(imported_predictions(spark, root), read_table(spark, root, "charge_station"),
                             F.lit(PREDICTION_AS_OF).cast("timestamp"))


def rank_free_capacity(spark: SparkSession, root: str) -> DataFrame:
    return ops.rank_free_capacity(imported_predictions(spark, root), F.lit(PREDICTION_AS_OF).cast("timestamp"))


def prediction_level_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.level_audit(imported_predictions(spark, root))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    from voltgrid.plans.sessions import hourly_series

    uploads, items = _parsed(spark, root)
    return ops.accuracy(items, uploads, hourly_series(spark, root))


def forecast_watch(spark: SparkSession, root: str) -> DataFrame:
    """Import the uploaded forecasts and compare each batch with the load that followed, to see which models need retraining."""
    from voltgrid.plans.sessions import hourly_series

    workspace = Workspace.fresh(spark, "forecast_watch")
    run_prediction_import(spark, root, workspace, "prediction_upload")
    ops.watch_forecasts(workspace.read_all_committed("prediction", IMPORTS), hourly_series(spark, root)).write.parquet(
        workspace.path("forecast_watch"))
    return spark.read.parquet(workspace.path("forecast_watch"))
