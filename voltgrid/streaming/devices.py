"""Structured Streaming over the device gateway log.

Two queries read the log as a file stream with a declared schema:

* the **gateway** query validates every message against the pile table
  (a stream-static join), drops redelivered copies (same ``seq``) of messages
  that it has stored before, and writes accepted and quarantined rows. No
  message is too late, however the log is cut into batches;
* the **snapshot** query keeps the live state per pile as a streaming
  aggregate of maxima (``max`` / ``max_by`` over ``(ts, seq)``). Maxima do not
  depend on arrival order, so late rows land where they belong and repeats
  change nothing. The state is one row per pile.

Each micro-batch is written under a folder named by its batch id with
overwrite, so a batch replayed after a restart replaces its own output and
never doubles rows. Progress lives in the checkpoint folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.operators import devices as ops
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import SCHEMAS, read_table


def gateway_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The gateway log as a stream. ``source`` is a folder or glob of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["device_event"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_source(root: str) -> str:
    """Glob that names the table file, so a single file works as a stream source."""
    path = os.path.join(root, "device_event.parquet")
    return path[:-1] + "[" + path[-1] + "]"


def _write_batch(frame: DataFrame, path: str, batch_id: int) -> None:
    frame.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _new_messages(batch: DataFrame, batch_id: int, workspace: Workspace) -> DataFrame:
    """The batch's rows whose ``seq`` no other batch has stored.

    Only stored files that overlap the batch's range of ``seq`` are read.
    """
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    for table in ("accepted", "quarantine"):
        if workspace.exists(workspace.path(table)):
            stored = batch.sparkSession.read.parquet(workspace.path(table)).where(
                (F.col("batch") != batch_id) & F.col("seq").between(low, high)).select("seq")
            batch = batch.join(stored, "seq", "left_anti")
    return batch


def start_gateway(spark: SparkSession, events: DataFrame, piles: DataFrame, workspace: Workspace,
                  available_now: bool = True, processing_time: str | None = None,
                  summaries: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
    """Validate and quarantine: accepted rows and rejected rows with their reason.

    ``summaries`` names further tables, each made from a batch's new accepted rows.
    """
    checked = ops.rejection_reason(events, piles)
    accepted_path = workspace.path("accepted")
    quarantine_path = workspace.path("quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).persist()
        # Kept while both tables are written: the second must not see what the first has just stored.
        new = _new_messages(rows, batch_id, workspace).persist()
        try:
            for table, summarise in (summaries or {}).items():
                _write_batch(summarise(new.where("accepted")), workspace.path(table), batch_id)
            _write_batch(new.where("accepted").drop("reason", "accepted"), accepted_path, batch_id)
            _write_batch(new.where(~F.col("accepted")), quarantine_path, batch_id)
        finally:
            new.unpersist()
            rows.unpersist()

    writer = checked.writeStream.foreachBatch(sink).option("checkpointLocation", workspace.path("_ckpt_gateway"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(f"gateway_{os.path.basename(workspace.root)}").start()


def start_snapshot(spark: SparkSession, events: DataFrame, piles: DataFrame, workspace: Workspace,
                   available_now: bool = True, processing_time: str | None = None):
    """Live pile state: a complete-mode aggregate written as a new version per batch."""
    accepted = ops.rejection_reason(events, piles).where("accepted")
    state = ops.snapshot_state(accepted)
    path = workspace.path("snapshot_state")

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, path, batch_id)

    writer = state.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", workspace.path("_ckpt_snapshot"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.queryName(f"snapshot_{os.path.basename(workspace.root)}").start()


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch folder of a versioned table."""
    versions = spark.read.parquet(path).select(F.max("batch").alias("b")).collect()[0]["b"]
    return spark.read.parquet(path).where(F.col("batch") == versions).drop("batch")


def run_monitor(spark: SparkSession, root: str, workspace: Workspace, source: str | None = None,
                max_files_per_trigger: int | None = None) -> None:
    """Run both queries until the source is drained (``availableNow``)."""
    piles = read_table(spark, root, "charge_pile")
    src = source or stream_source(root)
    for start in (start_gateway, start_snapshot):
        query = start(spark, gateway_stream(spark, src, max_files_per_trigger), piles, workspace)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def monitor_snapshot(spark: SparkSession, workspace: Workspace, as_of: str) -> DataFrame:
    state = latest_version(spark, workspace.path("snapshot_state"))
    return ops.snapshot_from_state(state, F.lit(as_of).cast("timestamp"))
