"""Every pile's status from the gateway and order logs as they arrive.

Each batch replays only the time since the last cut, a whole hour that lies at
least ``LATENESS`` before the newest event. At the cut, every pile's state is
kept. So a batch costs the same however long the stream has run. Rows that are
older still make their pile start over from its stored status.

The clock is the newest event of any pile. A silent pile is therefore reported
offline as soon as the others are six seconds further. If a delayed heartbeat proves this
wrong, the audit log takes the change back: its rows have ``change`` 1 or -1, and what
was logged before is never logged again.

All tables are written by batch, the row of ``progress`` last. A batch that is repeated after a
failure replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.operators import devices as ops
from voltgrid.operators import pile_status
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import SCHEMAS

HOUR = 3_600_000_000
LATENESS = HOUR // 2
AUDIT = ("pile_id", "ts", "place", "event", "order_id", "before_status", "after_status", "charging_since")


def _log(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def pile_events(spark: SparkSession, root: str, piles: DataFrame, max_files: int | None = None) -> DataFrame:
    """Both logs under ``root`` as one stream of status events. Each is a Parquet file or a folder of them."""
    source = {name: os.path.join(root, f"{name}.parque[t]") for name in ("device_event", "order_event")}
    accepted = ops.rejection_reason(_log(spark, source["device_event"], "device_event", max_files), piles).where("accepted")
    return pile_status.message_events(accepted).unionByName(
        pile_status.order_events(_log(spark, source["order_event"], "order_event", max_files)))


def _before(spark: SparkSession, workspace: Workspace, table: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote to ``table``."""
    if not workspace.exists(workspace.path(table)):
        return None
    return spark.read.parquet(workspace.path(table)).where(F.col("batch") < batch_id)


def _advance(spark: SparkSession, workspace: Workspace, piles: DataFrame, batch_id: int, closing: bool = False) -> None:
    """Replays what the events of this batch can change, and logs the differences."""
    def write(frame: DataFrame, table: str) -> DataFrame:
        path = f"{workspace.path(table)}/batch={batch_id}"
        frame.write.mode("overwrite").parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    events = spark.read.parquet(workspace.path("events")).where(F.col("batch") <= batch_id)
    new = events.where(F.col("batch") == batch_id)
    progress = _before(spark, workspace, "progress", batch_id)
    last = progress.orderBy(F.col("batch").desc()).first() if progress is not None else None
    newest = new.agg(F.max("at")).first()[0]
    clock = max((t for t in (newest, last and last.clock) if t is not None), default=None)
    if clock is None:
        return
    cut = (clock - LATENESS) // HOUR * HOUR
    states, logged = pile_status.stored_states(piles), _before(spark, workspace, "audit", batch_id)
    if last:
        cut = max(cut, last.cut)
        late = new.where(F.col("at") < last.cut).select("pile_id").distinct()
        kept = _before(spark, workspace, "states", batch_id).where(F.col("batch") == last.batch).select("pile_id", "state")
        states = kept.join(late, "pile_id", "left_anti").unionByName(states.join(late, "pile_id", "left_semi"))
        recent, older = F.col("at") >= last.cut, F.col("at") < last.cut
        events = events.where(recent).unionByName(events.where(older).join(late, "pile_id", "left_semi"))
        recent = F.unix_micros("ts") >= last.cut
        logged = logged.where(recent).unionByName(logged.where(~recent).join(late, "pile_id", "left_semi"))
    replayed = write(pile_status.replay(events.drop("batch"), states, None if closing else clock, cut), "replayed")
    changes = pile_status.transitions(replayed).withColumn("change", F.lit(1))
    if logged is not None:
        changes = changes.unionByName(logged.select(*AUDIT, (-F.col("change")).alias("change")))
    write(changes.groupBy(*AUDIT).agg(F.sum("change").cast("int").alias("change")).where("change <> 0"), "audit")
    write(replayed.where("state is not null").select("pile_id", "state"), "states")
    write(spark.createDataFrame([(cut, clock)], "cut BIGINT, clock BIGINT"), "progress")


def start_pile_status(spark: SparkSession, events: DataFrame, piles: DataFrame, workspace: Workspace,
                      processing_time: str | None = None):
    """Starts the job: until the logs are read, or every ``processing_time``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["source", "seq"]).write.mode("overwrite").parquet(f"{workspace.path('events')}/batch={batch_id}")
        _advance(spark, workspace, piles, batch_id)

    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", workspace.path("_ckpt_piles"))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def close_stream(spark: SparkSession, piles: DataFrame, workspace: Workspace) -> None:
    """Lets all deadlines come due once the logs have ended. If the stream goes on, its next batch replaces this."""
    if workspace.exists(workspace.path("progress")):
        last = spark.read.parquet(workspace.path("progress")).agg(F.max("batch")).first()[0]
        spark.createDataFrame([], pile_status.EVENTS).write.mode("overwrite").parquet(f"{workspace.path('events')}/batch={last + 1}")
        _advance(spark, workspace, piles, last + 1, closing=True)


def audit_log(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """The transitions that hold, each once."""
    if not workspace.exists(workspace.path("audit")):
        return pile_status.transitions(spark.createDataFrame([], "pile_id BIGINT, at BIGINT, place INT, event STRING, order_id BIGINT, "
                                                             "before_status STRING, after_status STRING, charging_since BIGINT, state STRING"))
    return spark.read.parquet(workspace.path("audit")).groupBy(*AUDIT).agg(F.sum("change").alias("change")).where(
        "change > 0").select(*AUDIT)
