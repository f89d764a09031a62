"""Device-log jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.operators import billing, catalog, interruptions, pile_status
from voltgrid.operators import devices as ops
from voltgrid.plans.business import merge_orders, order_quotes, replayed_orders
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import dedupe_seq, read_table
from voltgrid.streaming import devices as stream
from voltgrid.streaming import piles as piles_stream

# Instant the live device state is evaluated at.
DEVICE_AS_OF = "2025-05-01T00:00:00Z"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_seq(read_table(spark, root, "device_event"))


def accepted_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted gateway messages, one per ``seq`` (batch form)."""
    return ops.rejection_reason(_events(spark, root), read_table(spark, root, "charge_pile")).where("accepted")


def device_event_parse(spark: SparkSession, root: str) -> DataFrame:
    """Stream the gateway log through validation; return accepted and quarantined rows."""
    workspace = Workspace.fresh(spark, "device_event_parse")
    piles = read_table(spark, root, "charge_pile")
    query = stream.start_gateway(spark, stream.gateway_stream(spark, stream.stream_source(root)), piles, workspace)
    query.awaitTermination()
    cols = ["seq", "pile_id", "type", "ts"]
    accepted = spark.read.parquet(workspace.path("accepted")).select(
        *cols, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    quarantined = spark.read.parquet(workspace.path("quarantine")).select(*cols, "accepted", "reason")
    return accepted.unionByName(quarantined)


def device_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.device_snapshot(accepted_events(spark, root), F.lit(DEVICE_AS_OF).cast("timestamp"))


def device_stream_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole log through the monitor and return the live snapshot it keeps."""
    workspace = Workspace.fresh(spark, "device_stream_monitor")
    stream.run_monitor(spark, root, workspace)
    episodes = ops.offline_episodes(spark.read.parquet(workspace.path("accepted")))
    episodes.write.mode("append").parquet(workspace.path("offline_episodes"))
    return stream.monitor_snapshot(spark, workspace, DEVICE_AS_OF)


def offline_episodes(spark: SparkSession, root: str) -> DataFrame:
    return ops.offline_episodes(accepted_events(spark, root))


def restart_frame(spark: SparkSession, root: str) -> DataFrame:
    accepted = accepted_events(spark, root)
    return ops.restart_outcomes(_events(spark, root), accepted, read_table(spark, root, "charge_pile"),
                                ops.offline_episodes(accepted))


def restart_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return restart_frame(spark, root).select("command_id", "pile_id", "before_status", "outcome", "new_status")


def _replayed_bills(spark: SparkSession, root: str, interrupted: DataFrame | None = None) -> DataFrame:
    return billing.bill_replayed(replayed_orders(spark, root, interrupted), read_table(spark, root, "charge_pile"))


def interrupt_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stop or cancel orders interrupted by faults and outages; update orders and release coupons.

    The orders table comes from a second replay that knows the interruptions, so
    that what users do to an order afterwards is rejected.
    """
    workspace = Workspace.fresh(spark, "interrupt_orders")
    accepted = accepted_events(spark, root)
    interruptions.interrupt_orders(_replayed_bills(spark, root), interruptions.interruptions(
        accepted, ops.offline_episodes(accepted))).write.parquet(workspace.path("interruptions"))
    hits = spark.read.parquet(workspace.path("interruptions"))
    merge_orders(spark, workspace, _replayed_bills(spark, root, hits).select(
        "order_id", "user_id", "pile_id", "status", "start_at", "end_at", "seconds", "energy_kwh", "amount_fen",
        "rejected_events", "coupon_id"))
    hits.where((F.col("new_status") == "CANCELLED") & F.col("coupon_id").isNotNull()).select(
        "coupon_id", "order_id", F.lit("AVAILABLE").alias("status"), F.col("interrupted_at").alias("released_at")
    ).write.parquet(workspace.path("coupon_releases"))
    return hits.select("order_id", "pile_id", "interrupted_at", "cause", "new_status", "amount_fen")


def pile_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a pile's status, from the stored status on."""
    events = pile_status.message_events(accepted_events(spark, root)).unionByName(
        pile_status.order_events(dedupe_seq(read_table(spark, root, "order_event"))))
    return pile_status.transitions(pile_status.replay(events, pile_status.stored_states(read_table(spark, root, "charge_pile"))))


def live_pile_status(spark: SparkSession, root: str) -> DataFrame:
    """Stream both logs to their end and return every pile's status, with the orders that outages and faults hit written beside."""
    workspace, piles = Workspace.fresh(spark, "live_pile_status"), read_table(spark, root, "charge_pile")
    piles_stream.start_pile_status(spark, piles_stream.pile_events(spark, root, piles), piles, workspace).awaitTermination()
    piles_stream.close_stream(spark, piles, workspace)
    changes = piles_stream.audit_log(spark, workspace)
    pile_status.interrupted_orders(changes, order_quotes(spark, root), piles).write.parquet(workspace.path("interrupted_orders"))
    return pile_status.live_status(changes, piles)


def station_status_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pile minutes per station and status, reserved, faulty and offline time included."""
    return interruptions.station_status_hours(pile_transitions(spark, root).checkpoint(), read_table(spark, root, "charge_pile"))


def telemetry_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log and sum up each batch's new readings; late ones join their window when the parts are merged."""
    workspace = Workspace.fresh(spark, "telemetry_windows")
    stream.start_gateway(spark, stream.gateway_stream(spark, stream.stream_source(root)), read_table(spark, root, "charge_pile"),
                         workspace, summaries={"telemetry": ops.telemetry_parts}).awaitTermination()
    return ops.merge_telemetry(spark.read.parquet(workspace.path("telemetry")))


def fault_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.fault_rate_daily(accepted_events(spark, root), read_table(spark, root, "charge_pile"))


def heartbeat_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.heartbeat_gaps(accepted_events(spark, root))


def telemetry_power_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.telemetry_power_quantiles(accepted_events(spark, root), read_table(spark, root, "charge_pile"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_arrivals(_events(spark, root))


def chatty_piles_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops.chatty_piles(_events(spark, root))


def pile_inventory(spark: SparkSession, root: str) -> DataFrame:
    return catalog.pile_inventory(read_table(spark, root, "charge_pile"), read_table(spark, root, "charge_station"),
                                  device_snapshot(spark, root))
