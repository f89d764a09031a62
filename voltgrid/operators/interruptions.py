"""Device interruptions of orders, and the time that piles spend in each status.

An order is interrupted by the first fault or outage of its pile while the
order is CREATED or CHARGING. Each order's active span comes from the order
replay; the first interruption at or after the order's creation is found with
a reverse running minimum over one per-pile timeline of orders and
interruptions, a single ordered pass per pile with no order x interruption
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.numeric import attach_row
from voltgrid.operators.billing import live_bill
from voltgrid.operators.ranking import spread


def interruptions(accepted: DataFrame, episodes: DataFrame) -> DataFrame:
    """Fault reports (STATUS 'FAULT', at ts) and outages (offline_at) per pile."""
    faults = accepted.where((F.col("type") == "STATUS") & (F.col("status") == "FAULT")).select(
        "pile_id", F.col("ts").alias("at"), F.lit("fault").alias("cause"))
    outages = episodes.select("pile_id", F.col("offline_at").alias("at"), F.lit("offline").alias("cause"))
    return faults.unionByName(outages)


def interrupt_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders hit by an interruption while active, with their new status and bill.

    ``orders`` are replayed bills (``bill_replayed``): created_at, start_at,
    end_at, cancelled_at, tariff and rated power. The active span ends at the
    stop or cancellation, or never.
    """
    spans = orders.where(F.col("created_at").isNotNull()).select(
        "order_id", "pile_id", "created_at", "start_at", "price", "fee", "discount", "power_kw", "coupon_id",
        F.coalesce(F.col("end_at"), F.col("cancelled_at")).alias("closed_at"))
    timeline = spans.select("pile_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "order_id",
                            F.lit(None).cast("string").alias("cause")).unionByName(
        events.select("pile_id", "at", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("order_id"), "cause"))
    later = Window.partitionBy("pile_id").orderBy(F.col("at").desc(), F.col("kind").asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    nxt = timeline.withColumn("next", F.min(F.when(F.col("kind") == 0, F.struct("at", "cause"))).over(later))
    firsts = nxt.where(F.col("kind") == 1).select("order_id", F.col("next.at").alias("interrupted_at"),
                                                  F.col("next.cause").alias("cause"))
    hit = spans.join(firsts, "order_id").where(
        F.col("interrupted_at").isNotNull() & (F.col("closed_at").isNull() | (F.col("interrupted_at") < F.col(
            "closed_at"))))
    charging = F.col("start_at").isNotNull() & (F.col("start_at") <= F.col("interrupted_at"))
    seconds = F.floor((F.unix_micros("interrupted_at") - F.unix_micros("start_at")) / 1_000_000).cast("bigint")
    _, amount = live_bill(seconds, F.col("power_kw"), F.col("price"), F.col("fee"), F.col("discount"))
    return hit.select(
        "order_id", "pile_id", "interrupted_at", "cause",
        F.when(charging, "PENDING_PAYMENT").otherwise("CANCELLED").alias("new_status"),
        F.when(charging, amount).otherwise(F.lit(0)).cast("bigint").alias("amount_fen"),
        F.when(charging, seconds).alias("seconds"), "coupon_id")


# Time per status -------------------------------------------------------------

STATUSES = ("AVAILABLE", "RESERVED", "CHARGING", "FAULT", "OFFLINE", "RESTARTING")
_HOUR = 3_600_000_000


def station_status_hours(transitions: DataFrame, piles: DataFrame) -> DataFrame:
    """Minutes that each station's piles spent in each status, per UTC hour.

    Covers whole hours from the earliest transition of any pile to the latest,
    quiet ones included. Before its first transition a pile has its stored status.
    """
    at = F.unix_micros("ts")
    span = transitions.agg(F.floor(F.min(at) / _HOUR).alias("first"), F.floor(F.max(at) / _HOUR).alias("last")).where(
        F.col("first").isNotNull())
    known = attach_row(piles.select(F.col("id").alias("pile_id"), "station_id", "status"), span)
    begin, end = F.col("first") * _HOUR, (F.col("last") + 1) * _HOUR
    # Place -1 puts the stored status before any transition at the same instant.
    changes = known.select("pile_id", begin.alias("since"), F.lit(-1).alias("place"), "status").unionByName(
        transitions.select("pile_id", at.alias("since"), "place", F.col("after_status").alias("status")))
    following = Window.partitionBy("pile_id").orderBy("since", "place")
    spells = changes.withColumn("until", F.lead("since").over(following)).join(
        known.select("pile_id", "station_id", end.alias("end")), "pile_id").withColumn("until", F.coalesce("until", "end"))
    # A spell can last for thousands of hours. Dealt by station, each task sums up the hours of few stations.
    hours = spread(spells.where("until > since"), "station_id").withColumn("hour", F.explode(F.sequence(
        F.floor(F.col("since") / _HOUR), F.floor((F.col("until") - 1) / _HOUR))))
    minutes = (F.least("until", (F.col("hour") + 1) * _HOUR) - F.greatest("since", F.col("hour") * _HOUR)) / 60_000_000
    sums = hours.groupBy("station_id", "hour").agg(*[
        F.sum(F.when(F.col("status") == status, minutes).otherwise(0.0)).alias(f"{status.lower()}_minutes")
        for status in STATUSES])
    totals = piles.groupBy("station_id").agg(F.count(F.lit(1)).cast("int").alias("total_pile_count"))
    return sums.join(totals, "station_id").select(
        "station_id", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour_start"), "total_pile_count",
        *[f"{status.lower()}_minutes" for status in STATUSES],
        (F.col("charging_minutes") / (F.col("total_pile_count") * 60)).alias("station_load"))
