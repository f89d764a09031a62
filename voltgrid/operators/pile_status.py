"""Every pile's status over time, from gateway messages and order events together.

A pile's events are replayed in order through a small state machine. Two of its
rules wait for something that may not happen: a pile that stays silent for more
than six seconds goes offline, and a restart without an answer fails after five.
Both come due at a known instant, so the next event, or the clock, raises them.

Heartbeats are most of the log but matter only where they stop. A run of them,
with no gap over six seconds, is put together within each hour before the replay.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.operators.billing import live_bill
from voltgrid.operators.devices import ACK_WINDOW_SECONDS, OFFLINE_AFTER_SECONDS
from voltgrid.operators.folds import Fold, fold_by_key

SILENCE = OFFLINE_AFTER_SECONDS * 1_000_000
ACK_WINDOW = ACK_WINDOW_SECONDS * 1_000_000
OCCUPIED = ("RESERVED", "CHARGING")
# Audit names of the transitions that interrupt an order.
DEVICE_FAULT, DEVICE_OFFLINE = "DEVICE_FAULT", "DEVICE_OFFLINE"

# At one instant, a mark at the start of a range comes first, then order events, messages and a mark at the end.
BEGIN, ORDER, MESSAGE, END = range(4)

EVENTS = ("pile_id BIGINT, at BIGINT, source INT, seq BIGINT, event STRING, order_id BIGINT, command_id STRING, "
          "success BOOLEAN")


class PileMachine(Fold):
    """Replays one pile. ``step`` returns the transitions that an event causes, earlier deadlines included."""

    def start(self, first: dict) -> dict:
        return {"status": "AVAILABLE", "order": None, "managed": False, "online": False, "live": 0, "command": None,
                "due": None, "since": None, "at": None, "place": 0, "seen": None}

    def step(self, pile: dict, e: dict) -> list[dict]:
        if e["event"] == "STATE":
            pile.update(json.loads(e["state"]))
            return []
        seen = [e["source"], e["seq"]]
        if e["source"] in (ORDER, MESSAGE) and pile["seen"] == seen:
            return []
        done = self._come_due(pile, e["at"])
        if e["event"] == "CUT":
            done.append({"state": json.dumps(pile)})
        elif e["event"] != "CLOCK":
            pile["seen"] = seen
            done += getattr(self, "_" + e["event"].lower())(pile, e)
        return [{"pile_id": e["pile_id"], **row} for row in done]

    def _change(self, pile: dict, at: int, event: str, status: str, order: int | None = None) -> list[dict]:
        before, since = pile["status"], pile["since"]
        if before == status:
            return []
        pile.update(status=status, since=at if status == "CHARGING" else None)
        if status not in OCCUPIED:
            pile["order"] = None
        pile["place"] = pile["place"] + 1 if pile["at"] == at else 0
        pile["at"] = at
        return [{"at": at, "place": pile["place"], "event": event, "order_id": order, "before_status": before, "after_status": status,
                 "charging_since": since}]

    def _come_due(self, pile: dict, now: int) -> list[dict]:
        """What happened before ``now`` because no event came."""
        done = []
        silent = pile["live"] + SILENCE if pile["online"] else None
        for at in sorted(t for t in (pile["due"], silent) if t is not None and t < now):
            if at == pile["due"]:
                pile["command"] = pile["due"] = None
                done += self._change(pile, at, "PILE_RESTART", "FAULT")
            if at == silent:
                pile["online"] = False
                done += self._interrupt(pile, at, DEVICE_OFFLINE, "OFFLINE")
        return done

    def _interrupt(self, pile: dict, at: int, event: str, status: str) -> list[dict]:
        return [] if pile["status"] == "RESTARTING" else self._change(pile, at, event, status, pile["order"])

    def _create(self, pile, e):
        if pile["status"] != "AVAILABLE":
            return []
        pile["order"] = e["order_id"]
        return self._change(pile, e["at"], "ORDER_CREATED", "RESERVED", e["order_id"])

    def _own_order(self, pile, e, event, before, after):
        if pile["status"] != before or pile["order"] != e["order_id"]:
            return []
        return self._change(pile, e["at"], event, after, e["order_id"])

    def _start(self, pile, e):
        return self._own_order(pile, e, "CHARGING_STARTED", "RESERVED", "CHARGING")

    def _stop(self, pile, e):
        return self._own_order(pile, e, "CHARGING_STOPPED", "CHARGING", "AVAILABLE")

    def _cancel(self, pile, e):
        return self._own_order(pile, e, "ORDER_CANCELLED", "RESERVED", "AVAILABLE")

    def _hello(self, pile, e):
        pile.update(managed=True, online=True, live=e["at"])
        return self._change(pile, e["at"], "DEVICE_RECONNECTED", "AVAILABLE") if pile["status"] == "OFFLINE" else []

    def _heartbeats(self, pile, e):
        if pile["managed"]:
            pile.update(online=True, live=e["until"])
        return []

    def _disconnect(self, pile, e):
        if not pile["online"]:
            return []
        pile["online"] = False
        return self._interrupt(pile, e["at"], DEVICE_OFFLINE, "OFFLINE")

    def _fault(self, pile, e):
        return self._interrupt(pile, e["at"], DEVICE_FAULT, "FAULT")

    def _command(self, pile, e):
        if pile["status"] in (*OCCUPIED, "RESTARTING") or not pile["managed"]:
            return []
        if not pile["online"]:
            return self._change(pile, e["at"], "PILE_RESTART", "OFFLINE")
        pile.update(command=e["command_id"], due=e["at"] + ACK_WINDOW)
        return self._change(pile, e["at"], "PILE_RESTART", "RESTARTING")

    def _ack(self, pile, e):
        if pile["due"] is None or e["command_id"] is None or pile["command"] != e["command_id"]:
            return []
        pile["command"] = pile["due"] = None
        return self._change(pile, e["at"], "PILE_RESTART", "AVAILABLE" if e["success"] else "FAULT")


def message_events(accepted: DataFrame) -> DataFrame:
    """The accepted gateway messages that can change a status, as ``EVENTS``."""
    event = F.when(F.col("type") == "STATUS", F.when(F.col("status") == "FAULT", "FAULT")).when(
        F.col("type").isin("HELLO", "HEARTBEAT", "DISCONNECT", "COMMAND", "ACK"), F.col("type"))
    return accepted.select("pile_id", F.unix_micros("ts").alias("at"), F.lit(MESSAGE).alias("source"), "seq", event.alias("event"),
                           F.lit(None).cast("bigint").alias("order_id"), "command_id", "success").where("event is not null")


def order_events(orders: DataFrame) -> DataFrame:
    """The order events that can change a pile's status, as ``EVENTS``."""
    return orders.where(F.col("action").isin("CREATE", "START", "STOP", "CANCEL")).select(
        "pile_id", F.unix_micros("ts").alias("at"), F.lit(ORDER).alias("source"), "seq", F.col("action").alias("event"), "order_id",
        F.lit(None).cast("string").alias("command_id"), F.lit(None).cast("boolean").alias("success"))


def join_heartbeats(events: DataFrame) -> DataFrame:
    """``events`` with each run of heartbeats as one row from ``at`` to ``until``, within an hour."""
    link = F.col("event").isin("HELLO", "HEARTBEAT", "DISCONNECT")
    by_hour = Window.partitionBy("pile_id", "hour").orderBy("at", "seq")
    before = F.lag(F.struct("event", "at")).over(by_hour)
    beats = events.where(link).withColumn("hour", F.floor(F.col("at") / 3_600_000_000)).withColumn("before", before)
    goes_on = (F.col("event") == "HEARTBEAT") & (F.col("before.event") == "HEARTBEAT") & (F.col("at") - F.col("before.at") <= SILENCE)
    runs = beats.withColumn("run", F.sum(F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).over(by_hour))
    joined = runs.where("event = 'HEARTBEAT'").groupBy("pile_id", "hour", "run").agg(
        F.min("at").alias("at"), F.max("at").alias("until"), F.min_by("seq", F.struct("at", "seq")).alias("seq")).select(
        "pile_id", "at", F.lit(MESSAGE).alias("source"), "seq", F.lit("HEARTBEATS").alias("event"), "until")
    return events.where("event <> 'HEARTBEAT'").unionByName(joined, allowMissingColumns=True)


def stored_states(piles: DataFrame) -> DataFrame:
    """Each pile's stored status and order as the state that its replay starts from."""
    occupied = F.col("status").isin(*OCCUPIED)
    return piles.select(F.col("id").alias("pile_id"), F.to_json(F.struct(
        "status", F.when(occupied, F.col("current_order_id")).alias("order"))).alias("state"))


def replay(events: DataFrame, states: DataFrame, clock: int | None = None, cut: int | None = None) -> DataFrame:
    """Replays ``events`` from ``states``: ``transitions`` and, with ``cut``, each pile's state before that instant.

    Deadlines before ``clock`` come due; without a clock, all do. Only piles in
    ``states`` are replayed. Copies of an event (same source and ``seq``) count once.
    """
    marks = [states.select("pile_id", F.lit(-(2**62)).alias("at"), F.lit(BEGIN).alias("source"), F.lit("STATE").alias("event"), "state"),
             states.select("pile_id", F.lit(2**62 if clock is None else clock).alias("at"), F.lit(END).alias("source"),
                           F.lit("CLOCK").alias("event"))]
    if cut is not None:
        marks.append(states.select("pile_id", F.lit(cut).alias("at"), F.lit(BEGIN).alias("source"), F.lit("CUT").alias("event")))
    timeline = join_heartbeats(events).join(states.select("pile_id"), "pile_id", "left_semi")
    for mark in marks:
        timeline = timeline.unionByName(mark, allowMissingColumns=True)
    return fold_by_key(timeline, "pile_id", ["at", "source", "seq"], PileMachine,
                       "pile_id BIGINT, at BIGINT, place INT, event STRING, order_id BIGINT, before_status STRING, "
                       "after_status STRING, charging_since BIGINT, state STRING")


def transitions(replayed: DataFrame) -> DataFrame:
    """The audit rows of a replay. ``place`` orders the changes of one pile at one instant."""
    return replayed.where("state is null").select("pile_id", F.timestamp_micros("at").alias("ts"), "place", "event", "order_id",
                                                  "before_status", "after_status",
                                                  F.timestamp_micros("charging_since").alias("charging_since"))


def interrupted_orders(changes: DataFrame, quotes: DataFrame, piles: DataFrame) -> DataFrame:
    """What faults and outages did to orders: charging ones are billed up to then, reserved ones cancelled.

    ``quotes`` holds the tariff that each order was created with. Orders that its
    checks refused are left out.
    """
    tariff = quotes.where(F.col("code") == 0).select("order_id", "coupon_id", "price_fen_per_kwh", "service_fee_fen_per_kwh", "discount_rate")
    power = piles.select(F.col("id").alias("pile_id"), "power_kw")
    hit = changes.where(F.col("event").isin(DEVICE_FAULT, DEVICE_OFFLINE)).join(tariff, "order_id").join(power, "pile_id")
    charging = F.col("charging_since").isNotNull()
    seconds = F.floor((F.unix_micros("ts") - F.unix_micros("charging_since")) / 1_000_000).cast("bigint")
    energy, amount = live_bill(seconds, F.col("power_kw"), F.col("price_fen_per_kwh"), F.col("service_fee_fen_per_kwh"),
                               F.col("discount_rate"))
    return hit.select("order_id", "pile_id", F.col("ts").alias("end_at"), F.when(charging, "PENDING_PAYMENT").otherwise("CANCELLED").alias("status"),
                      seconds.alias("seconds"), energy.alias("energy_kwh"), F.coalesce(amount, F.lit(0)).alias("amount_fen"),
                      F.when(~charging, F.col("coupon_id")).alias("released_coupon_id"))


def live_status(changes: DataFrame, piles: DataFrame) -> DataFrame:
    """Each pile's present status and order, with the interruptions so far."""
    faults, outages = F.col("event") == DEVICE_FAULT, F.col("event") == DEVICE_OFFLINE
    latest = changes.groupBy(F.col("pile_id").alias("id")).agg(
        F.max_by(F.struct("after_status", "order_id", "ts"), F.struct("ts", "place")).alias("last"),
        F.count_if(faults).alias("faults"), F.count_if(outages).alias("outages"),
        F.count_if((faults | outages) & F.col("order_id").isNotNull()).alias("interrupted_orders"))
    return piles.join(latest, "id", "left").select(
        F.col("id").alias("pile_id"), F.coalesce("last.after_status", "status").alias("status"),
        F.when(F.col("last").isNull() & F.col("status").isin(*OCCUPIED), F.col("current_order_id")).when(
            F.col("last.after_status").isin(*OCCUPIED), F.col("last.order_id")).alias("order_id"),
        F.col("last.ts").alias("changed_at"), *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                                                for name in ("faults", "outages", "interrupted_orders")])
