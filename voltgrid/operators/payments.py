"""Paying orders from wallets: one replay over both logs.

Whether an order is paid depends on its user's balance at that moment, which in
turn depends on the orders paid before. Up to its stop, an order depends on no
wallet, so orders are replayed and billed first. Then each user's recharges, membership
purchases and payment attempts are replayed in order. All that doesn't depend on the balance is
decided before, in columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltgrid.functions.clock import BUSINESS_ZONE, wall_clock
from voltgrid.operators.billing import RECHARGE_MAX_FEN, RECHARGE_MIN_FEN
from voltgrid.operators.folds import Fold, fold_by_key

# At one instant, wallet requests come before payments.
WALLET, PAYMENT = 0, 1


class _WalletFold(Fold):
    """A user's balance. Holds the ids of paid orders only as long as attempts on them are still to come."""

    def start(self, first: dict) -> dict:
        return {"user": first["user_id"], "balance": first["opening"], "paid": set()}

    def step(self, wallet: dict, e: dict) -> dict | None:
        order, change = e["order_id"], e["change"]
        if order in wallet["paid"]:
            if e["last"]:
                wallet["paid"].discard(order)
            return None
        if wallet["balance"] + change < 0:
            return None
        wallet["balance"] += change
        if order is None:
            return None
        if not e["last"]:
            wallet["paid"].add(order)
        return {"user_id": wallet["user"], "order_id": order, "attempt": e["attempt"], "paid_at": e["ts"], "balance": wallet["balance"]}

    def finish(self, wallet: dict) -> dict:
        return {"user_id": wallet["user"], "balance": wallet["balance"]}


def wallet_changes(events: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """What recharges and membership purchases would change, without those that the rules refuse at any balance."""
    own = events.where(F.col("kind") != "ORDER")
    first = Window.partitionBy("user_id", "request_id").orderBy("ts", "seq")
    on_sale = products.where("status = 'ON_SALE'").select(F.col("id").alias("product_id"), F.lit(True).alias("on_sale"))
    normal = users.select(F.col("id").alias("user_id"), (F.col("status") == "NORMAL").alias("normal"))
    known = own.withColumn("time", F.row_number().over(first)).where("time = 1").join(normal, "user_id").join(on_sale, "product_id", "left")
    recharge = (F.col("kind") == "RECHARGE") & F.col("normal") & F.col("amount_fen").between(RECHARGE_MIN_FEN, RECHARGE_MAX_FEN)
    purchase = (F.col("kind") == "MEMBERSHIP") & F.col("on_sale") & (F.col("amount_fen") > 0)
    change = F.when(recharge, F.col("amount_fen")).when(purchase, -F.col("amount_fen"))
    return known.select("user_id", "ts", F.lit(WALLET).alias("source"), "seq", change.alias("change")).where("change is not null")


def payment_attempts(bills: DataFrame, orders: DataFrame) -> DataFrame:
    """The SETTLE events of each stopped order after its stop, numbered."""
    stopped = bills.select("order_id", "user_id", "amount_fen", "end_at", "end_seq")
    order = Window.partitionBy("order_id").orderBy("ts", "seq")
    return orders.where("action = 'SETTLE'").select("order_id", "ts", "seq").join(stopped, "order_id").where(
        F.struct("ts", "seq") > F.struct(F.col("end_at").alias("ts"), F.col("end_seq").alias("seq"))).select(
        "user_id", "ts", F.lit(PAYMENT).alias("source"), "seq", (-F.col("amount_fen")).alias("change"), "order_id",
        F.row_number().over(order).alias("attempt"), F.lead("seq").over(order).isNull().alias("last"))


def replay_wallets(bills: DataFrame, orders: DataFrame, wallets: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Each payment, and a last row per user (without an order) with the closing balance."""
    opening = users.select(F.col("id").alias("user_id"), F.col("balance_fen").alias("opening"))
    timeline = payment_attempts(bills, orders).unionByName(wallet_changes(wallets, users, products), allowMissingColumns=True)
    return fold_by_key(timeline.join(opening, "user_id"), "user_id", ["ts", "source", "seq"], _WalletFold,
                       "user_id BIGINT, order_id BIGINT, attempt INT, paid_at TIMESTAMP, balance BIGINT")


def settlements(bills: DataFrame, orders: DataFrame, replayed: DataFrame) -> DataFrame:
    """A row per stopped order: whether, when and at which attempt it was paid."""
    tries = payment_attempts(bills, orders).groupBy("order_id").agg(F.count("*").cast("int").alias("tries"))
    paid = replayed.where("order_id is not null").select("order_id", "attempt", "paid_at", F.col("balance").alias("balance_after"))
    return bills.join(tries, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "user_id", "pile_id", "coupon_id", "seconds", "energy_kwh", "amount_fen",
        F.when(F.col("paid_at").isNull(), "PENDING_PAYMENT").otherwise("COMPLETED").alias("status"),
        F.coalesce("attempt", "tries", F.lit(0)).alias("attempts"), "paid_at", "balance_after")


def closing_balances(replayed: DataFrame) -> DataFrame:
    return replayed.where("order_id is null").select("user_id", "balance")


def charge_users(users: DataFrame, balances: DataFrame) -> DataFrame:
    """The users table with closing balances."""
    return users.join(balances.withColumnRenamed("user_id", "id"), "id", "left").withColumn(
        "balance_fen", F.coalesce("balance", "balance_fen")).select(users.columns)


def use_coupons(coupons: DataFrame, settled: DataFrame) -> DataFrame:
    """The coupons table with those of paid orders USED."""
    used = settled.where("status = 'COMPLETED' and coupon_id is not null").groupBy(F.col("coupon_id").alias("id")).agg(
        F.min_by(F.struct("order_id", "paid_at"), F.struct("paid_at", "order_id")).alias("use"))
    now_used = F.col("use").isNotNull()
    return coupons.join(used, "id", "left").withColumns({
        "status": F.when(now_used, "USED").otherwise(F.col("status")), "order_id": F.coalesce("use.order_id", "order_id"),
        "used_at": F.coalesce(wall_clock(F.col("use.paid_at"), BUSINESS_ZONE), "used_at"),
    }).select(coupons.columns)


def add_usage(piles: DataFrame, settled: DataFrame) -> DataFrame:
    """The piles table with the paid orders added to the running totals."""
    usage = settled.where("status = 'COMPLETED'").groupBy(F.col("pile_id").alias("id")).agg(
        F.count("*").alias("total_charge_count"), F.sum(F.floor(F.col("seconds") / 60)).alias("total_charge_minutes"),
        F.sum("energy_kwh").alias("total_energy_kwh"))
    totals = ["total_charge_count", "total_charge_minutes", "total_energy_kwh"]
    return piles.join(usage.withColumnsRenamed({name: f"more_{name}" for name in totals}), "id", "left").withColumns(
        {name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in totals}).select(piles.columns)
