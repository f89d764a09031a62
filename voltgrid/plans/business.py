"""Business jobs over a table folder: reports, listings, billing and account changes.

Clock values are parameters with the defaults the reports are run at; local
business times are wall-clock ``TIMESTAMP_NTZ`` in the platform's zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid.functions.clock import ntz
from voltgrid.operators import accounts, billing, catalog, payments, reports
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import dedupe_seq, orders_current, read_table

# Local wall-clock instant the business reports are evaluated at.
BUSINESS_AS_OF = "2025-04-30 12:00:00"
# Start of the "recent orders" window of the demand ranking (local).
DEMAND_SINCE = "2025-04-01 00:00:00"
# Phone keyword of the admin user search.
SEARCH_KEYWORD = "0000"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return orders_current(_t(spark, root, "charging_order"))


# Reports ---------------------------------------------------------------------

def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_summary(_orders(spark, root), ntz(BUSINESS_AS_OF))


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend(_orders(spark, root), ntz(BUSINESS_AS_OF), 30)


def pile_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.pile_status_summary(_t(spark, root, "charge_pile"))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_summary(_orders(spark, root), _t(spark, root, "charge_pile"), ntz(BUSINESS_AS_OF))


def pile_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.pile_usage(_orders(spark, root), _t(spark, root, "charge_pile"))


def district_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.district_revenue_daily(_orders(spark, root), _t(spark, root, "charge_station"))


def top_stations_by_energy(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_stations_by_energy(_orders(spark, root), _t(spark, root, "charge_station"))


def user_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_spend_summary(_orders(spark, root), _t(spark, root, "app_user"))


def distinct_users_per_station(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_users_per_station(_orders(spark, root))


def order_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_funnel_daily(dedupe_seq(_t(spark, root, "order_event")))


# Listings --------------------------------------------------------------------

def station_availability(spark: SparkSession, root: str) -> DataFrame:
    return catalog.station_availability(_t(spark, root, "charge_station"), _t(spark, root, "charge_pile"))


def station_online_rate(spark: SparkSession, root: str) -> DataFrame:
    return catalog.station_online_rate(_t(spark, root, "charge_station"), _t(spark, root, "charge_pile"))


def station_details(spark: SparkSession, root: str) -> DataFrame:
    return catalog.station_details(_t(spark, root, "charge_station"), _t(spark, root, "charge_pile"))


def order_details(spark: SparkSession, root: str) -> DataFrame:
    return catalog.order_details(_orders(spark, root), _t(spark, root, "charge_station"),
                                 _t(spark, root, "charge_pile"), _t(spark, root, "app_user"))


def page_orders(spark: SparkSession, root: str) -> DataFrame:
    return catalog.page_orders(_orders(spark, root))


def user_offers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.user_offers(_t(spark, root, "coupon"), _t(spark, root, "membership_product"))


def search_users(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_users(_t(spark, root, "app_user"), SEARCH_KEYWORD)


def table_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Users and orders of any export in the current schema, written as tables; returns the users' fields."""
    workspace = Workspace.fresh(spark, "table_defaults")
    _orders(spark, root).write.parquet(workspace.path("charging_order"))
    catalog.table_defaults(_t(spark, root, "app_user")).write.parquet(workspace.path("app_user"))
    return spark.read.parquet(workspace.path("app_user"))


def table_audit(spark: SparkSession, root: str) -> DataFrame:
    return catalog.table_audit(_t(spark, root, "app_user"), _t(spark, root, "charge_station"),
                               _t(spark, root, "charge_pile"), _t(spark, root, "charging_order"),
                               _t(spark, root, "coupon"), _t(spark, root, "membership_product"))


def account_access(spark: SparkSession, root: str) -> DataFrame:
    return catalog.account_access(_t(spark, root, "app_user"), _orders(spark, root))


def provision_stations(spark: SparkSession, root: str) -> DataFrame:
    """Generate piles for every valid station spec; audit rows and rejections are written."""
    piles, audit, rejected = catalog.provision_stations(_t(spark, root, "charge_station"),
                                                        _t(spark, root, "charge_pile"))
    workspace = Workspace.fresh(spark, "provision_stations")
    piles.write.parquet(workspace.path("piles"))
    audit.write.parquet(workspace.path("operation_log"))
    rejected.write.parquet(workspace.path("rejected_specs"))
    return spark.read.parquet(workspace.path("piles"))


# Billing ---------------------------------------------------------------------

def bill_orders(spark: SparkSession, root: str) -> DataFrame:
    return billing.bill_orders(_orders(spark, root), _t(spark, root, "charge_pile"), ntz(BUSINESS_AS_OF))


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = _orders(spark, root)
    latest = catalog.active_order_per_user(orders)
    bills = billing.bill_orders(latest, _t(spark, root, "charge_pile"), ntz(BUSINESS_AS_OF))
    users = _t(spark, root, "app_user").select(F.col("id").alias("user_id"), "balance_fen")
    return latest.select("user_id", F.col("id").alias("order_id")).join(bills, "order_id").join(
        users, "user_id", "left").select("user_id", "order_id", "status", "balance_fen", "seconds", "energy_kwh",
                                         "amount_fen")


def order_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The checks and tariff of every order request, with its user, pile and coupon."""
    requests = dedupe_seq(_t(spark, root, "order_event")).where(F.col("action") == "CREATE")
    return billing.quote_orders(requests, _t(spark, root, "app_user"), _orders(spark, root),
                                _t(spark, root, "charge_pile"), _t(spark, root, "charge_station"),
                                _t(spark, root, "coupon"))


def quote_orders(spark: SparkSession, root: str) -> DataFrame:
    return order_quotes(spark, root).select("seq", "order_id", "code", "price_fen_per_kwh", "service_fee_fen_per_kwh",
                                       "discount_rate")


def replayed_orders(spark: SparkSession, root: str, interrupted: DataFrame | None = None,
                    after_seq: int | None = None) -> DataFrame:
    """Fold of the order event log (orders and rejected events), not written.

    ``interrupted`` (``order_id``, ``interrupted_at``) adds interruptions, each after
    the user's events of the same instant. With ``after_seq``, only orders with
    events beyond it are replayed, each from its beginning.
    """
    events = dedupe_seq(_t(spark, root, "order_event"))
    if after_seq is not None:
        touched = events.where(F.col("seq") > after_seq).select(F.col("order_id").alias("touched")).distinct()
        events = events.join(touched, F.col("order_id").eqNullSafe(F.col("touched")), "left_semi")
    if interrupted is not None:
        events = events.unionByName(interrupted.select(
            "order_id", F.col("interrupted_at").alias("ts"), F.lit(billing.INTERRUPT).alias("action"),
            F.lit(2**63 - 1).alias("seq")), allowMissingColumns=True)
    return billing.replay_orders(events, order_quotes(spark, root), _t(spark, root, "app_user"))


def run_order_replay(spark: SparkSession, root: str, workspace: Workspace) -> None:
    """Bring the workspace's ``orders`` and ``rejected_events`` up to date with the order log.

    The commit marker holds the last event applied. A later run replays only orders
    with newer events and replaces their rows, so that no event counts twice.
    A run that fails leaves the committed tables as they were.
    """
    newest = _t(spark, root, "order_event").agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
    done = workspace.committed_attempt("orders")
    last = int(workspace.commits().where(F.col("attempt") == done).first()["last_seq"]) if done else None
    if last is not None and newest <= last:
        return
    replayed = replayed_orders(spark, root, after_seq=last).persist()
    tables = {"orders": billing.bill_replayed(replayed, _t(spark, root, "charge_pile")),
              "rejected_events": replayed.where(F.col("kind") == "rejected").select("seq", "order_id", "ts", "action", "code")}
    attempt = workspace.new_attempt()
    try:
        touched = replayed.select(F.col("order_id").alias("touched")).distinct()
        for name, rows in tables.items():
            if done:
                old = workspace.read_committed(name, "orders")
                rows = old.join(touched, F.col("order_id").eqNullSafe(F.col("touched")), "left_anti").unionByName(rows)
            rows.write.parquet(workspace.attempt_path(name, attempt))
    finally:
        replayed.unpersist()
    workspace.commit("orders", attempt, {"last_seq": newest})


def order_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the order log; write the orders table and the rejected events; return final orders."""
    workspace = Workspace.fresh(spark, "order_replay")
    run_order_replay(spark, root, workspace)
    return workspace.read_committed("orders", "orders").select(
        "order_id", "user_id", "pile_id", "status", "start_at", "end_at", "seconds", "energy_kwh", "amount_fen",
        "rejected_events")


def merge_orders(spark: SparkSession, workspace: Workspace, bills: DataFrame) -> None:
    """Merge replayed orders into the workspace's orders table by ``order_id``.

    Rows of new orders are added and existing ones replaced. The merged table is
    a new version that a commit marker makes current, so a failure at any point
    leaves the previous version in place. Read it with ``read_committed``.
    """
    merged = bills
    if workspace.committed_attempt("orders") is not None:
        old = workspace.read_committed("orders", "orders")
        merged = old.join(bills.select("order_id"), "order_id", "left_anti").unionByName(bills)
    attempt = workspace.new_attempt()
    merged.write.parquet(workspace.attempt_path("orders", attempt))
    workspace.commit("orders", attempt)


def wallet_ledger_frame(spark: SparkSession, root: str) -> DataFrame:
    return billing.wallet_ledger(_t(spark, root, "wallet_event"), _t(spark, root, "app_user"),
                                 _t(spark, root, "membership_product"))


def wallet_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Fold the wallet log; write closing balances as an upsert of the users table."""
    workspace = Workspace.fresh(spark, "wallet_ledger")
    ledger_path = workspace.path("ledger")
    wallet_ledger_frame(spark, root).write.parquet(ledger_path)
    ledger = spark.read.parquet(ledger_path)
    closing = billing.closing_balances(ledger)
    users = _t(spark, root, "app_user")
    upserted = users.join(closing.withColumnRenamed("user_id", "id").withColumnRenamed("balance_fen", "closing"),
                          "id", "left").withColumn("balance_fen", F.coalesce(F.col("closing"), F.col("balance_fen"))
                                                   ).drop("closing")
    upserted.write.parquet(workspace.path("app_user"))
    return ledger.select("seq", "user_id", "request_id", "kind", "outcome", "balance_after")


def run_settlement(spark: SparkSession, root: str, workspace: Workspace) -> None:
    """Bring the workspace's payments up to date with the order and wallet logs.

    The commit marker holds the last event of either log. A later run replays only
    users with newer events, from their opening balance, and replaces their rows:
    nobody is charged twice. Users, coupons and piles are written with what the payments change.
    """
    orders, wallets = dedupe_seq(_t(spark, root, "order_event")), dedupe_seq(_t(spark, root, "wallet_event"))
    newest = [log.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0] for log in (orders, wallets)]
    done = workspace.committed_attempt("payments")
    creators = orders.where(F.col("action") == "CREATE").select("order_id", F.col("user_id").alias("owner")).distinct()
    if done:
        marker = workspace.commits().where(F.col("attempt") == done).first()
        last = [int(marker["order_seq"]), int(marker["wallet_seq"])]
        if newest == last:
            return
        touched = orders.where(F.col("seq") > last[0]).join(creators, "order_id").select(F.col("owner").alias("user_id")).union(
            wallets.where(F.col("seq") > last[1]).select("user_id")).distinct().checkpoint()
        creators = creators.join(touched.withColumnRenamed("user_id", "owner"), "owner", "left_semi")
        orders, wallets = orders.join(creators, "order_id", "left_semi"), wallets.join(touched, "user_id", "left_semi")
    users, piles = _t(spark, root, "app_user"), _t(spark, root, "charge_pile")
    bills = billing.bill_replayed(billing.replay_orders(orders, order_quotes(spark, root), users), piles)
    attempt = workspace.new_attempt()
    bills.where("end_at is not null").write.parquet(workspace.attempt_path("bills", attempt))
    bills = spark.read.parquet(workspace.attempt_path("bills", attempt))
    replayed = payments.replay_wallets(bills, orders, wallets, users, _t(spark, root, "membership_product"))
    replayed.write.parquet(workspace.attempt_path("wallets", attempt))
    replayed = spark.read.parquet(workspace.attempt_path("wallets", attempt))
    tables = {"settlements": payments.settlements(bills, orders, replayed), "balances": payments.closing_balances(replayed)}
    for name, rows in tables.items():
        if done:
            old = spark.read.parquet(workspace.attempt_path(name, done))
            rows = rows.unionByName(old.join(touched, "user_id", "left_anti"))
        rows.write.parquet(workspace.attempt_path(name, attempt))
    settled, balances = (spark.read.parquet(workspace.attempt_path(name, attempt)) for name in tables)
    payments.charge_users(users, balances).write.parquet(workspace.attempt_path("app_user", attempt))
    payments.use_coupons(_t(spark, root, "coupon"), settled).write.parquet(workspace.attempt_path("coupon", attempt))
    payments.add_usage(piles, settled).write.parquet(workspace.attempt_path("charge_pile", attempt))
    workspace.commit("payments", attempt, {"order_seq": newest[0], "wallet_seq": newest[1]})


def settle_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replay orders and wallets together; return every stopped order with its payment."""
    workspace = Workspace.fresh(spark, "settle_orders")
    run_settlement(spark, root, workspace)
    return workspace.read_committed("settlements", "payments").select(
        "order_id", "user_id", "amount_fen", "status", "attempts", "paid_at", "balance_after")


def membership_periods(spark: SparkSession, root: str) -> DataFrame:
    return billing.membership_periods(wallet_ledger_frame(spark, root), _t(spark, root, "app_user"),
                                      _t(spark, root, "membership_product"))


def membership_status(spark: SparkSession, root: str) -> DataFrame:
    return billing.membership_status(_t(spark, root, "app_user"), ntz(BUSINESS_AS_OF))


def coupon_states(spark: SparkSession, root: str) -> DataFrame:
    return billing.coupon_states(_t(spark, root, "coupon"), _orders(spark, root), _t(spark, root, "app_user"))


def reconcile_wallets(spark: SparkSession, root: str) -> DataFrame:
    return billing.reconcile_wallets(_t(spark, root, "app_user"), wallet_ledger_frame(spark, root),
                                     _orders(spark, root))


def wallet_retry_report(spark: SparkSession, root: str) -> DataFrame:
    return billing.wallet_retries(_t(spark, root, "wallet_event"))


# Accounts --------------------------------------------------------------------

def favorite_toggles_frame(spark: SparkSession, root: str) -> DataFrame:
    return accounts.favorite_toggles(dedupe_seq(_t(spark, root, "account_event")), _t(spark, root, "app_user"),
                                     _t(spark, root, "charge_station"))


def favorite_toggles(spark: SparkSession, root: str) -> DataFrame:
    """Current favourites from the toggle log, written as the favourites table."""
    workspace = Workspace.fresh(spark, "favorite_toggles")
    favorite_toggles_frame(spark, root).write.parquet(workspace.path("user_station_favorite"))
    return spark.read.parquet(workspace.path("user_station_favorite"))


def favorite_stations(spark: SparkSession, root: str) -> DataFrame:
    return accounts.favorite_stations(favorite_toggles_frame(spark, root), _t(spark, root, "charge_station"),
                                      catalog.pile_counts(_t(spark, root, "charge_pile")))


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Freeze / unfreeze: write updated users and the audit rows; return the audit rows."""
    audit, updated = accounts.status_changes(_t(spark, root, "account_event"), _t(spark, root, "app_user"))
    workspace = Workspace.fresh(spark, "status_changes")
    audit.write.parquet(workspace.path("operation_log"))
    updated.write.parquet(workspace.path("app_user"))
    return spark.read.parquet(workspace.path("operation_log"))


def user_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Logins and renames merged into the users table by phone."""
    merged = accounts.user_upsert(_t(spark, root, "account_event"), _t(spark, root, "app_user"),
                                  _t(spark, root, "charging_order"))
    workspace = Workspace.fresh(spark, "user_upsert")
    merged.withColumnRenamed("user_id", "id").write.parquet(workspace.path("app_user"))
    return spark.read.parquet(workspace.path("app_user")).select(
        F.col("id").alias("user_id"), "phone", "nickname", "status", "last_login_at", "registered")


def station_demand_rank(spark: SparkSession, root: str) -> DataFrame:
    return accounts.station_demand_rank(_t(spark, root, "charge_station"), favorite_toggles_frame(spark, root),
                                        _orders(spark, root), DEMAND_SINCE)


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Run the dashboard refresh over the current tables once and return the topic payloads."""
    from voltgrid.plans.predictions import imported_predictions
    from voltgrid.streaming import dashboard

    workspace = Workspace.fresh(spark, "live_dashboard")
    dashboard.Dashboard(spark, root, workspace, BUSINESS_AS_OF, lambda: imported_predictions(spark, root)).refresh(0)
    return dashboard.latest_topics(spark, workspace)
