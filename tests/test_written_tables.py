"""Tables that jobs write: complete columns, and versions that a failed run leaves in place."""

import os
import tempfile

import pytest

from tests.helpers import assert_same, rows_of
from voltgrid.operators import accounts
from voltgrid.plans import business
from voltgrid.plans.business import merge_orders
from voltgrid.plans.store import Workspace
from voltgrid.sources.tables import read_table


def test_new_users_have_every_column(spark, small):
    users = read_table(spark, small, "app_user")
    merged = accounts.user_upsert(read_table(spark, small, "account_event"), users, read_table(spark, small, "charging_order"))
    assert {c for c in users.columns if c != "id"} < set(merged.columns)
    new = merged.where("registered").collect()
    assert new
    for r in new:
        assert (r.balance_fen, r.is_member, r.membership_discount_bps) == (0, False, 10000)
        assert r.created_at <= r.last_login_at


def test_failed_merge_keeps_the_last_version(spark, monkeypatch):
    workspace = Workspace.fresh(spark, "merge_orders")
    # Made-up orders for the test.
    bills = lambda *rows: spark.createDataFrame(rows, "order_id BIGINT, status STRING")
    read = lambda: sorted(map(tuple, workspace.read_committed("orders", "orders").collect()))
    merge_orders(spark, workspace, bills((1, "CREATED"), (2, "CREATED")))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "commit", stop)
        with pytest.raises(RuntimeError):
            merge_orders(spark, workspace, bills((2, "CANCELLED")))
    assert read() == [(1, "CREATED"), (2, "CREATED")]
    merge_orders(spark, workspace, bills((2, "COMPLETED"), (3, "CREATED")))
    assert read() == [(1, "CREATED"), (2, "COMPLETED"), (3, "CREATED")]


def _log_parts(spark, small):
    """The small tables with only the earlier half of the order log, and with all of it."""
    folder = tempfile.mkdtemp(prefix="voltgrid-log-")
    for part in ("half", "all"):
        os.makedirs(os.path.join(folder, part))
        for table in os.listdir(small):
            if part == "all" or table != "order_event.parquet":
                os.symlink(os.path.join(small, table), os.path.join(folder, part, table))
    log = spark.read.parquet(os.path.join(small, "order_event.parquet"))
    middle = log.approxQuantile("seq", [0.5], 0)[0]
    log.where(log.seq <= middle).write.parquet(os.path.join(folder, "half", "order_event.parquet"))
    return os.path.join(folder, "half"), os.path.join(folder, "all")


def test_order_replay_resumes(spark, small):
    half, full = _log_parts(spark, small)
    resumed, clean = Workspace.fresh(spark, "replay"), Workspace.fresh(spark, "replay")
    for root in (half, full, full):
        business.run_order_replay(spark, root, resumed)
    business.run_order_replay(spark, full, clean)
    assert resumed.commits().count() == 2
    for table in ("orders", "rejected_events"):
        assert_same(rows_of(resumed.read_committed(table, "orders")), rows_of(clean.read_committed(table, "orders")))


def test_events_after_an_interruption_are_rejected(spark, small):
    before = {r.order_id: r for r in business.replayed_orders(spark, small).where("kind = 'order' and start_at is not null").collect()}
    order = min(before)
    hit = spark.createDataFrame([(order, before[order].created_at)], "order_id BIGINT, interrupted_at TIMESTAMP")
    after = business.replayed_orders(spark, small, hit).where(f"kind = 'order' and order_id = {order}").first()
    assert (after.status, after.start_at) == ("CANCELLED", None)
    assert after.rejected_events > before[order].rejected_events
