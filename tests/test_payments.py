"""Payments against a plain replay of both logs, and a second run after more events."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows_of
from voltgrid.plans import business
from voltgrid.plans.store import Workspace


def test_later_run_charges_nobody_twice(spark, small):
    early = os.path.join(tempfile.mkdtemp(prefix="voltgrid-payments-"), "early")
    os.makedirs(early)
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), os.path.join(early, name))
    for name in ("order_event", "wallet_event"):
        path = os.path.join(early, f"{name}.parquet")
        os.unlink(path)
        log = spark.read.parquet(os.path.join(small, f"{name}.parquet"))
        log.where(F.col("seq") < log.agg(F.percentile("seq", 0.6)).first()[0]).write.parquet(path)
    workspace, whole = Workspace.fresh(spark, "test_early"), Workspace.fresh(spark, "test_whole")
    for root in (early, small, small):
        business.run_settlement(spark, root, workspace)
    business.run_settlement(spark, small, whole)
    assert workspace.commits().count() == 2
    for table in ("settlements", "app_user", "coupon", "charge_pile"):
        assert_same(rows_of(workspace.read_committed(table, "payments")), rows_of(whole.read_committed(table, "payments")))
