"""Order-dependent billing rules against straightforward Python replays."""

import datetime as dt
import os

import duckdb
import pandas as pd

from voltgrid.plans import business


def _table(root, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')").fetchdf()
    con.close()
    return rows


def _ledger_by_hand(root):
    events = _table(root, "wallet_event").sort_values(["user_id", "ts", "seq"])
    users = _table(root, "app_user").set_index("id")
    products = _table(root, "membership_product")
    on_sale = set(products[products.status == "ON_SALE"].id)
    out = {}
    for user, group in events.groupby("user_id"):
        known = user in users.index
        balance = int(users.loc[user, "balance_fen"]) if known else None
        seen = set()
        for e in group.itertuples():
            if e.request_id in seen:
                outcome = "duplicate"
            elif not known:
                outcome = "rejected"
            elif e.kind == "RECHARGE":
                outcome = "applied" if 1 <= e.amount_fen <= 100_000_000 and users.loc[user, "status"] == "NORMAL" \
                    else "rejected"
                if outcome == "applied":
                    balance += e.amount_fen
            elif e.kind == "ORDER" or (e.kind == "MEMBERSHIP" and pd.notna(e.product_id)
                                       and int(e.product_id) in on_sale):
                outcome = "applied" if 0 < e.amount_fen <= balance else "rejected"
                if outcome == "applied":
                    balance -= e.amount_fen
            else:
                outcome = "rejected"
            seen.add(e.request_id)
            out[int(e.seq)] = (outcome, None if balance is None else int(balance))
    return out


def test_wallet_ledger_matches_replay(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r.seq: (r.outcome, r.balance_after) for r in business.wallet_ledger(spark, root).collect()}
    want = _ledger_by_hand(root)
    assert got == want
    assert all(b is None or b >= 0 for _, b in got.values())


def test_membership_periods_match_replay(spark, small):
    ledger = {r.seq: r for r in business.wallet_ledger_frame(spark, small).collect()}
    products = _table(small, "membership_product").set_index("id")
    users = _table(small, "app_user").set_index("id")
    got = {r.seq: r for r in business.membership_periods(spark, small).collect()}
    expiry = {}
    for seq, e in sorted(ledger.items(), key=lambda kv: (kv[1].user_id, kv[1].ts, kv[0])):
        if e.kind != "MEMBERSHIP" or e.outcome != "applied":
            continue
        if e.user_id not in expiry:
            stored = users.loc[e.user_id, "membership_expires_at"] if e.user_id in users.index else None
            expiry[e.user_id] = None if stored is None or str(stored) == "NaT" else (
                stored.to_pydatetime() - dt.timedelta(hours=8))
        ts = e.ts.replace(tzinfo=None)
        base = ts if expiry[e.user_id] is None else max(expiry[e.user_id], ts)
        expiry[e.user_id] = base + dt.timedelta(days=int(products.loc[e.product_id, "duration_days"]))
        assert got[seq].expires_at.replace(tzinfo=None) == expiry[e.user_id]
    assert len(got) == sum(1 for e in ledger.values() if e.kind == "MEMBERSHIP" and e.outcome == "applied")


def test_order_replay_states(spark, small):
    orders = business.order_replay(spark, small).collect()
    assert orders
    for o in orders:
        assert o.status in ("CREATED", "CHARGING", "PENDING_PAYMENT", "COMPLETED", "CANCELLED")
        if o.status in ("PENDING_PAYMENT", "COMPLETED"):
            assert o.start_at is not None and o.end_at is not None and o.seconds >= 0
        if o.status == "CREATED":
            assert o.start_at is None


def test_quote_codes_are_known(spark, small):
    codes = {r.code for r in business.quote_orders(spark, small).collect()}
    assert codes <= {0, 4002, 4003, 4101, 4102, 4104, 4202}
