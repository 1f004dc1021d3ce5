"""Reports built on the replay and the change feed, against plain loops over the same tables."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerframe.plans import accounts, customers, holders
from tests.test_tables import sequential_replay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def distinct(changes, key):
    return sorted({c[key]: c for c in changes}.values(), key=lambda c: c["seq"])


def test_strict_replay(spark, folder):
    balance = {a["account_id"]: a["balance"] for a in rows(folder, "accounts")}
    want = {}
    for t in distinct(rows(folder, "transfers"), "transfer_id"):
        s, d, a = t["src"], t["dst"], t["amount"]
        if s not in balance:
            status = "unknown_source"
        elif d not in balance or (a is not None and a <= 0):
            status = "rejected"
        elif a is None or balance[s] is None or balance[s] < a:
            status = "insufficient"
        else:
            status = "applied"
            balance[s] -= a
            if balance[d] is not None:
                balance[d] += a
        want[t["transfer_id"]] = (status, balance.get(s), balance.get(d))
    got = accounts.strict_transfer_replay(spark, folder).collect()
    assert {r.transfer_id: (r.status, r.src_balance, r.dst_balance) for r in got} == want
    spark.conf.set("ledgerframe.replay.chunkSize", "40")
    try:
        split = accounts.strict_transfer_replay(spark, folder).collect()
    finally:
        spark.conf.unset("ledgerframe.replay.chunkSize")
    assert len(split) == len(got) and set(split) == set(got)


def test_statements(spark, folder):
    outcomes, closing = sequential_replay(folder)
    balance = {a["account_id"]: a["balance"] for a in rows(folder, "accounts")}
    want, lines = set(), {}
    for status, _, _, t in outcomes.values():
        sides = {"applied": 2, "debited_only": 1}.get(status, 0)
        for account, other, kind, amount in [(t["src"], t["dst"], "debit", -(t["amount"] or 0)), (t["dst"], t["src"], "credit", t["amount"])][:sides]:
            lines[account] = lines.get(account, 0) + 1
            if balance[account] is not None:
                balance[account] += amount
            want.add((account, lines[account], t["transfer_id"], kind, other, amount, balance[account]))
    assert balance == closing
    got = [tuple(r) for r in accounts.account_statements(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_change_history(spark, folder):
    now = {h["customer_id"]: tuple(h[v] for v in holders.HOLDER_VALUES) for h in rows(folder, "holders")}
    nothing, want = (None,) * len(holders.HOLDER_VALUES), set()
    for c in distinct(rows(folder, "holder_updates"), "change_id"):
        key, old = c["customer_id"], now.get(c["customer_id"])
        if c["op"].lower() == "delete":
            if now.pop(key, None) is not None:
                want.add((c["change_id"], key, c["seq"], "delete", *old, *nothing))
        else:
            now[key] = tuple(c[v] for v in holders.HOLDER_VALUES)
            want.add((c["change_id"], key, c["seq"], "update" if old else "insert", *(old or nothing), *now[key]))
    got = [tuple(r) for r in holders.holder_change_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_positions(spark, folder):
    _, closing = sequential_replay(folder)
    names = {r.customer_id: r.name for r in holders.holder_change_merge(spark, folder).collect()}
    owned, loans = rows(folder, "accounts"), [x for x in rows(folder, "loans") if x["status"] != "Closed"]
    everyone = set(names) | {a["customer_id"] for a in owned} | {x["customer_id"] for x in rows(folder, "loans")}
    want = {c: [c in names, names.get(c), 0, Decimal(0), 0, 0, 0, None] for c in everyone - {None}}
    for a in owned:
        if a["customer_id"] is not None:
            w = want[a["customer_id"]]
            w[2] += 1
            w[3] += closing[a["account_id"]] or 0
    for x in loans:
        if x["customer_id"] is not None:
            w = want[x["customer_id"]]
            w[4:7] = w[4] + 1, w[5] + (x["principal"] or 0), w[6] + (x["emi"] or 0)
            w[7] = min(filter(None, (w[7], x["due_date"])), default=None)
    assert {r.customer_id: list(r)[1:] for r in customers.customer_positions(spark, folder).collect()} == want
