"""Month-end closes, checkpoints and transfer groups against plain loops over the same tables."""

import datetime as dt
import os
import random
from decimal import Decimal, localcontext

import pytest

from ledgerframe.operators.checkpoints import ledger_checkpoints, replay_late, resume_point
from ledgerframe.operators.components import components
from ledgerframe.operators.ledger import closing_balances
from ledgerframe.operators.ledger_split import replay_transfers_split
from ledgerframe.plans import books
from tests.test_ledger import ACC, TR, sequential


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    return folder, read("accounts"), list({t["transfer_id"]: t for t in read("transfers")}.values())


def plain_closes(accounts, transfers):
    """Six months of transfers and interest, one after another, in exact decimals."""
    with localcontext() as ctx:
        ctx.prec = 60
        held = {a["account_id"]: (a["ledger"], a["balance"]) for a in accounts}
        paid, earned = dict.fromkeys(held, Decimal(0)), dict.fromkeys(held, Decimal(0))
        # Collected times are in the local time zone, which is UTC in these tests.
        closes = [dt.datetime(2026, m, 1) for m in range(2, 8)]
        month = lambda t: sum(t["requested_at"] >= c for c in closes)
        for k in range(7):
            for t in sorted((t for t in transfers if month(t) == k), key=lambda t: t["seq"]):
                s, d, amount = t["src"], t["dst"], t["amount"]
                known = [a in held and held[a][0] == t["ledger"] for a in (s, d)]
                if not known[0] or amount is None or held[s][1] is None or held[s][1] < amount:
                    continue
                for account, change in ((s, -amount), (d, amount))[: 1 + known[1]]:
                    if held[account][1] is not None:
                        held[account] = (held[account][0], held[account][1] + change)
                        paid[account] += change
            if k < 6:
                for a, (ledger, balance) in held.items():
                    if balance is not None:
                        earned[a] += balance / 100
                        held[a] = (ledger, balance + balance / 100)
        return {a: (None,) * 3 if b is None else (paid[a], earned[a], b) for a, (_, b) in held.items()}


def test_month_end_close(spark, tables):
    folder, accounts, transfers = tables
    got = {r.account_id: (r.transferred, r.interest, r.closing_balance) for r in books.month_end_close(spark, folder).collect()}
    assert got == plain_closes(accounts, transfers)


def test_checkpoints_hold_the_balances_on_the_way(spark, tables):
    folder, accounts, transfers = tables
    got = {(r.ledger, r.checkpoint, r.account_id): (r.last_seq, r.balance) for r in books.ledger_replay_checkpoints(spark, folder).collect()}
    want = {}
    for ledger in {t["ledger"] for t in transfers}:
        rows = sorted((t["seq"], t["transfer_id"], t["src"], t["dst"], t["amount"]) for t in transfers if t["ledger"] == ledger)
        mine = [(a["account_id"], ledger, a["balance"]) for a in accounts if a["ledger"] == ledger]
        for n in range(100, len(rows) + 1, 100):
            _, held = sequential(mine, [(tid, ledger, seq, s, d, a) for seq, tid, s, d, a in rows[:n]])
            want |= {(ledger, n // 100, account): (rows[n - 1][0], b) for account, b in held.items()}
    assert got == want and got


def test_late_transfer_replays_from_its_checkpoint(spark):
    rng = random.Random(2)
    accounts = [(i, i % 2, Decimal(rng.randrange(3000)) / 100 if i else None) for i in range(8)]
    every = [(n, n % 2, 10 * n, rng.randrange(4) * 2 + n % 2, rng.randrange(5) * 2 + n % 2, Decimal(rng.randrange(2000)) / 100) for n in range(60)]
    late = [t for t in every if t[0] == 41]
    acc, known, missing = spark.createDataFrame(accounts, ACC), spark.createDataFrame([t for t in every if t not in late], TR), spark.createDataFrame(late, TR)
    points = ledger_checkpoints(replay_transfers_split(acc, known), 5)
    _, todo, start = resume_point(acc, known, points, missing)
    # The odd ledger has 20 transfers before the late one: four checkpoints, and 10 of its 30 to run again.
    assert [tuple(r) for r in start.select("ledger", "from_checkpoint").collect()] == [(1, 4)] and todo.count() == 10
    replayed, renewed = replay_late(acc, known, points, missing, 5)
    whole = replay_transfers_split(acc, spark.createDataFrame(every, TR))
    closing = {r.account_id: r.closing_balance for r in closing_balances(whole).where("ledger = 1").collect()}
    assert {r.account_id: r.closing_balance for r in closing_balances(replayed).collect()} == closing
    assert sorted(map(repr, renewed.collect())) == sorted(map(repr, ledger_checkpoints(whole, 5).select(renewed.columns).collect()))


def roots(links):
    up = {}

    def find(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        up[high] = low
    return {x: find(x) for x in list(up)}


def test_transfer_groups(spark, tables):
    folder, accounts, transfers = tables
    ids = {a["account_id"] for a in accounts}
    want = {i: i for i in ids} | roots([(t["src"], t["dst"]) for t in transfers if t["src"] in ids and t["dst"] in ids])
    sizes = list(want.values())
    got = {r.account_id: (r.group_id, r.group_size) for r in books.transfer_groups(spark, folder).collect()}
    assert got == {a: (g, sizes.count(g)) for a, g in want.items()}


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 400)]
    links = chain + hub + [(5000, 5000), (7, 2), (2, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == roots(chain + hub)
