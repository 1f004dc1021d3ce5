import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerframe.operators.ledger import (
    closing_balances,
    foreign_accounts,
    replay_transfers,
    transfer_funds,
    transfer_message,
    transfer_outcomes,
)
from ledgerframe.operators.ledger_split import replay_transfers_split

D = Decimal
ACC = "account_id bigint, ledger bigint, balance decimal(18,2)"
TR = "transfer_id bigint, ledger bigint, seq bigint, src bigint, dst bigint, amount decimal(18,2)"


def seed_accounts(spark):
    return spark.createDataFrame([(1, 0, D("15000")), (2, 0, D("12000")), (3, 0, D("8000"))], ACC)


def test_single_transfer_seed(spark):
    out = transfer_funds(seed_accounts(spark), 1, 2, D("5000")).collect()
    assert {r.account_id: r.balance for r in out} == {1: D("10000"), 2: D("17000"), 3: D("8000")}
    assert {r.status for r in out} == {"applied"}


def test_single_transfer_cases(spark):
    acc = seed_accounts(spark)
    cases = {
        (1, 2, D("15000")): ("applied", {1: 0, 2: 27000, 3: 8000}),
        (3, 1, D("9000")): ("insufficient", {1: 15000, 2: 12000, 3: 8000}),
        (9, 1, D("1")): ("unknown_source", {1: 15000, 2: 12000, 3: 8000}),
        (1, 9, D("1000")): ("debited_only", {1: 14000, 2: 12000, 3: 8000}),
        (1, 1, D("100")): ("applied", {1: 15000, 2: 12000, 3: 8000}),
        (2, 3, D("-500")): ("applied", {1: 15000, 2: 12500, 3: 7500}),
    }
    for (s, d, a), (status, bal) in cases.items():
        out = transfer_funds(acc, s, d, a).collect()
        assert {r.status for r in out} == {status}
        assert {r.account_id: r.balance for r in out} == {k: D(v) for k, v in bal.items()}
    out = transfer_funds(acc, 1, 2, None).collect()
    assert {r.status for r in out} == {"insufficient"}


def test_replay_seed_sequence(spark):
    rows = [
        (1, 0, 1, 1, 2, D("5000")), (2, 0, 2, 3, 1, D("9000")), (3, 0, 3, 2, 3, D("1000")),
        (4, 0, 4, 3, 1, D("9000")), (5, 0, 5, 1, 1, D("100")), (6, 0, 6, 1, 99, D("1000")),
        (7, 0, 7, 99, 1, D("10")), (8, 0, 8, 2, 3, D("-500")), (9, 0, 9, 1, 2, None),
        (8, 0, 8, 2, 3, D("-500")),
    ]
    tr = spark.createDataFrame(rows, TR)
    r = replay_transfers(seed_accounts(spark), tr).persist()
    o = {x.transfer_id: x.status for x in transfer_outcomes(r).collect()}
    assert o == {1: "applied", 2: "insufficient", 3: "applied", 4: "applied", 5: "applied",
                 6: "debited_only", 7: "unknown_source", 8: "applied", 9: "insufficient"}
    b = {x.account_id: x.closing_balance for x in closing_balances(r).collect()}
    assert b == {1: D("18000"), 2: D("16500"), 3: D("-500")}
    msgs = transfer_outcomes(r).select("transfer_id", transfer_message(transfer_outcomes(r)).alias("m")).collect()
    m = {x.transfer_id: x.m for x in msgs}
    assert m[1] == "Transferred ₹5000 from Account ID 1 to Account ID 2"
    assert m[2] == "Insufficient balance in Account ID 3"
    assert m[8] == "Transferred ₹-500 from Account ID 2 to Account ID 3"
    assert m[7] is None


def test_foreign_account_is_detected(spark):
    acc = spark.createDataFrame([(1, 0, D("10")), (2, 1, D("10"))], ACC)
    tr = spark.createDataFrame([(1, 0, 1, 1, 2, D("5"))], TR)
    bad = foreign_accounts(replay_transfers(acc, tr), acc).collect()
    assert [(x.transfer_id, x.account_id) for x in bad] == [(1, 2)]


def sequential(accounts, transfers):
    """Plain loop over transfers, the definition the replay must equal."""
    bal = {a: (b, led) for a, led, b in accounts}
    out = {}
    seen = set()
    for tid, led, seq, s, d, a in sorted(transfers, key=lambda t: t[2]):
        if tid in seen:
            continue
        seen.add(tid)
        s_ok = s in bal and bal[s][1] == led
        d_ok = d in bal and bal[d][1] == led
        if not s_ok:
            status = "unknown_source"
        elif a is None or bal[s][0] is None or bal[s][0] < a:
            status = "insufficient"
        else:
            bal[s] = (bal[s][0] - a, led)
            if d_ok:
                if bal[d][0] is not None:
                    bal[d] = (bal[d][0] + a, led)
                status = "applied"
            else:
                status = "debited_only"
        out[tid] = status
    return out, {k: v[0] for k, v in bal.items()}


money = st.one_of(st.none(), st.integers(-2000, 20000).map(lambda c: D(c) / 100))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    balances=st.lists(money, min_size=1, max_size=6),
    moves=st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7), money, st.integers(0, 1)), max_size=30),
)
def test_replay_equals_sequential_loop(spark, balances, moves):
    accounts = [(i, i % 2, b) for i, b in enumerate(balances)]
    transfers = []
    for n, (s, d, a, dup) in enumerate(moves):
        led = s % 2
        t = (n, led, 1000 - n * 7, s, d, a)
        transfers.append(t)
        if dup:
            transfers.append(t)
    acc = spark.createDataFrame(accounts, ACC).repartition(3)
    # Accounts of the other ledger are named only through ids absent from both ledgers.
    transfers = [t for t in transfers if not (t[3] in dict((a, l) for a, l, _ in accounts) and accounts[t[3]][1] != t[1])
                 and not (t[4] in dict((a, l) for a, l, _ in accounts) and accounts[t[4]][1] != t[1])]
    tr = spark.createDataFrame(transfers, TR).repartition(4)
    r = replay_transfers(acc, tr).persist()
    want_status, want_bal = sequential(accounts, transfers)
    assert {x.transfer_id: x.status for x in transfer_outcomes(r).collect()} == want_status
    assert {x.account_id: x.closing_balance for x in closing_balances(r).collect()} == want_bal
    r.unpersist()


@pytest.mark.parametrize("chunk", [1, 3, 8, 1000])
def test_split_replay_equals_sequential_loop(spark, chunk):
    """Sixty small ledgers at once, with balances near the amounts, so that early refusals change later ones."""
    rng = random.Random(chunk)
    cents = lambda low, high: None if rng.random() < 0.06 else D(rng.randrange(low, high)) / 100
    accounts, transfers = [], []
    for ledger in range(60):
        ids = [100 * ledger + i for i in range(rng.randint(1, 6))]
        accounts += [(i, ledger, cents(-200, 3000)) for i in ids]
        for n in range(rng.randint(0, 40)):
            t = (1000 * ledger + n, ledger, 10**15 * n + 1, rng.choice([*ids, -1]), rng.choice([*ids, -1]), cents(-300, 2500))
            transfers += [t] * rng.choice([1, 1, 1, 2])
    acc, tr = spark.createDataFrame(accounts, ACC), spark.createDataFrame(transfers, TR).repartition(3)
    got = replay_transfers_split(acc, tr, chunk_size=chunk)
    want_status, want_bal = sequential(accounts, transfers)
    outcomes = transfer_outcomes(got).collect()
    assert len(outcomes) == len(want_status) and {x.transfer_id: x.status for x in outcomes} == want_status
    assert {x.account_id: x.closing_balance for x in closing_balances(got).collect()} == want_bal
    plain = {x.transfer_id: (x.src_balance, x.dst_balance) for x in transfer_outcomes(replay_transfers(acc, tr)).collect()}
    assert {x.transfer_id: (x.src_balance, x.dst_balance) for x in outcomes} == plain
