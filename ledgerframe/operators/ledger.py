"""Guarded funds transfers: one transfer, and ordered replay of many per ledger.

Outcomes follow the stored-procedure rules:

* ``unknown_source``: the source is no account; nothing changes.
* ``insufficient``: the amount or the source balance is NULL, or the balance is
  below the amount (an equal balance is enough); nothing changes.
* ``applied``: the source is debited and the destination credited; a NULL
  destination balance stays NULL, and source = destination nets to zero.
* ``debited_only``: the destination is no account; the source is debited and
  nobody is credited, so the money leaves the ledger.

Zero and negative amounts follow the same rules.

A strict replay also has ``rejected``: the destination is no account, or the amount is
zero or negative; nothing changes. So no money is sent to nobody.
"""

from decimal import Decimal
from functools import partial
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import concat_text, plain_decimal_text

APPLIED = "applied"
INSUFFICIENT = "insufficient"
UNKNOWN_SOURCE = "unknown_source"
DEBITED_ONLY = "debited_only"
REJECTED = "rejected"
MOVED = (APPLIED, DEBITED_ONLY)

MONEY = "decimal(18,2)"


def _cents(c: Column) -> Column:
    return (c * F.lit(100)).cast("bigint")


def _money(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def transfer_funds(
    accounts: DataFrame,
    src: int,
    dst: int,
    amount: Decimal | None,
    key: str = "account_id",
    balance: str = "balance",
) -> DataFrame:
    """Move one amount from ``src`` to ``dst``; returns every account plus the outcome.

    The decision is a one-row aggregate over the two accounts, evaluated once as
    a scalar subquery, so the update is a single projection over the table with
    no join and nothing collected. Only the source and destination rows change.
    Adds ``status`` (the same on every row) and ``changed``.
    """
    amt = F.lit(amount).cast(MONEY) if amount is not None else F.lit(None).cast(MONEY)
    pair = accounts.where(F.col(key).isin(src, dst)).agg(
        F.max(F.when(F.col(key) == src, F.lit(True))).alias("src_found"),
        F.max(F.when(F.col(key) == src, F.col(balance))).alias("src_balance"),
        F.max(F.when(F.col(key) == dst, F.lit(True))).alias("dst_found"),
    )
    status = pair.select(
        F.when(F.col("src_found").isNull(), F.lit(UNKNOWN_SOURCE))
        .when(amt.isNull() | F.col("src_balance").isNull() | (F.col("src_balance") < amt), F.lit(INSUFFICIENT))
        .when(F.col("dst_found").isNull(), F.lit(DEBITED_ONLY))
        .otherwise(F.lit(APPLIED))
    ).scalar()
    moved = status.isin(*MOVED)
    debit = F.when(moved & (F.col(key) == src), -amt).otherwise(F.lit(0))
    credit = F.when((status == APPLIED) & (F.col(key) == dst), amt).otherwise(F.lit(0))
    touched = moved & F.col(key).isin(src, dst)
    return (
        accounts.withColumn(balance, (F.col(balance) + debit + credit).cast(MONEY))
        .withColumn("status", status)
        .withColumn("changed", touched)
    )


REPLAY_SCHEMA = (
    "kind string, ledger bigint, transfer_id bigint, seq bigint, src bigint, dst bigint, "
    "amount bigint, status string, src_bal bigint, dst_bal bigint, dst_known boolean, "
    "account_id bigint, opening bigint, closing bigint"
)
_FIELDS = [f.split()[0] for f in REPLAY_SCHEMA.split(", ")]
_TYPES = {
    "kind": pa.string(),
    "status": pa.string(),
    "dst_known": pa.bool_(),
}
_ARROW_SCHEMA = pa.schema([(n, _TYPES.get(n, pa.int64())) for n in _FIELDS])
_FLUSH = 8192


def move_money(balance: dict, s: int, d: int, a: int | None, strict: bool = False) -> str:
    """Apply one transfer to the balances by account, if they cover it; returns its outcome."""
    if s not in balance:
        return UNKNOWN_SOURCE
    known = d in balance
    if strict and (not known or (a is not None and a <= 0)):
        return REJECTED
    held = balance[s]
    if a is None or held is None or held < a:
        return INSUFFICIENT
    balance[s] = held - a
    if not known:
        return DEBITED_ONLY
    if balance[d] is not None:
        balance[d] += a
    return APPLIED


class _LedgerReplay:
    """Replay state of the ledger being read: its balances and the last transfer seen."""

    def __init__(self, ledger: int, strict: bool):
        self.ledger, self.strict = ledger, strict
        self.balance: dict = {}
        self.opening: dict = {}
        self.last_seq = None
        self.last_tid = None

    def account(self, account_id: int, bal) -> None:
        self.balance[account_id] = bal
        self.opening[account_id] = bal

    def transfer(self, tid: int, seq: int, s: int, d: int, a, out: dict) -> None:
        if tid == self.last_tid and seq == self.last_seq:
            return
        if self.last_seq is not None and seq < self.last_seq:
            raise RuntimeError(f"transfers of ledger {self.ledger} are not in seq order")
        self.last_tid, self.last_seq = tid, seq
        balance = self.balance
        status = move_money(balance, s, d, a, self.strict)
        out["transfer_id"].append(tid)
        out["seq"].append(seq)
        out["src"].append(s)
        out["dst"].append(d)
        out["amount"].append(a)
        out["status"].append(status)
        out["src_bal"].append(balance.get(s))
        out["dst_bal"].append(balance.get(d))
        out["dst_known"].append(d in balance)
        out["ledger"].append(self.ledger)

    def close(self, out: dict) -> None:
        for aid, closing in self.balance.items():
            out["account_id"].append(aid)
            out["opening"].append(self.opening[aid])
            out["closing"].append(closing)
            out["ledger"].append(self.ledger)


_TRANSFER_COLS = ["ledger", "transfer_id", "seq", "src", "dst", "amount", "status", "src_bal", "dst_bal", "dst_known"]
_ACCOUNT_COLS = ["ledger", "account_id", "opening", "closing"]


def _batch(kind: str, cols: list[str], data: dict) -> pa.RecordBatch:
    n = len(data["ledger"])
    arrays = []
    for f in _ARROW_SCHEMA:
        if f.name == "kind":
            arrays.append(pa.array([kind] * n, pa.string()))
        elif f.name in cols:
            arrays.append(pa.array(data[f.name], f.type))
        else:
            arrays.append(pa.nulls(n, f.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_SCHEMA)


def _replay_partition(batches: Iterator[pa.RecordBatch], strict: bool) -> Iterator[pa.RecordBatch]:
    """Replay every ledger of one partition, whose rows arrive sorted by
    (ledger, kind, seq): each ledger's accounts, then its transfers by seq.

    Only the current ledger's balances are held in memory; transfers stream
    through in Arrow batches, so a ledger with many transfers needs no more
    memory than one with few. Exact copies of a transfer are adjacent and
    counted once.
    """
    current = None
    transfers = {c: [] for c in _TRANSFER_COLS}
    accounts = {c: [] for c in _ACCOUNT_COLS}
    for batch in batches:
        cols = batch.to_pydict()
        ledgers, kinds = cols["ledger"], cols["_kind"]
        for i in range(batch.num_rows):
            led = ledgers[i]
            if current is None or led != current.ledger:
                if current is not None:
                    if led < current.ledger:
                        raise RuntimeError("ledgers are not in sorted order")
                    current.close(accounts)
                current = _LedgerReplay(led, strict)
            if kinds[i] == 0:
                current.account(cols["account_id"][i], cols["bal"][i])
            else:
                current.transfer(cols["transfer_id"][i], cols["seq"][i], cols["src"][i], cols["dst"][i], cols["amt"][i], transfers)
        if len(transfers["ledger"]) >= _FLUSH:
            yield _batch("transfer", _TRANSFER_COLS, transfers)
            transfers = {c: [] for c in _TRANSFER_COLS}
        if len(accounts["ledger"]) >= _FLUSH:
            yield _batch("account", _ACCOUNT_COLS, accounts)
            accounts = {c: [] for c in _ACCOUNT_COLS}
    if current is not None:
        current.close(accounts)
    if transfers["ledger"]:
        yield _batch("transfer", _TRANSFER_COLS, transfers)
    if accounts["ledger"]:
        yield _batch("account", _ACCOUNT_COLS, accounts)


def replay_transfers(accounts: DataFrame, transfers: DataFrame, strict: bool = False) -> DataFrame:
    """Apply transfers in ``seq`` order within each ledger, each guarded by the
    balances left by the earlier ones.

    Returns one tagged frame: ``kind = 'transfer'`` rows carry each distinct
    transfer's status and the source and destination balances right after it
    (in minor units); ``kind = 'account'`` rows carry every account's opening and
    closing balance. Use :func:`transfer_outcomes` and :func:`closing_balances`
    to read them, ideally from one materialized copy so both come from one run.

    Transfers do not commute once one is refused, so a ledger is replayed in
    sequence by one task; ledgers run in parallel. Accounts and transfers are
    shuffled once on the ledger and sorted by (ledger, kind, seq) inside each
    partition; the replay then streams each partition through one Python worker
    in Arrow batches, holding only the current ledger's balances in memory.
    """
    acc = accounts.select(
        F.col("ledger").cast("bigint").alias("ledger"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("bigint").alias("transfer_id"),
        F.lit(None).cast("bigint").alias("src"),
        F.lit(None).cast("bigint").alias("dst"),
        F.lit(None).cast("bigint").alias("amt"),
        F.col("account_id").cast("bigint").alias("account_id"),
        _cents(F.col("balance")).alias("bal"),
    )
    tr = transfers.select(
        F.col("ledger").cast("bigint").alias("ledger"),
        F.lit(1).alias("_kind"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("transfer_id").cast("bigint").alias("transfer_id"),
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        _cents(F.col("amount")).alias("amt"),
        F.lit(None).cast("bigint").alias("account_id"),
        F.lit(None).cast("bigint").alias("bal"),
    )
    rows = (
        acc.unionByName(tr)
        .repartition("ledger")
        .sortWithinPartitions("ledger", "_kind", "seq", "transfer_id")
    )
    return rows.mapInArrow(partial(_replay_partition, strict=strict), schema=REPLAY_SCHEMA)


def transfer_outcomes(replayed: DataFrame) -> DataFrame:
    """(transfer_id, ledger, seq, src, dst, amount, status, src_balance, dst_balance, dst_known)."""
    return replayed.where(F.col("kind") == "transfer").select(
        "transfer_id",
        "ledger",
        "seq",
        "src",
        "dst",
        _money(F.col("amount")).alias("amount"),
        "status",
        _money(F.col("src_bal")).alias("src_balance"),
        _money(F.col("dst_bal")).alias("dst_balance"),
        "dst_known",
    )


def closing_balances(replayed: DataFrame) -> DataFrame:
    """(account_id, ledger, opening_balance, closing_balance)."""
    return replayed.where(F.col("kind") == "account").select(
        "account_id",
        "ledger",
        _money(F.col("opening")).alias("opening_balance"),
        _money(F.col("closing")).alias("closing_balance"),
    )


def foreign_accounts(replayed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers naming an account that exists, but in another ledger.

    Within its ledger such an id looks unknown, and money sent to it would be
    lost, so a replay whose input has any of these is invalid.
    """
    t = replayed.where(F.col("kind") == "transfer")
    ids = t.where(F.col("status") == UNKNOWN_SOURCE).select(
        "transfer_id", "ledger", F.col("src").alias("account_id")
    ).unionByName(t.where(~F.col("dst_known")).select("transfer_id", "ledger", F.col("dst").alias("account_id")))
    owners = accounts.select("account_id", F.col("ledger").alias("account_ledger"))
    return ids.join(owners, on="account_id", how="inner")


def check_ledgers(replayed: DataFrame, accounts: DataFrame) -> None:
    """Fail when a transfer names an account of another ledger."""
    bad = foreign_accounts(replayed, accounts).limit(5).collect()
    if bad:
        sample = ", ".join(f"transfer {r.transfer_id} -> account {r.account_id}" for r in bad)
        raise ValueError(f"transfers name accounts of other ledgers: {sample}")


def transfer_message(outcomes: DataFrame) -> Column:
    """Audit line of a transfer outcome; NULL for outcomes that print nothing."""
    moved = concat_text(
        F.lit("Transferred ₹"),
        plain_decimal_text(F.col("amount")),
        F.lit(" from Account ID "),
        F.col("src"),
        F.lit(" to Account ID "),
        F.col("dst"),
    )
    refused = concat_text(F.lit("Insufficient balance in Account ID "), F.col("src"))
    return F.when(F.col("status").isin(*MOVED), moved).when(F.col("status") == INSUFFICIENT, refused)
