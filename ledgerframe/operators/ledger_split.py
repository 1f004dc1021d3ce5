"""Exact replay of ordered transfers, in parallel also within one ledger.

Every ledger is cut into chunks of equally many transfers, and all chunks are replayed at once. A chunk only
holds the accounts that its transfers name. The first starts from the opening balances; the others start from
a guess. For each account, a chunk reports by how much its starting balance may rise or fall before any
outcome would change. Then the balances that the earlier chunks leave are added up. Where they lie within those
ranges, the outcomes stand, and balances only move by the difference. A chunk with a start outside its range
runs again, joined with its neighbour into a chunk of twice the length. So the number of passes grows with the
logarithm of the number of chunks, and the result is that of the transfers one after another.
"""

from functools import partial
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.ledger import REJECTED, _cents, move_money
from ledgerframe.operators.numbering import ranked
from ledgerframe.session import publish

#: Transfers that one chunk holds.
CHUNK = 200_000
#: {m} is the type of money: whole cents, or a smaller unit that needs wider numbers.
SCHEMA = (
    "kind string, ledger bigint, chunk bigint, rank bigint, transfer_id bigint, seq bigint, src bigint, dst bigint, "
    "amount {m}, status string, src_bal {m}, dst_bal {m}, dst_known boolean, "
    "account_id bigint, base {m}, opening {m}, closing {m}, low {m}, high {m}"
)
_FIELDS = [f.split()[0] for f in SCHEMA.split(", ")]
_MONEY = [f.split()[0] for f in SCHEMA.split(", ") if f.endswith("{m}")]
_OTHER = {"kind": pa.string(), "status": pa.string(), "dst_known": pa.bool_()}
_NO_TRANSFER, _NO_ACCOUNT = (None,) * 10, (None,) * 6
_FLUSH = 8192


def _batch(rows: list[tuple], money: pa.DataType) -> pa.RecordBatch:
    types = [money if f in _MONEY else _OTHER.get(f, pa.int64()) for f in _FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_FIELDS)


class _Chunk:
    """Balances of the accounts that a chunk names, and how far each may start away from where it did."""

    def __init__(self, ledger: int, chunk: int, strict: bool):
        self.ledger, self.chunk, self.strict = ledger, chunk, strict
        self.base: dict = {}
        self.start: dict = {}
        self.balance: dict = {}
        self.fall: dict = {}
        self.rise: dict = {}

    def account(self, account_id: int, base: int | None, start: int | None) -> None:
        self.base[account_id] = base
        self.start[account_id] = self.balance[account_id] = start

    def transfer(self, s: int, d: int, amount: int | None) -> tuple:
        """Outcome, both balances after it, and whether the destination is an account."""
        balance = self.balance
        held = balance.get(s)
        status = move_money(balance, s, d, amount, self.strict)
        if held is not None and amount is not None and status != REJECTED:
            spare = held - amount
            if spare >= 0:
                if spare < self.fall.get(s, spare + 1):
                    self.fall[s] = spare
            elif -spare <= self.rise.get(s, -spare):
                self.rise[s] = -spare - 1
        return status, balance.get(s), balance.get(d), d in balance

    def accounts(self) -> Iterator[tuple]:
        """The last columns of SCHEMA for each account with a balance."""
        for a, start in self.start.items():
            if start is not None:
                low = start - self.fall[a] if a in self.fall else None
                high = start + self.rise[a] if a in self.rise else None
                yield "account", self.ledger, self.chunk, *_NO_TRANSFER, a, self.base[a], start, self.balance[a], low, high


def _replay(batches: Iterator[pa.RecordBatch], strict: bool, money: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Replay chunks that come sorted by (ledger, chunk, rank): the accounts, which have no rank, then the transfers."""
    whole = (lambda v: v) if pa.types.is_integer(money) else (lambda v: None if v is None else int(v))
    now, out = None, []
    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in ("ledger", "chunk", "rank", "account_id", "base", "start", "transfer_id", "seq", "src", "dst", "amt")]
        for ledger, chunk, rank, account_id, base, start, tid, seq, s, d, amount in zip(*cols):
            if now is None or (ledger, chunk) != (now.ledger, now.chunk):
                if now:
                    out.extend(now.accounts())
                now = _Chunk(ledger, chunk, strict)
            if rank is None:
                now.account(account_id, whole(base), whole(start))
            else:
                amount = whole(amount)
                out.append(("transfer", ledger, chunk, rank, tid, seq, s, d, amount, *now.transfer(s, d, amount), *_NO_ACCOUNT))
        if len(out) >= _FLUSH:
            yield _batch(out, money)
            out = []
    if now:
        out.extend(now.accounts())
    if out:
        yield _batch(out, money)


def _true_start(runs: DataFrame) -> DataFrame:
    """Add ``held``: what an account really holds before a chunk, by the changes of all earlier ones."""
    earlier = Window.partitionBy("ledger", "account_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    change = F.sum(F.col("closing") - F.col("opening")).over(earlier)
    return runs.withColumn("held", (F.col("base") + F.coalesce(change, F.lit(0))).cast(runs.schema["base"].dataType))


def replay_transfers_split(accounts: DataFrame, transfers: DataFrame, chunk_size: int = CHUNK, name: str = "transfer_replay", strict: bool = False) -> DataFrame:
    """Replay all distinct transfers of each ledger in ascending seq, each guarded by the balances left by the earlier ones.

    The rows are those of :func:`ledgerframe.operators.ledger.replay_transfers`, in cents, and ``rank``, the
    transfer's zero-based place in its ledger.
    """
    opened = accounts.select("ledger", "account_id", _cents(F.col("balance")).alias("base"))
    moves = transfers.select("ledger", "seq", "transfer_id", "src", "dst", _cents(F.col("amount")).alias("amt"))
    return replay_in_order(opened, moves, ["seq", "transfer_id"], chunk_size, name, strict)


def replay_in_order(opened: DataFrame, moves: DataFrame, order: list[str], chunk_size: int = CHUNK, name: str = "transfer_replay", strict: bool = False) -> DataFrame:
    """The replay with money in whole numbers of any unit, bigint or decimal(38,0), and transfers in any ``order``.

    ``opened``: ledger, account_id, base (the opening balance). ``moves``: ledger, seq, transfer_id, src, dst, amt
    and the columns of ``order``.
    """
    m = opened.schema["base"].dataType.simpleString()
    money = pa.int64() if m == "bigint" else pa.decimal128(38, 0)
    schema = SCHEMA.format(m=m)
    moves = ranked(moves, "ledger", order, f"{name}_order", unique=True)
    moves = moves.select("ledger", "seq", "transfer_id", "src", "dst", "amt", "rank", F.floor(F.col("rank") / chunk_size).alias("chunk"))
    named = moves.select("ledger", "chunk", F.explode(F.array("src", "dst")).alias("account_id")).distinct()
    parties = publish(named.join(opened, ["ledger", "account_id"]), f"{name}_parties")

    def run(starts: DataFrame, todo: DataFrame) -> DataFrame:
        rows = starts.unionByName(todo, allowMissingColumns=True)
        dealt = rows.repartition("ledger", "chunk").sortWithinPartitions("ledger", "chunk", "rank")
        return publish(dealt.mapInArrow(partial(_replay, strict=strict, money=money), schema), f"{name}_pass")

    done = run(parties.withColumn("start", F.col("base")), moves)
    if not parties.where("chunk > 0").isEmpty():
        done = _settled(done, parties, moves, run, name)
    change = done.where("kind = 'account'").groupBy("account_id").agg(F.sum(F.col("closing") - F.col("opening")).alias("change"))
    closing = (F.col("base") + F.coalesce("change", F.lit(0))).cast(m)
    ends = opened.join(change, "account_id", "left").select(
        F.lit("account").alias("kind"), "ledger", "account_id", F.col("base").alias("opening"), closing.alias("closing")
    )
    return done.where("kind = 'transfer'").drop("chunk", "base", "low", "high").unionByName(ends, allowMissingColumns=True)


def _settled(done: DataFrame, parties: DataFrame, moves: DataFrame, run, name: str) -> DataFrame:
    """Run chunks again until every one starts within its range; balances as the true starts make them."""
    width = 0
    while True:
        runs = _true_start(done.where("kind = 'account'"))
        width += 1
        again = runs.where("held < low or held > high").select("ledger", F.shiftright("chunk", width).alias("span")).distinct()
        again = publish(again, f"{name}_again")
        if again.isEmpty():
            break
        span = F.shiftright("chunk", width)
        first = F.shiftleft(span, width)
        rerun = parties.withColumn("span", span).join(again, ["ledger", "span"], "left_semi")
        starts = rerun.select("ledger", first.alias("chunk"), "account_id", "base").distinct()
        kept = done.withColumn("span", span).join(again, ["ledger", "span"], "left_anti").drop("span")
        before = done.where("kind = 'account'").select("ledger", "account_id", "chunk", (F.col("closing") - F.col("opening")).alias("change"))
        points = starts.withColumn("change", F.lit(0).cast(starts.schema["base"].dataType)).withColumn("point", F.lit(True))
        upto = Window.partitionBy("ledger", "account_id").orderBy("chunk").rangeBetween(Window.unboundedPreceding, -1)
        start = (F.col("base") + F.coalesce(F.sum("change").over(upto), F.lit(0))).cast(starts.schema["base"].dataType)
        starts = before.unionByName(points, allowMissingColumns=True).withColumn("start", start).where("point").drop("change", "point")
        todo = moves.withColumn("span", span).join(again, ["ledger", "span"], "left_semi").drop("span").withColumn("chunk", first)
        done = kept.unionByName(run(starts, todo))
    moved = runs.where("held != opening").select("ledger", "chunk", "account_id", (F.col("held") - F.col("opening")).alias("by"))
    moved = publish(moved, f"{name}_moved")
    for side in ("src", "dst"):
        by = moved.select("ledger", "chunk", F.col("account_id").alias(side), "by")
        at = f"{side}_bal"
        done = done.join(by, ["ledger", "chunk", side], "left").withColumn(at, (F.col(at) + F.coalesce("by", F.lit(0))).cast(done.schema[at].dataType)).drop("by")
    return done
