"""Balances stored after every so many transfers, from which a replay can start again."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.ledger import APPLIED, MOVED, _money
from ledgerframe.operators.ledger_split import replay_transfers_split


def account_changes(moved: DataFrame, keep: list[str], amount: str = "amount") -> DataFrame:
    """``keep``, account_id and change: two rows for each transfer that moved money, one if nobody was credited."""
    debit = F.struct(F.col("src").alias("account_id"), (-F.col(amount)).alias("change"))
    credit = F.struct(F.col("dst").alias("account_id"), F.col(amount).alias("change"))
    return moved.select(*keep, F.inline(F.when(F.col("status") == APPLIED, F.array(debit, credit)).otherwise(F.array(debit))))


def ledger_checkpoints(replayed: DataFrame, every: int) -> DataFrame:
    """(ledger, checkpoint, account_id, last_seq, balance) of all accounts after each ``every`` transfers of their ledger.

    ``replayed`` comes from :func:`ledgerframe.operators.ledger_split.replay_transfers_split`. Transfers after a
    ledger's last full ``every`` have no checkpoint.
    """
    transfers = replayed.where("kind = 'transfer'").withColumn("checkpoint", F.floor(F.col("rank") / every) + 1)
    marks = transfers.where((F.col("rank") + 1) % every == 0).select("ledger", "checkpoint", F.col("seq").alias("last_seq"))
    changes = account_changes(transfers.where(F.col("status").isin(*MOVED)), ["ledger", "checkpoint"]).groupBy("ledger", "account_id", "checkpoint").agg(F.sum("change").alias("change"))
    held = replayed.where("kind = 'account'").select("ledger", "account_id", "opening")
    grid = marks.join(held, "ledger").join(changes, ["ledger", "account_id", "checkpoint"], "left")
    upto = Window.partitionBy("ledger", "account_id").orderBy("checkpoint")
    balance = F.col("opening") + F.coalesce(F.sum("change").over(upto), F.lit(0))
    return grid.select("ledger", "checkpoint", "account_id", "last_seq", _money(balance).alias("balance"))


def resume_point(accounts: DataFrame, transfers: DataFrame, checkpoints: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What to replay when the ``late`` transfers arrive: starting balances, transfers, and each ledger's checkpoint.

    Only ledgers with a late transfer are touched. Each starts from its last checkpoint below the first late
    seq, 0 meaning the opening balances, and only runs its transfers after that.
    """
    first = late.groupBy("ledger").agg(F.min("seq").alias("first_late"))
    marks = checkpoints.select("ledger", "checkpoint", "last_seq").distinct().join(first, "ledger").where("last_seq < first_late")
    last = marks.groupBy("ledger").agg(F.max("checkpoint").alias("from_checkpoint"), F.max("last_seq").alias("from_seq"))
    start = first.join(last, "ledger", "left").select("ledger", F.coalesce("from_checkpoint", F.lit(0)).alias("from_checkpoint"), "from_seq")
    stored = checkpoints.select("ledger", F.col("checkpoint").alias("from_checkpoint"), "account_id", F.col("balance").alias("stored"))
    held = accounts.join(start, "ledger").join(stored, ["ledger", "from_checkpoint", "account_id"], "left")
    # A balance never turns NULL: without a stored one, the opening balance holds.
    held = held.select("account_id", "ledger", F.coalesce("stored", "balance").alias("balance"))
    todo = transfers.unionByName(late.select(transfers.columns)).join(start, "ledger").where("from_seq is null or seq > from_seq")
    return held, todo.select(transfers.columns), start


def replay_late(accounts: DataFrame, transfers: DataFrame, checkpoints: DataFrame, late: DataFrame, every: int) -> tuple[DataFrame, DataFrame]:
    """Replay ``late`` transfers in their place: the replayed part, and all checkpoints renewed after it."""
    held, todo, start = resume_point(accounts, transfers, checkpoints, late)
    replayed = replay_transfers_split(held, todo, name="late_transfers")
    new = ledger_checkpoints(replayed, every).join(start, "ledger")
    new = new.withColumn("checkpoint", F.col("checkpoint") + F.col("from_checkpoint")).select(checkpoints.columns)
    kept = checkpoints.join(start, "ledger", "left").where("from_checkpoint is null or checkpoint <= from_checkpoint")
    return replayed, kept.select(checkpoints.columns).unionByName(new)
