"""Keeping the books: month-end closes, checkpoints of the ledgers, and who exchanges money with whom."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.checkpoints import account_changes, ledger_checkpoints
from ledgerframe.operators.components import components
from ledgerframe.operators.ledger import MOVED, check_ledgers
from ledgerframe.operators.ledger_split import replay_in_order
from ledgerframe.plans.accounts import replay
from ledgerframe.session import publish, read_table

#: Interest is added at the first instant of each of these months.
CLOSES = [datetime(2026, month, 1, tzinfo=timezone.utc) for month in range(2, 8)]
#: Monthly interest in percent.
PERCENT = 1
CHECKPOINT_EVERY = 100


def _grown(cents: Column, closes: Column) -> Column:
    """What cents paid in after so many closes are worth after all of them, in the smallest unit that this needs."""
    last = len(CLOSES)
    factors = F.array(*[F.lit((100 + PERCENT) ** (last - k) * 100**k).cast("decimal(13,0)") for k in range(last + 1)])
    return (cents.cast("decimal(20,0)") * F.get(factors, closes)).cast("decimal(38,0)")


def _as_money(units: str) -> Column:
    """A number of the smallest units as decimal(38,14); whole and broken part apart, as a product would be rounded."""
    unit = 10 ** (2 * len(CLOSES) + 2)
    broken = F.expr(f"cast({units} % {unit} as decimal(14,0))") * F.lit(1).cast("decimal(1,0)")
    return (F.expr(f"cast({units} div {unit} as decimal(20,0))") + broken * F.expr("0.00000000000001BD")).cast("decimal(38,14)")


def month_end_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half a year of transfers with a month's interest after each month, exact and unrounded; the new accounts snapshot.

    Interest changes which later transfers are covered. It multiplies all balances alike, so every amount is
    counted at what it will have grown to after the last close. In that measure interest changes nothing, and
    the months become one ordered replay. The snapshot is made from the stored balances each time, so a retry
    adds no interest twice.
    """
    accounts, transfers = read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "transfers")
    month = sum((F.col("requested_at") >= F.lit(close)).cast("int") for close in CLOSES)
    cents = lambda c: (F.col(c) * 100).cast("bigint")
    opened = accounts.select("ledger", "account_id", _grown(cents("balance"), F.lit(0)).alias("base"))
    moves = transfers.withColumn("month", month)
    # The replay hands seq through: here it holds the month, and the order within it stands beside.
    moves = moves.select("ledger", F.col("month").cast("bigint").alias("seq"), F.col("seq").alias("place"), "transfer_id", "src", "dst", _grown(cents("amount"), F.col("month")).alias("amt"))
    replayed = replay_in_order(opened, moves, ["seq", "place", "transfer_id"], name="month_end")
    check_ledgers(replayed, accounts)

    moved = replayed.where("kind = 'transfer'").where(F.col("status").isin(*MOVED))
    one_cent = _grown(F.lit(1), F.col("seq").cast("int"))
    paid = moved.withColumn("one_cent", one_cent).withColumn("cents", F.expr("amount div one_cent"))
    transferred = account_changes(paid, [], "cents").groupBy("account_id").agg(F.sum("change").alias("cents"))
    closing = replayed.where("kind = 'account'").select("account_id", _as_money("closing").alias("closing_balance"))
    rows = accounts.select("account_id", "ledger", F.col("balance").alias("opening_balance")).join(closing, "account_id").join(transferred, "account_id", "left")
    net = (F.coalesce("cents", F.lit(0)).cast("decimal(24,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)")
    rows = rows.withColumn("transferred", F.when(F.col("opening_balance").isNotNull(), net))
    interest = F.col("closing_balance").cast("decimal(36,14)") - (F.col("opening_balance") + F.col("transferred")).cast("decimal(22,2)")
    return publish(rows.select("account_id", "ledger", "opening_balance", "transferred", interest.cast("decimal(38,14)").alias("interest"), "closing_balance"), "accounts_month_end")


def ledger_replay_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances of all accounts after every 100 transfers of their ledger, as a table to restart the replay from.

    :func:`ledgerframe.operators.checkpoints.replay_late` runs late transfers from there and renews the table.
    """
    return publish(ledger_checkpoints(replay(spark, tables_dir), CHECKPOINT_EVERY), "ledger_checkpoints")


def transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of accounts that each account exchanges money with, directly or through others, and its size."""
    accounts = read_table(spark, tables_dir, "accounts").select("account_id")
    links = read_table(spark, tables_dir, "transfers").select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a != b").distinct()
    for end in ("a", "b"):  # ids that are no account link nobody
        links = links.join(accounts.select(F.col("account_id").alias(end)), end, "left_semi")
    linked = components(links)
    groups = accounts.join(linked, F.col("account_id") == F.col("node"), "left").select("account_id", F.coalesce("component", "account_id").alias("group_id"))
    groups = publish(groups, "transfer_groups")
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("account_id", "group_id", "group_size")
