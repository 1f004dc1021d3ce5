"""Account jobs: interest runs, transfers and their replay, ledger checks and exports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import utc_day
from ledgerframe.operators.constraints import duplicate_keys
from ledgerframe.operators.ledger import (
    APPLIED,
    DEBITED_ONLY,
    INSUFFICIENT,
    MOVED,
    REJECTED,
    UNKNOWN_SOURCE,
    check_ledgers,
    closing_balances,
    transfer_funds,
    transfer_message,
    transfer_outcomes,
)
from ledgerframe.operators.ledger_split import CHUNK, replay_transfers_split
from ledgerframe.operators.measures import approx_quantiles
from ledgerframe.operators.updates import accrue_interest, change_log
from ledgerframe.session import new_path, publish, read_table
from ledgerframe.sources.io import json_object, write_json_records

MONTHLY_RATE = "0.01"


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def monthly_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One month of interest at 1% on every account, exact to four decimals; a new snapshot with its audit lines."""
    acc = _accounts(spark, tables_dir).select("account_id", "balance")
    updated = publish(accrue_interest(acc, MONTHLY_RATE, 1, result_type="decimal(22,4)"), "accounts_interest")
    publish(_interest_log(updated), "accounts_interest_messages")
    return updated


def _interest_log(updated: DataFrame) -> DataFrame:
    return change_log(updated, "account_id", F.lit("Interest applied for Account ID: "), F.col("account_id"))


MONTHLY_INTEREST_SQL = """
SELECT account_id, CAST(balance + balance * 0.01 AS DECIMAL(22,4)) AS balance, true AS changed FROM accounts
"""


def monthly_interest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit line of the interest run for every account."""
    return _interest_log(accrue_interest(_accounts(spark, tables_dir).select("account_id", "balance"), MONTHLY_RATE, 1))


MONTHLY_INTEREST_MESSAGES_SQL = """
SELECT account_id, 'Interest applied for Account ID: ' || account_id AS message FROM accounts
"""


def interest_compounded(spark: SparkSession, tables_dir: str, months: int = 6) -> DataFrame:
    """Balance after ``months`` monthly runs at 1%, exact and unrounded."""
    acc = _accounts(spark, tables_dir).select("account_id", "balance")
    return accrue_interest(acc, MONTHLY_RATE, months, result_type="decimal(38,14)").select("account_id", "balance")


INTEREST_COMPOUNDED_SQL = """
SELECT account_id, CAST(CAST(balance AS DECIMAL(38,14)) * CAST(1.061520150601 AS DECIMAL(38,14)) AS DECIMAL(38,14)) AS balance FROM accounts
"""

SINGLE_TRANSFER = (3000000000100, 3000000000107, Decimal("5000.00"))


def single_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move 5000.00 between two accounts when the source covers it; every account afterwards.

    The updated table is written as a new snapshot and the outcome's audit line
    beside it.
    """
    src, dst, amount = SINGLE_TRANSFER
    moved = publish(transfer_funds(_accounts(spark, tables_dir), src, dst, amount), "accounts_transfer")
    outcome = moved.select("status").limit(1).select(
        "status", F.lit(src).alias("src"), F.lit(dst).alias("dst"), F.lit(amount).cast("decimal(18,2)").alias("amount")
    )
    publish(outcome.select("status", transfer_message(outcome).alias("message")), "accounts_transfer_message")
    return moved.select("account_id", "balance")


SINGLE_TRANSFER_SQL = """
WITH p AS (
  SELECT max(CASE WHEN account_id = 3000000000100 THEN 1 END) AS src_found,
         max(CASE WHEN account_id = 3000000000100 THEN balance END) AS src_bal,
         max(CASE WHEN account_id = 3000000000107 THEN 1 END) AS dst_found
  FROM accounts),
s AS (
  SELECT CASE WHEN src_found IS NULL THEN 'unknown_source'
              WHEN src_bal IS NULL OR src_bal < 5000.00 THEN 'insufficient'
              WHEN dst_found IS NULL THEN 'debited_only' ELSE 'applied' END AS status FROM p)
SELECT a.account_id,
       CAST(a.balance
            - CASE WHEN s.status IN ('applied', 'debited_only') AND a.account_id = 3000000000100 THEN 5000.00 ELSE 0 END
            + CASE WHEN s.status = 'applied' AND a.account_id = 3000000000107 THEN 5000.00 ELSE 0 END AS DECIMAL(18,2)) AS balance
FROM accounts a, s
"""


def replay(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Replay every distinct transfer per ledger in seq order, once.

    Outcomes and closing balances are read from the tables that this one run has written. Every
    ledger is replayed in chunks of ``ledgerframe.replay.chunkSize`` transfers.
    The run fails if a transfer names an account of another ledger.
    """
    accounts = _accounts(spark, tables_dir)
    transfers = read_table(spark, tables_dir, "transfers")
    chunk = int(spark.conf.get("ledgerframe.replay.chunkSize", str(CHUNK)))
    replayed = replay_transfers_split(accounts, transfers, chunk, strict=strict)
    check_ledgers(replayed, accounts)
    return replayed


def transfer_replay_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and the two balances right after every distinct transfer."""
    o = transfer_outcomes(replay(spark, tables_dir))
    return o.select("transfer_id", "ledger", "seq", "status", "src_balance", "dst_balance")


def transfer_replay_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing balance of every account after the replay, written as the new accounts snapshot."""
    return publish(closing_balances(replay(spark, tables_dir)), "accounts_after_replay")


def strict_transfer_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes of a replay that rejects transfers to unknown accounts or without a positive amount.

    The rejected transfers and the closing balances of the same run are written beside it.
    """
    replayed = replay(spark, tables_dir, strict=True)
    outcomes = transfer_outcomes(replayed)
    publish(outcomes.where(F.col("status") == REJECTED), "transfers_rejected")
    publish(closing_balances(replayed), "accounts_after_strict_replay")
    return outcomes.select("transfer_id", "ledger", "seq", "status", "src_balance", "dst_balance")


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every debit and credit of each account in order, with the balance after it.

    Postings are dealt by ranges of (account, seq), so that a busy account is numbered by several tasks:
    each numbers its own lines, and the lines in earlier ranges are added.
    """
    moved = transfer_outcomes(replay(spark, tables_dir)).where(F.col("status").isin(*MOVED))
    to_itself = (F.col("src") == F.col("dst")) & (F.col("status") == APPLIED)
    after_debit = F.when(to_itself, F.col("src_balance") - F.col("amount")).otherwise(F.col("src_balance"))

    def posting(account: str, other: str, kind: str, amount: Column, balance: Column) -> Column:
        return F.struct(
            F.col(account).alias("account_id"), F.lit(kind).alias("kind"), F.col(other).alias("other_id"),
            amount.cast("decimal(18,2)").alias("amount"), balance.cast("decimal(18,2)").alias("balance"),
        )

    debit = posting("src", "dst", "debit", -F.col("amount"), after_debit)
    credit = posting("dst", "src", "credit", F.col("amount"), F.col("dst_balance"))
    sides = F.when(F.col("status") == APPLIED, F.array(debit, credit)).otherwise(F.array(debit))
    lines = moved.select("transfer_id", "seq", F.explode(sides).alias("p")).select("transfer_id", "seq", "p.*")
    dealt = lines.repartitionByRange("account_id", "seq").withColumn("part", F.spark_partition_id())
    dealt = publish(dealt, "account_postings")
    before = dealt.groupBy("account_id", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("account_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("account_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"))
    inside = Window.partitionBy("account_id", "part").orderBy("seq", F.desc("kind"))
    numbered = dealt.withColumn("line", F.row_number().over(inside)).join(before, ["account_id", "part"])
    statements = numbered.select(
        "account_id", (F.col("lines_before") + F.col("line")).alias("line_no"), "transfer_id", "kind", "other_id", "amount", "balance"
    )
    return publish(statements, "account_statements")


def transfer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines of the replay: money moved, or refused for funds."""
    o = transfer_outcomes(replay(spark, tables_dir)).where(F.col("status") != UNKNOWN_SOURCE)
    return o.select("transfer_id", "status", transfer_message(o).alias("message"))


def transfer_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and total amount of replayed transfers per ledger and outcome."""
    o = transfer_outcomes(replay(spark, tables_dir))
    return o.groupBy("ledger", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )


def ledger_money_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger: opening and closing totals, money debited to nobody and credited to NULL balances.

    closing_total = opening_total - debited_only_total - null_credit_total holds on every row.
    """
    r = replay(spark, tables_dir)
    zero = F.lit(0).cast("decimal(28,2)")
    bal = closing_balances(r).groupBy("ledger").agg(
        F.sum("opening_balance").alias("opening_total"), F.sum("closing_balance").alias("closing_total")
    )
    o = transfer_outcomes(r)
    lost = o.groupBy("ledger").agg(
        F.sum(F.when(F.col("status") == DEBITED_ONLY, F.col("amount"))).alias("debited_only_total"),
        F.sum(
            F.when(
                (F.col("status") == "applied") & (F.col("src") != F.col("dst")) & F.col("dst_known")
                & F.col("dst_balance").isNull(),
                F.col("amount"),
            )
        ).alias("null_credit_total"),
    )
    j = bal.join(lost, on="ledger", how="full_outer")
    return j.select(
        "ledger",
        *[
            F.coalesce(F.col(c), zero).cast("decimal(28,2)").alias(c)
            for c in ("opening_total", "closing_total", "debited_only_total", "null_credit_total")
        ],
    )


def transfer_refusals_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose transfers were refused for funds in the ordered replay.

    One row per source account with at least one insufficient transfer: the
    number of such transfers and their total amount (NULL amounts left out).
    Accounts that keep bouncing payments show up at the top when sorted by n.
    """
    o = transfer_outcomes(replay(spark, tables_dir)).where(F.col("status") == INSUFFICIENT)
    return o.groupBy(F.col("src").alias("account_id"), "ledger").agg(
        F.count(F.lit(1)).alias("n_refused"), F.sum("amount").cast("decimal(28,2)").alias("refused_total")
    )


def overdrawn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose balance is below zero after the ordered replay, with both balances.

    Negative amounts can overdraw a destination, and some accounts open negative;
    this lists every account that ends the replay in the red.
    """
    b = closing_balances(replay(spark, tables_dir))
    return b.where(F.col("closing_balance") < 0).select("account_id", "ledger", "opening_balance", "closing_balance")


def hot_accounts_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts taking part in the most distinct transfers (ties by smaller id)."""
    t = read_table(spark, tables_dir, "transfers")
    parts = t.select("transfer_id", F.explode(F.array_distinct(F.array("src", "dst"))).alias("account_id"))
    counts = parts.groupBy("account_id").agg(F.countDistinct("transfer_id").alias("n_transfers"))
    acc = _accounts(spark, tables_dir).select("account_id", "ledger")
    top = counts.join(acc, on="account_id", how="inner").orderBy(F.desc("n_transfers"), "account_id").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("n_transfers"), "account_id"))
    return top.select(rank.cast("int").alias("rank"), "account_id", "ledger", "n_transfers")


HOT_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT transfer_id, src AS account_id FROM transfers
           UNION SELECT DISTINCT transfer_id, dst FROM transfers),
c AS (SELECT account_id, count(DISTINCT transfer_id) AS n_transfers FROM p GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY n_transfers DESC, c.account_id) AS INTEGER) AS rank, c.account_id, a.ledger, n_transfers
FROM c JOIN accounts a ON a.account_id = c.account_id
ORDER BY n_transfers DESC, c.account_id LIMIT 10
"""


def daily_transfer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct transfers and their total amount per ledger and UTC day of request."""
    t = read_table(spark, tables_dir, "transfers").dropDuplicates(["transfer_id"])
    return t.groupBy("ledger", utc_day("requested_at").alias("day_utc")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount_total")
    )


DAILY_TRANSFER_VOLUME_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT ledger, CAST(timezone('UTC', requested_at) AS DATE) AS day_utc, count(*) AS n,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_total
FROM t GROUP BY 1, 2
"""


def transfer_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer ids held by more than one row, with their number of copies."""
    return duplicate_keys(read_table(spark, tables_dir, "transfers"), "transfer_id")


TRANSFER_KEY_VIOLATIONS_SQL = """
SELECT transfer_id, 'transfer_id' AS column_name, 'duplicate_key' AS violation, count(*) AS n
FROM transfers GROUP BY transfer_id HAVING count(*) > 1
"""


def balance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of account balances."""
    acc = _accounts(spark, tables_dir)
    return approx_quantiles(acc, "balance", [0.5, 0.9, 0.99], out="balance")


def account_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account as one JSON object with NULLs kept, also written as JSON lines."""
    cols = ["account_id", "number", "ledger", "customer_id", "account_holder", "balance", "opened_at"]
    out = publish(_accounts(spark, tables_dir).select("account_id", json_object(*cols).alias("json")), "accounts_json")
    write_json_records(out, new_path(spark, "accounts_jsonl"))
    return out

