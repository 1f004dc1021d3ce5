"""One log of all maintenance jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.ledger import UNKNOWN_SOURCE, transfer_message, transfer_outcomes
from ledgerframe.operators.numbering import ranked
from ledgerframe.plans import accounts, employees, holders, loans
from ledgerframe.session import new_path, publish


def append_logs(logs: list[tuple[DataFrame, str]]) -> DataFrame:
    """pos, part and message: the lines of all ``logs`` one after another, numbered without gaps.

    Each log comes with the column that orders its lines. Lines are dealt by ranges, and each task numbers its
    own, so that no task sees the whole log.
    """
    parts = [log.select(F.lit(i).alias("part"), F.col(by).cast("bigint").alias("place"), "message") for i, (log, by) in enumerate(logs, 1)]
    lines = reduce(DataFrame.unionByName, parts).withColumn("log", F.lit(0))
    return ranked(lines, "log", ["part", "place"], "log_lines").select(F.col("rank").alias("pos"), "part", "message")


def maintenance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the discount, the promotion, loan reminders, interest, bonuses and transfers as one numbered log.

    It is also written as text files, whose names and lines follow the positions.
    """
    outcomes = transfer_outcomes(accounts.replay(spark, tables_dir)).where(F.col("status") != UNKNOWN_SOURCE)
    log = append_logs([
        (holders.senior_discount_messages(spark, tables_dir), "customer_id"),
        (holders.vip_promotion_messages(spark, tables_dir), "customer_id"),
        (loans.reminders(spark, tables_dir), "loan_id"),
        (accounts.monthly_interest_messages(spark, tables_dir), "account_id"),
        (employees.department_bonus_messages(spark, tables_dir), "emp_id"),
        (outcomes.select("seq", transfer_message(outcomes).alias("message")), "seq"),
    ])
    log = publish(log, "maintenance_log")
    in_order = log.repartitionByRange("pos").sortWithinPartitions("pos")
    in_order.select("message").write.text(new_path(spark, "maintenance_log_lines"))
    return log
