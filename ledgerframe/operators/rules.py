"""Row selections and labels."""

from __future__ import annotations

import datetime as dt
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import concat_text

_OPS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
}


def filter_rows(df: DataFrame, column: str, op: str, value) -> DataFrame:
    """Keep rows where ``column op value``; a NULL comparison keeps nothing.

    The predicate is a plain column comparison, so Spark pushes it into the
    Parquet scan.
    """
    return df.where(_OPS[op](F.col(column), F.lit(value)))


def due_reminders(
    loans: DataFrame,
    as_of: dt.datetime,
    days: int = 30,
    key: str = "loan_id",
    name: str = "customer_name",
    due: str = "due_date",
) -> DataFrame:
    """Loans due on or before as_of + days, overdue ones included, with reminder lines.

    The bound is inclusive and compares time of day; as_of is a wall-clock value
    like the due date. The date prints as DD-MON-YYYY.
    """
    limit = F.lit(as_of).cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
    picked = loans.where(F.col(due) <= limit)
    message = concat_text(
        F.lit("Reminder: Loan ID "),
        F.col(key),
        F.lit(" for "),
        F.col(name),
        F.lit(" is due on "),
        F.upper(F.date_format(F.col(due), "dd-MMM-yyyy")),
    )
    return picked.withColumn("message", message)


def label_threshold(
    df: DataFrame,
    column: str,
    limit,
    at_most: str = "textRed",
    above: str = "textGreen",
    out: str = "label",
) -> DataFrame:
    """``at_most`` when the value is at most ``limit``, otherwise ``above`` (NULL included)."""
    return df.withColumn(
        out, F.when(F.coalesce(F.col(column) <= F.lit(limit), F.lit(False)), at_most).otherwise(above)
    )


def label_status(
    df: DataFrame,
    column: str,
    mapping: dict[str, str],
    default: str,
    out: str = "label",
) -> DataFrame:
    """Label by exact match of ``column`` against ``mapping``; everything else gets ``default``."""
    expr: Column | None = None
    for value, label in mapping.items():
        cond = F.coalesce(F.col(column) == F.lit(value), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = F.lit(default) if expr is None else expr.otherwise(default)
    return df.withColumn(out, expr)
