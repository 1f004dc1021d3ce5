"""Conditional bulk updates.

An update returns the whole table with the new values and a boolean
``changed`` column that is true where the rule matched. Predicates read the
values from before the update. The audit log of an update is a filter on the
same frame, so both come from one projection and no shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import concat_text


def _matched(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def discount_rate(
    df: DataFrame,
    over_age: int = 60,
    points: Decimal | int = 1,
    age: str = "age",
    rate: str = "interest_rate",
) -> DataFrame:
    """Take ``points`` percentage points off the rate where age > over_age (strict).

    A NULL age never matches; a matching NULL rate stays NULL. There is no floor,
    so a second run subtracts again.
    """
    hit = _matched(F.col(age) > F.lit(over_age))
    rate_type = df.schema[rate].dataType.simpleString()
    new_rate = F.when(hit, F.col(rate) - F.lit(Decimal(points))).otherwise(F.col(rate))
    return df.withColumn(rate, new_rate.cast(rate_type)).withColumn("changed", hit)


def flag_vip(
    df: DataFrame,
    over_balance: Decimal | int = 10000,
    balance: str = "balance",
    flag: str = "is_vip",
    value: str = "Y",
) -> DataFrame:
    """Set the flag to ``value`` where balance > over_balance; never demotes.

    Rows that do not match keep their stored flag exactly. The rule is
    idempotent: applying it to its own output changes no flag.
    """
    hit = _matched(F.col(balance) > F.lit(Decimal(over_balance)))
    return df.withColumn(flag, F.when(hit, F.lit(value)).otherwise(F.col(flag))).withColumn(
        "changed", hit
    )


def interest_factor(rate: Decimal | str, months: int = 1) -> Decimal:
    """(1 + rate) ** months as an exact decimal."""
    f = Decimal(1)
    for _ in range(months):
        f = f + f * Decimal(rate)
    return f


def accrue_interest(
    df: DataFrame,
    rate: Decimal | str = "0.01",
    months: int = 1,
    balance: str = "balance",
    result_type: str | None = None,
) -> DataFrame:
    """balance + balance * rate on every row, ``months`` times, exact and unrounded.

    The exact factor (1 + rate) ** months is computed once, so the result equals
    ``months`` successive runs. Negative balances accrue too; NULL stays NULL.
    """
    factor = interest_factor(rate, months)
    scale = -factor.as_tuple().exponent
    src = df.schema[balance].dataType
    out_type = result_type or f"decimal({min(38, src.precision + 2 * months + 2)},{src.scale + scale})"
    if months == 1:
        expr = F.col(balance) + F.col(balance) * F.lit(Decimal(rate))
    else:
        expr = F.col(balance) * F.lit(factor)
    return df.withColumn(balance, expr.cast(out_type)).withColumn("changed", F.lit(True))


def apply_bonus(
    df: DataFrame,
    department: str,
    percent: Decimal | int | None,
    dept_col: str = "department",
    salary: str = "salary",
    result_type: str = "decimal(30,8)",
) -> DataFrame:
    """salary + salary * percent / 100 where the department equals ``department`` exactly.

    Matching is case- and space-sensitive; an unknown department changes nothing.
    A NULL percent makes the matched salaries NULL. Reruns compound.
    """
    hit = _matched(F.col(dept_col) == F.lit(department))
    if percent is None:
        raised = F.lit(None)
    else:
        factor = Decimal(1) + Decimal(percent) / Decimal(100)
        raised = F.col(salary) * F.lit(factor)
    new_salary = F.when(hit, raised).otherwise(F.col(salary)).cast(result_type)
    return df.withColumn(salary, new_salary).withColumn("changed", hit)


def update_by_keys(
    table: DataFrame,
    keys: DataFrame,
    key: str,
    assignments: dict[str, Column],
) -> DataFrame:
    """Apply ``assignments`` to the rows of ``table`` whose key is in ``keys``.

    ``keys`` is reduced to distinct non-NULL keys before the join, so several
    matches count as one; rows of ``keys`` that are not in ``table`` change nothing.
    Spark chooses a broadcast or a shuffle join from the measured size of the key set.
    """
    marks = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = table.join(marks, on=key, how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for name, value in assignments.items():
        joined = joined.withColumn(name, F.when(hit, value).otherwise(F.col(name)))
    return joined.withColumn("changed", hit).drop("_hit")


def change_log(updated: DataFrame, key: str, *parts: Column | str) -> DataFrame:
    """One audit message per changed row: (key, message).

    ``parts`` are concatenated with NULL counting as empty text.
    """
    return updated.where(F.col("changed")).select(key, concat_text(*parts).alias("message"))
