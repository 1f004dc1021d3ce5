"""Value computations of the converter and score screens, and balance quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import js_number, js_trim, to_fixed

INVALID_CURRENCY = "Please enter valid currency: Euro or Rupees"


def convert_currency(
    df: DataFrame,
    amount: str = "amount",
    currency: str = "currency",
    rate: float = 0.0125,
    out: str = "result",
) -> DataFrame:
    """The converter's answer text for each row.

    After trimming and lower-casing, ``rupees`` gives amount * rate in EUR and
    ``euro`` gives amount * (1 / rate) in INR, in double arithmetic, printed as a
    whole number rounded half away from zero. Any other currency gives the
    error text. The amount is read like a script engine's Number().
    """
    # Each step is its own projection so that the trimmed text and the number are
    # computed once per row instead of being inlined into every branch below.
    staged = (
        df.withColumn("_code", F.lower(js_trim(F.coalesce(F.col(currency), F.lit("")))))
        .withColumn("_x", js_number(F.col(amount)))
        .withColumn(
            "_v",
            F.when(F.col("_code") == "rupees", F.col("_x") * F.lit(rate)).when(
                F.col("_code") == "euro", F.col("_x") * F.lit(1.0 / rate)
            ),
        )
        .withColumn("_text", to_fixed(F.col("_v"), 0))
    )
    result = (
        F.when(F.col("_code") == "rupees", F.concat(F.col("_text"), F.lit(" EUR")))
        .when(F.col("_code") == "euro", F.concat(F.col("_text"), F.lit(" INR")))
        .otherwise(F.lit(INVALID_CURRENCY))
    )
    return staged.withColumn(out, result).drop("_code", "_x", "_v", "_text")


def score_ratio(df: DataFrame, total: str = "total", goal: str = "goal", out: str = "score") -> DataFrame:
    """total / goal printed with two decimals and a '%' (the ratio is not scaled by 100).

    A zero or NULL goal, or a NULL total, gives NULL.
    """
    ok = F.col(goal).isNotNull() & (F.col(goal) != 0) & F.col(total).isNotNull()
    ratio = F.when(ok, F.col(total).cast("double") / F.col(goal).cast("double"))
    staged = df.withColumn("_ratio", ratio)
    return staged.withColumn(out, F.concat(to_fixed(F.col("_ratio"), 2), F.lit("%"))).drop("_ratio")


def approx_quantiles(
    df: DataFrame, column: str, qs: list[float], accuracy: int = 10000, out: str = "value"
) -> DataFrame:
    """One row per quantile q: a value of the data whose rank is within n / accuracy of q * n.

    ``percentile_approx`` merges per-partition sketches, so the whole column is
    never gathered in one place. NULLs are ignored.
    """
    agg = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("_v"))
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v")))
    ).select(F.col("col.q").alias("q"), F.col("col.v").alias(out))
