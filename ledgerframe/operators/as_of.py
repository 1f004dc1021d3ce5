"""Looking rows up as they stood at the moment of each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import publish


def lookup_as_of(requests: DataFrame, versions: DataFrame, key: str, at: str, rank: str, values: list[str], name: str = "as_of") -> DataFrame:
    """Add ``found`` to each request: ``rank`` and ``values`` of its key's version that held at the request's time.

    Of the versions of a key that were recorded by then, at the same moment included, the one with the highest
    ``rank`` holds, whatever the order they were recorded in. A version without a time holds from the start.
    ``found`` is NULL where there is none yet, and for requests without a key.

    Requests and versions are dealt together by ranges of key and time, so that a busy key is spread over many
    tasks. Each task keeps the best version so far; what the earlier ranges of the key leave is handed on as one
    row per key and range.
    """
    held = F.struct(F.col(rank).alias(rank), *[F.col(v) for v in values])
    asked = requests.where(F.col(key).isNotNull())
    both = versions.select(key, at, F.lit(0).alias("asks"), held.alias("held")).unionByName(
        asked.select(key, at, F.lit(1).alias("asks"), F.struct(*requests.columns).alias("request")), allowMissingColumns=True
    )
    dealt = publish(both.repartitionByRange(key, at, "asks").withColumn("range", F.spark_partition_id()), name)
    best = dealt.where("asks = 0").groupBy(key, "range").agg(F.max_by("held", F.col(f"held.{rank}")).alias("best"))
    ranges = dealt.select(key, "range").distinct().join(best, [key, "range"], "left")
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(key, "range", F.max_by("best", F.col(f"best.{rank}")).over(earlier).alias("before"))
    upto = Window.partitionBy(key, "range").orderBy(F.col(at).asc_nulls_first(), "asks").rowsBetween(Window.unboundedPreceding, 0)
    here = dealt.withColumn("now", F.max_by("held", F.col(f"held.{rank}")).over(upto)).where("asks = 1").join(ranges, [key, "range"])
    newer = F.coalesce(F.col(f"now.{rank}") >= F.col(f"before.{rank}"), F.col("before").isNull())
    found = here.select("request.*", F.when(newer, F.col("now")).otherwise(F.col("before")).alias("found"))
    return found.unionByName(requests.where(F.col(key).isNull()), allowMissingColumns=True)
