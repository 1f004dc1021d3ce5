"""Keyed lookups: a table of requests answered by an equi-join.

The reference table is first reduced to one answer per key with an aggregate
(map-side partial, so duplicates and hot keys are combined before the shuffle),
then left-joined to the requests. Spark broadcasts the reduced side when its
measured size is under the broadcast threshold and falls back to a sort-merge
join otherwise; adaptive execution splits skewed request keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_spread_key(df: DataFrame, key: Column, out: str = "_key") -> DataFrame:
    """Add ``out``: the join key, or for rows whose key is NULL a per-row stand-in.

    Rows with a NULL key never match in an equi-join, yet as NULL keys they all
    hash to one shuffle partition; the stand-in spreads them. Joins must also
    require the real key to be non-NULL so that a stand-in never matches.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    dtype = df.select(key.alias("_k")).schema["_k"].dataType.simpleString()
    if dtype == "string":
        stand_in = F.concat(F.lit("\u0000"), row_hash.cast("string"))
    elif dtype == "bigint":
        stand_in = row_hash
    else:
        stand_in = F.lit(None)
    return df.withColumn(out, F.coalesce(key, stand_in.cast(dtype)))


def lookup_by_key(
    requests: DataFrame,
    table: DataFrame,
    request_key: str,
    table_key: str,
    fields: list[str],
    pick: str,
    on_missing: str = "null",
) -> DataFrame:
    """Answer each request with ``fields`` of the row whose key equals exactly.

    When several rows carry the key, the one with the smallest ``pick`` answers.
    A miss gives NULL fields and ``found = false``; with ``on_missing='raise'``
    a miss fails the query instead.
    """
    answers = (
        table.where(F.col(table_key).isNotNull())
        .groupBy(F.col(table_key).alias("_k"))
        .agg(F.min(F.struct(F.col(pick).alias("_pick"), *[F.col(f) for f in fields])).alias("_a"))
    )
    req = with_spread_key(requests, F.col(request_key), "_rk")
    joined = req.join(answers, (req["_rk"] == answers["_k"]) & req[request_key].isNotNull(), "left")
    found = F.col("_a").isNotNull()
    if on_missing == "raise":
        found = F.when(found, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("no row for key "), F.col(request_key).cast("string")))
        )
    return joined.select(
        *requests.columns, *[F.col(f"_a.{f}").alias(f) for f in fields], found.alias("found")
    )


def lookup_ignore_case(
    requests: DataFrame,
    dim: DataFrame,
    request_key: str,
    code: str,
    fields: list[str],
    order: list[str],
) -> DataFrame:
    """Case-insensitive lookup: the first matching row in ``order`` answers.

    Codes are compared after lower-casing both sides and without trimming. A miss
    gives NULL fields and ``found = false``.
    """
    ranked = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    answers = (
        dim.where(F.col(code).isNotNull())
        .groupBy(F.lower(F.col(code)).alias("_k"))
        .agg(F.min(ranked).alias("_a"))
    )
    req = with_spread_key(requests, F.lower(F.col(request_key)), "_rk")
    joined = req.join(answers, (req["_rk"] == answers["_k"]) & req[request_key].isNotNull(), "left")
    return joined.select(
        *requests.columns, *[F.col(f"_a.{f}").alias(f) for f in fields], F.col("_a").isNotNull().alias("found")
    )
