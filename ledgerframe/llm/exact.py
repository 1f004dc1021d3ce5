"""Exact deduplication that takes very frequent texts out before the shuffle.

Texts are equal when they agree after all ASCII white space is deleted. A Misra-Gries style sketch
(``approx_top_k``) names the digests that may be frequent. Their groups are then counted exactly, and
the winning row of each is broadcast, so that their copies are settled where they are read. All other
digests are grouped by an ordinary shuffle. Which digests the sketch names changes only the route that
a group takes, never the result.

Odd rows: a null text counts as empty, and empty texts equal each other. Of rows that repeat both the
id and the text, one stays. A null id ranks after all others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import publish

#: At most so many digests are broadcast, each with one row of about 150 bytes.
FREQUENT = 1000
#: Counters of the sketch; a digest with more than about 1/COUNTERS of all rows is always found.
COUNTERS = 10_000


def squeezed_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text without ASCII white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _frequent(rows: DataFrame) -> DataFrame:
    """The digests that may have many rows, FREQUENT at most."""
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("top"))
    return top.select(F.explode("top").alias("top")).where("top.count > 2").select(F.col("top.item").alias("text_sha256"))


def _groups(rows: DataFrame) -> DataFrame:
    """Size and winning row of each digest: most code points, then smallest id."""
    return rows.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.min("rank").alias("best"))


def _rank(text: Column, doc_id: Column, *last: Column) -> Column:
    length = F.char_length(F.coalesce(text, F.lit(""))).cast("long")
    return F.struct((-length).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), *last)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: doc_id, keep_id (of the row that stays), group_size, kept, text_sha256."""
    rank = _rank(docs[text_col], docs[id_col], F.monotonically_increasing_id().alias("row"))
    # Written once: the row numbers stay as they are, and the texts are read and hashed a single time.
    rows = publish(docs.select(squeezed_digest(docs[text_col]).alias("text_sha256"), rank.alias("rank")), "exact_digests")
    frequent = F.broadcast(_frequent(rows))
    winners = F.broadcast(_groups(rows.join(frequent, "text_sha256", "left_semi")))
    rest = rows.join(winners.select("text_sha256"), "text_sha256", "left_anti")
    settled = rows.join(winners, "text_sha256").unionByName(rest.join(_groups(rest), "text_sha256"))
    return settled.select(
        F.col("rank.doc_id").alias("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = docs.select(
        squeezed_digest(docs[text_col]).alias("text_sha256"),
        _rank(docs[text_col], docs[id_col]).alias("rank"),
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
    )
    frequent = F.broadcast(_frequent(rows))
    winners = F.broadcast(_groups(rows.join(frequent, "text_sha256", "left_semi")))
    # Losing copies of frequent texts end here, before the shuffle.
    left = rows.join(winners, "text_sha256", "left").where("best is null or rank <=> best")
    # Spark keeps the first row of each digest within every task before it shuffles.
    first = Window.partitionBy("text_sha256").orderBy("rank")
    return left.withColumn("place", F.row_number().over(first)).where("place = 1").select("doc.*")
