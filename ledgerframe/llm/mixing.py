"""Mixing sources to target weights by a low-discrepancy schedule.

Every source is an endless stream of its documents in shuffled order, cut into blocks of equally many
words. The points of the golden-ratio sequence, mapped through the cumulative weights of the sources,
say which source each slot of the mix takes its next block from; at any point of the mix, every source
is within a few blocks of its share. A source ends at its target, so a small source may be read several
times, and a large one in part.

Odd rows: a null or blank text has size 0 and takes part in no block. Rows that repeat an id count as
documents of their own. A null source is a source, ranked last. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.running import running_total
from ledgerframe.session import publish

#: As a decimal, so that late points of the sequence are as exact as early ones.
GOLDEN = Decimal("0.6180339887498948482045868")
#: The unit interval is cut into so many cells, to look up a point's source by an equality join.
CELLS = 1024
#: Documents and slots that one task orders at a time, about.
PART_ROWS = 4_000


@dataclass
class Mix:
    """documents: doc_id, source, source_no, start, size, source_size, target, one row per input row.

    schedule: slot, source_no, start, doc_id, round, first_word, words: the pieces of documents in the
    order of ``slot``; (source_no, start) names the document's row.
    """

    documents: DataFrame
    schedule: DataFrame


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null. No array of the words is built."""
    marks = F.regexp_replace(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), r"[\x20\x09-\x0D]+", "")
    return F.coalesce(F.char_length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add source_no, and target: the source's words in the mix.

    ``sizes`` has a row per source: source, source_size. Sources in the order of their names take the
    weights in turn. The total size is shared by weight, but no source gets more than ``most`` times its
    size; what is over is shared again by weight. If the sources up to one, ordered by how soon they are
    full, get all they can, the others share the rest at some level; the highest such level is the one
    at which none is above its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("source_no", turn).withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def _slots(sources: DataFrame) -> DataFrame:
    """source_no, block, slot: when each source's blocks come up in the mix.

    ``sources``: source_no, blocks. The sequence meets an interval of length w within 2.7/w points, so
    three points per block serve every block, also that of a source with only one.
    """
    upto = Window.orderBy("source_no")
    shares = sources.where("blocks > 0").withColumn("high", F.sum("blocks").over(upto)).withColumn("total", F.sum("blocks").over(Window.partitionBy()))
    shares = shares.select("source_no", "blocks", ((F.col("high") - F.col("blocks")) / F.col("total")).alias("low"), (F.col("high") / F.col("total")).alias("high"))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    total = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    points = sources.sparkSession.range(3 * total).select(F.col("id").alias("slot"), (F.col("id").cast("decimal(12,0)") * F.lit(GOLDEN) % 1).cast("double").alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(shares.withColumn("cell", F.explode(cells)), "cell").where("point >= low and point < high")
    drawn = drawn.select("source_no", "blocks", "slot", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one"))
    return running_total(drawn, ["source_no"], "part", ["slot"], "one", "block").where("block < blocks").select("source_no", "block", "slot")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Mix all documents so that each source's words meet its target; no document is used over ``most`` times."""
    sized = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"), count_words(docs[text_col]).alias("size"))
    sized = publish(sized, "mix_sizes")  # the texts are read once
    sources = publish(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "mix_sources")
    parts = sized.count() // PART_ROWS + 1
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(parts)))
    rows = publish(running_total(rows, ["source_no"], "part", ["place", "doc_id", "size"], "size", "start").drop("place", "part"), "mix_documents")

    end = F.round("target").cast("long")
    turns = rows.where("size > 0").withColumn("end", end).withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    turns = turns.withColumn("from", F.col("round") * F.col("source_size") + F.col("start")).where("from < end")
    turns = turns.withColumn("to", F.least(F.col("from") + F.col("size"), "end"))
    blocks = F.sequence(F.floor(F.col("from") / block_words), F.floor((F.col("to") - 1) / block_words))
    pieces = turns.withColumn("block", F.explode(blocks))
    piece_from = F.greatest("from", F.col("block") * block_words)
    pieces = pieces.select(
        "source_no", "start", "doc_id", "round", "block",
        (piece_from - F.col("from")).alias("first_word"),
        (F.least("to", (F.col("block") + 1) * block_words) - piece_from).alias("words"),
    )
    needed = sources.select("source_no", F.ceil(F.round("target") / block_words).alias("blocks"))
    schedule = pieces.join(_slots(needed), ["source_no", "block"]).drop("block")
    return Mix(rows, schedule)


def words_taken(mix: Mix) -> DataFrame:
    """For each document: how many of its words the schedule takes, repeats counted."""
    taken = mix.schedule.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    with_words, without = mix.documents.where("size > 0"), mix.documents.where("size = 0")
    rows = with_words.join(taken, ["source_no", "start"], "left").unionByName(without.withColumn("taken", F.lit(0).cast("long")))
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: Mix, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix begins them, in the order of their slots; texts without words are left out."""
    turn = F.min(F.struct("slot", "round", "start"))
    begun = mix.schedule.where("first_word = 0").groupBy(F.col("doc_id").alias("mixed_id"), "round").agg(turn.alias("turn"))
    rows = docs.select(docs[id_col].alias("row_id"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    rows = rows.join(begun, F.col("row_id").eqNullSafe(F.col("mixed_id")))
    return rows.select("doc", "turn").orderBy("turn").select("doc.*")
