"""Lines as units of deduplication: their digests, and cutting them out of texts.

A document is named by its id and a hash of its text. Rows that repeat both are one document that was
delivered twice: they don't count against each other, and both are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import publish

CUT = "doc_id {id}, n_lines long, n_removed long, removed array<struct<start:long,end:long>>, text string"


def with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text (null: empty) and text_hash."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


def normal(line: Column) -> Column:
    """Lower case, white space as single spaces, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def digest(*parts: Column) -> Column:
    """128 bits as two hashes, so that different texts don't meet even among trillions."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))


def place(position: str) -> Column:
    """Orders occurrences by document, then by position."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", F.col(position).alias("at"))


def later_occurrences(units: DataFrame) -> DataFrame:
    """The rows of ``units`` (digest, place, ..) whose digest also stands at an earlier place."""
    first = units.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # Written first, so that the join is free to split the rows of a very common line over many tasks.
    first = publish(first.drop("last"), "repeated_lines")
    return units.join(first, "digest").where("place > first").drop("first")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, gone in zip(batch["doc_id"], batch["text"], batch["gone"], strict=True):
            lines = text.split("\n")
            dropped = set() if gone is None else {int(i) for i in gone}
            spans, kept, at = [], [], 0
            for i, line in enumerate(lines):
                end = at + len(line) + (i < len(lines) - 1)
                if i not in dropped:
                    kept.append(line)
                elif spans and spans[-1]["end"] == at:
                    spans[-1]["end"] = end
                else:
                    spans.append({"start": at, "end": end})
                at = end
            out.append((doc_id, len(lines), len(dropped), spans, "\n".join(kept)))
        yield pd.DataFrame(out, columns=["doc_id", "n_lines", "n_removed", "removed", "text"]).astype({"doc_id": batch["doc_id"].dtype})


def cut_lines(keyed: DataFrame, removed: DataFrame) -> DataFrame:
    """Cut the lines of ``removed`` (doc_id, text_hash, line) out of the texts of ``keyed``.

    Returns doc_id, n_lines, n_removed, removed (spans of code points in the original text, each with
    the line feed that ends it) and text (what is left).
    """
    gone = removed.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set("line").alias("gone"))
    rows = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    return rows.select("doc_id", "text", "gone").mapInPandas(_cut, CUT.format(id=keyed.schema["doc_id"].dataType.simpleString()))
