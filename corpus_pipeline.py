"""From raw documents to token ids: harmful texts and copies go, sources are mixed by weight.

Each stage takes the documents that the stage before it kept. All but the last return documents with all
their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm import exact, mixing, near_copies, pieces, toxicity
from ledgerframe.session import publish, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    scored = toxicity.score_texts(docs, read_table(spark, tables_dir, "labels"))
    return scored.where("score < 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them, in the order of the mix."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_texts(docs, pieces.load_pieces())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = publish(stage(spark, docs, tables_dir), "corpus")
    return docs
