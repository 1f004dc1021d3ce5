"""The corpus operators applied to the tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import exact, fertility, line_windows, mixing, near_copies, pages, passages, pieces, suffixes, toxicity
from ledgerframe.session import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the row of each that stays."""
    return exact.exact_copies(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return mixing.words_taken(mixing.mix_sources(read_table(spark, tables_dir, "documents"))).drop("source")


def line_window_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without runs of three lines that stand earlier in the corpus."""
    return line_windows.drop_repeated_windows(read_table(spark, tables_dir, "documents"))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines and longer sentences that stand earlier in the corpus."""
    return passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, each decoded again and compared."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), pieces.load_pieces())


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_text(read_table(spark, tables_dir, "pages"))


def near_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return near_copies.near_classes(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the bytes of 100-byte strings that start earlier in the corpus."""
    cut = suffixes.drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return fertility.judge_texts(read_table(spark, tables_dir, "documents"), fertility.load_model())
