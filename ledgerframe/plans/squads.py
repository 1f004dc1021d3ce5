"""Squad jobs: ordered list concatenation, fixed positions, indexed players, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.arrays import concat_ordered, explode_indexed, pick_positions
from ledgerframe.operators.measures import score_ratio
from ledgerframe.session import read_table


def _squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concat_ordered(read_table(spark, tables_dir, "squads"), "t20", "ranji", "players")


def squad_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """T20 list followed by Ranji list for every squad, duplicates kept."""
    return _squads(spark, tables_dir).select("squad_id", "players")


SQUAD_CONCAT_SQL = """
SELECT squad_id, list_concat(COALESCE(t20, []), COALESCE(ranji, [])) AS players FROM squads
"""


def squad_odd_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players at positions 1, 3, 5 and 2, 4, 6 of each joined list."""
    s = pick_positions(_squads(spark, tables_dir), "players", [1, 3, 5, 2, 4, 6])
    return s.select("squad_id", "p1", "p3", "p5", "p2", "p4", "p6")


SQUAD_ODD_EVEN_SQL = """
WITH s AS (SELECT squad_id, list_concat(COALESCE(t20, []), COALESCE(ranji, [])) AS p FROM squads)
SELECT squad_id, p[1] AS p1, p[3] AS p3, p[5] AS p5, p[2] AS p2, p[4] AS p4, p[6] AS p6 FROM s
"""


def squad_players_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per player of each joined list with its zero-based position."""
    s = _squads(spark, tables_dir).select("squad_id", "players")
    return explode_indexed(s, "players", "idx", "name").withColumn("idx", F.col("idx").cast("int"))


SQUAD_PLAYERS_INDEXED_SQL = """
WITH s AS (SELECT squad_id, list_concat(COALESCE(t20, []), COALESCE(ranji, [])) AS p FROM squads)
SELECT squad_id, CAST(i - 1 AS INTEGER) AS idx, p[i] AS name FROM s, range(1, len(p) + 1) AS r(i)
"""


def squad_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """total / goal with two decimals and a percent sign."""
    s = read_table(spark, tables_dir, "squads").select("squad_id", "total", "goal")
    return score_ratio(s).select("squad_id", "score")
