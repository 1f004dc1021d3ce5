"""Scanning Parquet tables and landing folders of whole files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Full scan of a Parquet table, optionally projected to ``columns``.

    The projection reaches the scan, so only those columns are read.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_landed_folder(spark: SparkSession, folder: str, pattern: str = "*", fmt: str | None = None) -> DataFrame:
    """Every file of a landing folder as one row: (path, format, landed_at, content).

    ``format`` is the file extension unless ``fmt`` is given; ``landed_at`` is the
    file's modification time. The rows feed :func:`ledgerframe.sources.landed.read_xml_records`,
    :func:`~ledgerframe.sources.landed.read_json_records` and
    :func:`~ledgerframe.sources.landed.quarantine`. Each file is read whole by one
    task, so the work spreads over files.
    """
    files = (
        spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )
    kind = F.lit(fmt) if fmt else F.lower(F.regexp_extract(F.col("path"), r"\.([A-Za-z0-9]+)$", 1))
    return files.select(
        F.xxhash64("path").alias("file_id"), "path", kind.alias("format"), "landed_at", "content"
    )
