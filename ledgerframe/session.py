"""Table access and the shared work folder used for snapshots and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[str, str] = {}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def work_root(spark: SparkSession) -> str:
    """Folder shared by all executors for snapshots, stream outputs and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder, which is then also set as the
    checkpoint folder of the context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="ledgerframe-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, under the work folder."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new immutable Parquet snapshot and return it read back.

    Each call writes to a fresh version folder, so a failed write never leaves a
    half-written snapshot in place of a finished one, and a retry starts over
    from the same inputs. Reading back cuts the lineage.
    """
    spark = df.sparkSession
    target = path or new_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
