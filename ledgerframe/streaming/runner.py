"""Running a stream to the end of its input, and keyed state tables written per micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


#: Every so many micro-batches a state table is written whole, so that its readers can leave out older parts.
WHOLE_EVERY = 32

SEEN_IDS = "slot bigint, bits binary"


@dataclass(frozen=True)
class StreamSource:
    """Files of one table arriving in ``folder``; ``pattern`` selects the table's files."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    @staticmethod
    def for_table(tables_dir: str, name: str) -> "StreamSource":
        """The table as one file or as a folder of part files: the braces make a pattern that matches either."""
        return StreamSource(f"{tables_dir.rstrip('/')}/{name}.{{parquet}}")


def read_stream(spark: SparkSession, source: StreamSource, schema: StructType) -> DataFrame:
    """A streaming frame over the source's Parquet files with a declared schema."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", source.pattern)
    if source.max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", source.max_files_per_trigger)
    return r.parquet(source.folder)


def static_schema(spark: SparkSession, source: StreamSource) -> StructType:
    return spark.read.option("pathGlobFilter", source.pattern).parquet(source.folder).schema


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now in checkpointed micro-batches, then stop.

    Run again later with the same checkpoint to continue with files that have
    arrived since; a run that was interrupted resumes at its last committed batch.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path is not None else w.start()
    q.awaitTermination()


def write_batch_part(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``_batch=<id>`` of ``folder``.

    Overwriting exactly that partition makes a replayed batch idempotent.
    """
    df.write.mode("overwrite").parquet(f"{folder}/_batch={batch_id}")


def read_parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch partitions of ``folder`` with their ``_batch`` column; empty if none yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, _batch int")


def latest_per_key(parts: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current row per key of a table written as per-batch updates: the latest batch wins."""
    return (
        parts.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(v) for v in values]), F.col("_batch")).alias("_v"))
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    )


def state_before(spark: SparkSession, folder: str, schema: str, keys: list[str], batch_id: int) -> DataFrame:
    """Latest row per key of a state table as it stood before a micro-batch.

    Reads the parts since the last whole one (see :func:`write_state`), so at most ``WHOLE_EVERY`` parts.
    """
    whole = max(batch_id - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    parts = read_parts(spark, folder, schema).where(F.col("_batch").between(whole, batch_id - 1))
    return latest_per_key(parts, keys, [c for c in parts.columns if c not in (*keys, "_batch")])


def write_state(changed: DataFrame, folder: str, schema: str, keys: list[str], batch_id: int) -> None:
    """Write the rows that a micro-batch changed; every ``WHOLE_EVERY`` batches, all other rows with them.

    Batch ids of a stateless stream have no gaps, so a reader knows which part is whole.
    """
    if batch_id and batch_id % WHOLE_EVERY == 0:
        before, same = state_before(changed.sparkSession, folder, schema, keys, batch_id), F.lit(True)
        for k in keys:
            same &= before[k].eqNullSafe(F.col(f"_changed.{k}"))
        changed = changed.unionByName(before.join(changed.select(*keys).alias("_changed"), same, "left_anti"))
    write_batch_part(changed, folder, batch_id)


def state_now(spark: SparkSession, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """Latest row per key of a state table."""
    last = read_parts(spark, folder, schema).agg(F.max("_batch")).first()[0]
    return state_before(spark, folder, schema, keys, 0 if last is None else last + 1)


def drop_seen(batch: DataFrame, folder: str, batch_id: int, id_col: str = "event_id") -> DataFrame:
    """Rows of a micro-batch whose id came neither earlier in the stream nor twice in the batch.

    The ids seen so far are kept as bitmaps in the state table ``folder``: one row of 4 KB for 32,768
    neighbouring ids, however long ago they came. Only the bitmaps that the batch needs are joined. A
    replayed batch is held against earlier batches only, so it gets the same rows again. Ids are whole
    numbers and never null.
    """
    spark = batch.sparkSession
    slot, bit = F.bitmap_bucket_number(id_col), F.bitmap_bit_position(id_col)
    stored = state_before(spark, folder, SEEN_IDS, ["slot"], batch_id)
    came = batch.groupBy(slot.alias("slot")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    known = stored.join(came.select("slot"), "slot", "left_semi")
    merged = came.unionByName(known).groupBy("slot").agg(F.bitmap_or_agg("bits").alias("bits"))
    write_state(merged, folder, SEEN_IDS, ["slot"], batch_id)

    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = batch.dropDuplicates([id_col]).withColumn("slot", slot)
    return rows.join(stored, "slot", "left").where(~seen).select(batch.columns)
