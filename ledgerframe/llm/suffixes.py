"""Substring deduplication by grouping suffixes by hashes, up to a limited depth.

Every byte that lies in a DEPTH-byte string which also starts earlier in the corpus is removed. Suffixes are
told apart only up to DEPTH bytes, and never sorted. Each of three passes groups them by the hash of a longer
string that they share, their digit, and only groups with several members go on. After the last pass, suffixes
in one group are exactly the repeated strings.

Suffixes travel in runs, not one by one. All suffixes of a text whose first DEPTH bytes have the same
smallest DIGIT-byte hash, at the same place, are one run; equal strings always lie at the same offset of
runs with the same digit. Where whole runs are equal, all but the first are settled at once. Runs that
share the digit but differ are cut into shorter runs with a longer digit, and at last into single suffixes.

Which digits and runs go on is told to the tasks by bit sets (Bloom filters) that grow with their number. Where
one set would get too large for a task's memory, the digits or texts are dealt out to several, each with a pass
of its own. A key let through by chance sends on suffixes that turn out to be settled already; it changes no result.

Ids are whole numbers; a null id ranks last. Null and empty texts have nothing to remove. Of rows that
repeat an id and its text, none counts as the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerframe.session import publish

DEPTH, DIGIT = 100, 32
#: Suffixes in a run of the second pass, at most.
SHORT = 8
#: Bits of the largest bit set, 32 MB; how many of them each key sets, and how many there are for a key if they suffice.
MOST_BITS, PROBES, KEY_BITS = 2**28, 4, 16
#: Bits for a key, at least, before keys go to a further set. A digit let through by chance costs one row and a further
#: set another hashing of all texts; a run let through costs many rows and a further set only another scan.
LEAST_KEY_BITS = (6, 16, 16)
#: Spark's setting that removes a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Texts are hashed together until they have so many bytes.
TOGETHER = 100_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = 2**63 - 1
#: The place that stands for a text as a whole.
WHOLE = -1
RUNS = "core long, full long, doc long, hash long, at long, n int"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: What each byte is hashed to.
_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))


def _longer(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of 2 * width bytes, from those of either half."""
    hashes = left * np.uint64(pow(0xD1342543DE82EF95, width, 2**64)) + right
    return hashes ^ (hashes >> np.uint64(29))


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of the DIGIT bytes from each place on."""
    hashes, width = _BYTES[data], 1
    while width < DIGIT:
        hashes = _longer(hashes[:-width], hashes[width:], width)
        width *= 2
    return hashes


def _first_smallest(digits: np.ndarray) -> np.ndarray:
    """For each string of DEPTH bytes, the place of its smallest digit, the first of equals."""
    span, width = DEPTH - DIGIT + 1, 1
    least = (digits >> np.uint64(28) << np.uint64(28)) + np.arange(len(digits), dtype=np.uint64)
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    return (least & np.uint64(2**28 - 1)).astype(np.int64)


def run_keys(doc: np.ndarray, text_hash: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Names a run by its text and place."""
    return _mix(_mix(doc.astype(np.uint64) * _ODD + text_hash.astype(np.uint64)) + at.astype(np.uint64) * _ODD)


def _places(keys: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    """The bits that each key sets, one at a time."""
    place = _mix(keys * _ODD)
    step = place >> np.uint64(32) | np.uint64(1)
    for _ in range(PROBES):
        yield (place & np.uint64(n_bits - 1)).astype(np.int64)
        place = place + step


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), bool)
    for place in _places(keys, 8 * len(bits)):
        found &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found


def _digit_keys(digits: np.ndarray) -> np.ndarray:
    """The part of a digit's hash that is counted. Chance meetings only let more runs pass."""
    return digits >> np.uint64(24)


def _starts(*changing: np.ndarray) -> np.ndarray:
    new = np.ones(len(changing[0]), bool)
    new[1:] = reduce(np.logical_or, [x[1:] != x[:-1] for x in changing])
    return np.flatnonzero(new)


def runs_of(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray, text_hash: np.ndarray, level: int, bits: np.ndarray | None, part: int = 0, parts: int = 1):
    """Runs of the texts data[offsets[i]:offsets[i + 1]] at a level: 0 long, 1 short, 2 single suffixes.

    ``bits`` tells which digits (level 0) or which runs of the level before (1, 2) go on; None for all. At level 0,
    it is for the digits of one part only.
    Returns core (hash of the bytes that all suffixes of the run share), full (hash of all its bytes),
    text number, place in the text, and number of suffixes.
    """
    lengths = np.diff(offsets)
    if len(data) < DEPTH or lengths.max() < DEPTH:
        return None
    grams = _grams(data)
    digits = _mix(grams)
    anchor = _first_smallest(digits)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(anchor)]
    at = np.flatnonzero(np.arange(len(anchor)) + DEPTH <= offsets[1:][text])
    anchor, text = anchor[at], text[at]
    short = (anchor - at) // SHORT if level else None

    def covering(start: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` bytes, 64 to 128, from each start on."""
        first, last = (_longer(grams[i], grams[i + DIGIT], DIGIT) for i in (start, start + length - 64))
        return _mix(first * _ODD + last)

    groups = [(text, anchor), (text, anchor, short), (at,)]
    begin = _starts(*groups[level])
    n = np.diff(begin, append=len(at))
    if bits is not None and level == 0:
        keys = _digit_keys(digits[anchor[begin]])
        chosen = _has(bits, keys) & (keys % np.uint64(parts) == part)
    elif bits is not None:
        parents = _starts(*groups[level - 1])
        known = _has(bits, run_keys(doc[text[parents]], text_hash[text[parents]], at[parents] - offsets[text[parents]]))
        chosen = known[np.searchsorted(parents, begin, side="right") - 1]
    else:
        chosen = np.ones(len(begin), bool)
    begin, n = begin[chosen], n[chosen]
    last = begin + n - 1
    core = digits[anchor[begin]]
    if level == 1:
        from_ = anchor[begin] - short[begin] * SHORT  # all suffixes of the run hold the bytes from here on
        core = covering(from_, DEPTH - SHORT + 1)
    full = _mix(covering(at[begin], DEPTH) * np.uint64(3) + covering(at[last], DEPTH) + n.astype(np.uint64) * _ODD)
    return core, full, text[begin], at[begin] - offsets[text[begin]], n


def _texts_together(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """Bytes, offsets and row range of neighbouring texts of some size."""
    texts = batch.column("text")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOGETHER, side="right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], slice(row, end)
        row = end


def _runs(texts: DataFrame, level: int, bit_sets: list[Broadcast]) -> DataFrame:
    parts = len(bit_sets)
    dealt = [texts.where(F.pmod("hash", F.lit(parts)) == i) if level and parts > 1 else texts for i in range(parts)]
    return reduce(DataFrame.unionByName, [_runs_of_part(dealt[i], level, bit_sets[i], i, parts) for i in range(parts)])


def _runs_of_part(texts: DataFrame, level: int, shared: Broadcast, part: int, parts: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_hash = batch.column("doc").to_numpy(), batch.column("hash").to_numpy()
            if level:  # texts without a run that goes on need no hashing
                open_texts = _has(shared.value, run_keys(doc, text_hash, np.full(len(doc), WHOLE)))
                batch, doc, text_hash = batch.filter(pa.array(open_texts)), doc[open_texts], text_hash[open_texts]
            for data, offsets, rows in _texts_together(batch):
                found = runs_of(data, offsets, doc[rows], text_hash[rows], level, shared.value, part, parts)
                if found is not None:
                    core, full, text, at, n = found
                    columns = [core.view(np.int64), full.view(np.int64), doc[rows][text], text_hash[rows][text], at, n.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "full", "doc", "hash", "at", "n"])

    return texts.mapInArrow(run, RUNS)


def _publish(df: DataFrame, name: str) -> DataFrame:
    """Publishes a step and frees the disk of its shuffles at once, not when the driver next collects its garbage."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return publish(df, name)
    finally:
        conf.set(FREE_SHUFFLES, before)


def _bit_sets(keys: DataFrame, least: int) -> list[Broadcast]:
    """Bit sets that hold the column ``key``; one for all, or one for each remainder of the column ``part``."""
    count = keys.count()
    parts = max(1, -(-count * least // MOST_BITS))
    n_bits = min(MOST_BITS, 2 ** max(15, (count * KEY_BITS // parts).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in _places(batch.column("key").to_numpy().view(np.uint64), n_bits):
                yield pa.RecordBatch.from_arrays([pa.array(place + 1)], ["place"])

    sets = []
    for part in range(parts):
        bits = np.zeros((n_bits // 32768, 4096), np.uint8)
        set_bits = keys.where(F.pmod("part", F.lit(parts)) == part).select("key").mapInArrow(places, "place long")
        set_bits = set_bits.select(F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
        for row in set_bits.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
            bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        sets.append(keys.sparkSession.sparkContext.broadcast(bits.ravel()))
    return sets


@F.pandas_udf(LongType())
def _key(doc: pd.Series, text_hash: pd.Series, at: pd.Series) -> pd.Series:
    return pd.Series(run_keys(doc.to_numpy(), text_hash.to_numpy(), at.to_numpy()).view(np.int64))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Runs of suffixes whose first DEPTH bytes start earlier, too: doc, hash, at, n. ``texts``: doc, hash, text."""
    several = _digits(texts).groupBy("key").count().where("count > 1")
    bit_sets = _bit_sets(_publish(several.select("key", F.col("key").alias("part")), "suffix_digits"), LEAST_KEY_BITS[0])
    settled = []
    for level in range(3):
        runs = _runs(texts, level, bit_sets).persist(StorageLevel.DISK_ONLY)  # texts are hashed once a level
        place = F.struct("doc", "at", "hash")
        groups = _publish(runs.groupBy("core", "full").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("runs")), "suffix_groups")
        several = groups.where("runs > 1").select("core", "full", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at"))
        later = runs.join(several, ["core", "full"]).where("doc > first_doc or doc = first_doc and at > first_at")
        settled.append(_publish(later.select("doc", "hash", "at", "n"), "suffix_repeats"))
        runs.unpersist()
        if level < 2:
            differ = groups.groupBy("core").count().where("count > 1").select("core")
            going_on = groups.join(differ, "core").select("first.*")
            going_on = going_on.unionByName(going_on.select("doc", F.lit(WHOLE).cast("long").alias("at"), "hash").distinct())
            keys = _publish(going_on.select(_key("doc", "hash", "at").alias("key"), F.col("hash").alias("part")), "suffix_keys")
            bit_sets = _bit_sets(keys, LEAST_KEY_BITS[level + 1])
    return settled[0].unionByName(settled[1]).unionByName(settled[2])


def _digits(texts: DataFrame) -> DataFrame:
    """The key of each long run's digit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.zeros(batch.num_rows, np.int64)
            for data, offsets, rows in _texts_together(batch):
                found = runs_of(data, offsets, ids[rows], ids[rows], 0, None)
                if found is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(_digit_keys(found[0]).view(np.int64))], ["key"])

    return texts.select("text").mapInArrow(run, "key long")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, spans = [], []
        for text, gone in zip(batch["text"], batch["gone"], strict=True):
            if gone is None:
                kept.append(text)
                spans.append([])
                continue
            gone = np.asarray(gone, np.int64)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, gone >> 7, 1)
            np.add.at(edges, (gone >> 7) + (gone & 127) + DEPTH - 1, -1)
            covered = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(covered, prepend=False, append=False))
            spans.append([{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
        yield batch[["doc_id"]].assign(removed=spans, kept=kept)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: doc_id, n_bytes, removed (spans of bytes of the original text) and kept (the bytes that are left)."""
    text = F.coalesce(docs[text_col], F.lit(""))
    ranked = F.coalesce(docs[id_col].cast("long"), F.lit(_LAST))
    rows = docs.select(docs[id_col].alias("doc_id"), ranked.alias("doc"), F.xxhash64(text).alias("hash"), text.cast("binary").alias("text"))
    repeats = repeated_runs(rows.select("doc", "hash", "text"))
    gone = repeats.groupBy("doc", "hash").agg(F.collect_set(F.col("at") * 128 + F.col("n")).alias("gone"))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, removed array<struct<start:long,end:long>>, kept binary"
    cut = rows.join(gone, ["doc", "hash"], "left").select("doc_id", "text", "gone").mapInPandas(_cut, schema)
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + lengths).cast("long").alias("n_bytes"), "removed", "kept")
