"""Substring deduplication by hashing lines and the sentences within them.

Units are normalised (case, white space) and grouped by digest over the corpus. The earliest occurrence, by
document id and then position, stays; the others are cut out, and their offsets in the original text are
returned. Every line that is not blank is a unit. In a line of several sentences, those of ``sentence_words``
words or more are units too, so that a passage is found inside a longer paragraph as well; a shorter one
repeats by chance and only goes with its line.

Rows that repeat both id and text are one document and cut alike. Null and empty texts come back empty. A
text without line feeds is one line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from struct import unpack

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.lines import later_occurrences, place, with_key

LINE = re.compile(r"[^\n]*\n|[^\n]+")
#: A sentence ends before the white space that follows its last mark.
NEXT_SENTENCE = re.compile(r"(?<=[.!?])\s+")
UNITS = "doc_id {id}, text_hash long, start long, end long, a long, b long"
CUT = "doc_id {id}, n_chars long, n_removed long, n_spans long, removed array<struct<start:long,end:long>>, text string"


def text_units(text: str, sentence_words: int) -> Iterator[tuple[int, int, str]]:
    """(start, end, normalised text) of each unit. A line ends behind its line feed, a sentence where the next begins or the line feed stands."""
    at = 0
    for line in LINE.findall(text):
        words = line.split()
        if words:
            yield at, at + len(line), " ".join(words).lower()
        body = line.removesuffix("\n")
        cuts = [0, *(m.end() for m in NEXT_SENTENCE.finditer(body)), len(body)] if len(words) > sentence_words else []
        if len(cuts) > 3 or (len(cuts) == 3 and cuts[1] < cuts[2]):
            for start, end in zip(cuts, cuts[1:]):
                words = body[start:end].split()
                if len(words) >= sentence_words:
                    yield at + start, at + end, " ".join(words).lower()
        at += len(line)


def _units(batches: Iterator[pa.RecordBatch], sentence_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, text in enumerate(batch.column("text")):
            for start, end, unit in text_units(text.as_py(), sentence_words):
                found.append((row, start, end, *unpack("<qq", xxhash.xxh3_128_digest(unit.encode()))))
        row, *values = (pa.array([f[k] for f in found], pa.int64()) for k in range(5))
        keys = [batch.column(c).take(row) for c in ("doc_id", "text_hash")]
        yield pa.RecordBatch.from_arrays([*keys, *values], names=["doc_id", "text_hash", "start", "end", "a", "b"])


def cut_spans(text: str, gone: list[list[int]]) -> tuple[int, int, int, list[dict], str]:
    """The last five columns of CUT for a text and the (start, end) of its units that go."""
    spans, kept, at = [], [], 0
    for start, end in sorted(gone):
        if spans and start <= at:
            spans[-1]["end"] = max(end, at)
        else:
            kept.append(text[at:start])
            spans.append({"start": start, "end": end})
        at = spans[-1]["end"]
    left = "".join([*kept, text[at:]])
    return len(text), len(text) - len(left), len(spans), spans, left


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 3 + [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
    for batch in batches:
        rows = [cut_spans(text.as_py(), gone.as_py() or []) for text, gone in zip(batch.column("text"), batch.column("gone"))]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_chars", "n_removed", "n_spans", "removed", "text"])


def drop_repeated_passages(docs: DataFrame, sentence_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the units that stand earlier in the corpus.

    Returns doc_id, n_chars, n_removed (code points cut out), n_spans, removed (their offsets in the original
    text) and text (what is left).
    """
    keyed = with_key(docs, id_col, text_col)
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    units = keyed.mapInArrow(lambda batches: _units(batches, sentence_words), UNITS.format(id=id_type))
    later = later_occurrences(units.select("doc_id", "text_hash", "start", "end", F.struct("a", "b").alias("digest"), place("start").alias("place")))
    gone = later.groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set(F.array("start", "end")).alias("gone"))
    rows = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    return rows.select("doc_id", "text", "gone").mapInArrow(_cut, CUT.format(id=id_type))
