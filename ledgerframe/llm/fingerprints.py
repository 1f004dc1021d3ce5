"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol is labelled by the lowest bit in
which it differs from the symbol before it, a few times over, until few labels are left; phrases start at
the labels' local minima. Phrases get names by content and are parsed again. Where a cut falls depends on
a few symbols nearby only, so a passage is cut alike wherever it stands, but for its edges. The phrases of
each level are sketched by their smallest hash in each of the level's bins. Most bins belong to the last
level, with phrases of some 30 characters. A short text has few of these; there the phrases of the lower
levels, of some 3 and 10 characters, tell what it shares with others.

Equal texts have equal fingerprints. A null text counts as empty; its fingerprint has no filled bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bins for the phrases of each level; each is written as four hex digits, 0000 when it is empty.
LEVEL_BINS = (8, 8, 64)
BINS = sum(LEVEL_BINS)
#: Texts are parsed together until they have so many characters.
TOGETHER = 200_000
#: Rows of which the texts are held as Python strings at once.
ROWS = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWEST = np.array([(i & -i).bit_length() - 1 if i else 0 for i in range(256)], np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _toss(labels: np.ndarray, heads: np.ndarray, lowest) -> np.ndarray:
    """Twice the number of the lowest bit in which a label differs from the one before, plus that bit."""
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[heads] = ~labels[heads]
    number = lowest(labels ^ before)
    return (number << 1 | ((labels >> number).astype(np.uint8) & 1)).astype(np.uint8)


def _labels(names: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Six labels or fewer, no two neighbours of a text alike. ``heads`` marks the first symbol of each text."""
    labels = _toss(names, heads, lambda x: (np.frexp((x & (~x + np.uint64(1))).astype(np.float64))[1] - 1).clip(0).astype(np.uint8))
    for _ in range(3):
        labels = _toss(labels, heads, lambda x: _LOWEST[x])
    return labels


def _parse(names: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases, and which of them begin a text."""
    starts = heads.copy()
    starts[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(starts)
    runs = np.diff(at, append=len(names)).astype(np.uint64)
    names, heads = names[at], heads[at]
    names = np.where(runs > 1, _mix(names + runs * _ODD), names)  # a run of one symbol is one symbol

    labels = _labels(names, heads)
    cuts = heads.copy()
    cuts[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~heads[2:]
    at = np.flatnonzero(cuts)
    lengths = np.diff(at, append=len(names))
    inside = np.arange(len(names)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(lengths.max(), _ODD))
    return _mix(np.add.reduceat(names * powers[inside], at)), heads[at]


def _sketches(texts: list[str]) -> np.ndarray:
    """For each text BINS numbers below 65536, 0 for an empty bin."""
    smallest = np.full((len(texts), BINS), np.iinfo(np.uint64).max, np.uint64)
    lengths = np.array([len(t) for t in texts])
    filled = np.flatnonzero(lengths)
    if len(filled):
        names = _mix(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
        heads = np.zeros(len(names), bool)
        heads[np.cumsum(lengths[filled]) - lengths[filled]] = True
        before = 0
        for bins in LEVEL_BINS:
            names, heads = _parse(names, heads)
            rows = filled[np.cumsum(heads) - 1]
            np.minimum.at(smallest, (rows, before + (names % np.uint64(bins)).astype(int)), _mix(names + _ODD))
            before += bins
    return np.where(smallest == np.iinfo(np.uint64).max, 0, _mix(smallest) % np.uint64(65535) + np.uint64(1)).astype(">u2")


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, as hex digits."""
    out, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= TOGETHER or i == len(texts) - 1:
            out += [row.tobytes().hex() for row in _sketches(texts[start : i + 1])]
            start, size = i + 1, 0
    return out


def fingerprint_texts(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps the former to the latter's names."""
    kept = [f for f in docs.schema.fields if f.name not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{new}` string" for new in columns.values()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                found = [pa.array(fingerprints(part.column(old).to_pylist()), pa.string()) for old in columns]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + found, [f.name for f in kept] + list(columns.values()))

    filled = docs.select(*[f.name for f in kept], *[F.coalesce(c, F.lit("")).alias(c) for c in columns])
    return filled.mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Share of the bins filled in either fingerprint that agree, 0 to 1; 1 for two empty texts."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), ">u2").reshape(-1, BINS) for x in (one, other))
    filled = ((a > 0) | (b > 0)).sum(1)
    return pd.Series(np.where(filled == 0, 1.0, ((a == b) & (a > 0)).sum(1) / np.maximum(filled, 1)))
