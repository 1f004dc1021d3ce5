"""Quality rules: plain counts per text, and how well a public vocabulary fits it.

A tokeniser cuts text like that which its vocabulary was made from into few, varied pieces. Three measures say
how far a text is from that: characters per token, the share of tokens that are single bytes because no piece
fits, and the entropy of the tokens. The entropy is taken over each 256 tokens in a row, as a share of the
highest possible one, so that short and long texts compare.

What is usual differs by language. So for each language the quartiles of all its texts set a band: a text is
rejected if a measure lies further outside them than ``reach`` times their distance. Short texts vary more;
for them the band is wider, by the root of how much shorter they are than the usual text.

Base rules reject texts of fewer than 20 words, and those that repeat themselves: more than three tenths of
the words lie in runs of eight words that occur at least twice.

Odd rows: null and blank texts have no words and fail the base rules. A null language is one of its own. Rows
that repeat are judged alike, each for itself. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import publish

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
#: Words in a run that counts as repeated.
RUN = 8
#: Tokens over which the entropy is taken.
STRETCH = 256
#: Distinct words whose tokens a task remembers.
REMEMBERED = 300_000
#: Bytes of text whose words are held as Python objects at once, unless a single text is longer.
HELD = 1 << 20
MEASURES = ("chars_per_token", "byte_share", "entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(names: np.ndarray, run: int = RUN) -> int:
    """Number of words in runs of ``run`` words, a power of two, that occur at least twice in the text.

    ``names`` holds a number for each word, equal for equal words.
    """
    if len(names) <= run:
        return 0
    width, times = 1, None
    while width < run:
        # Two neighbouring runs make one of twice the length; its name is its place among the distinct ones.
        pairs = names[:-width] * (int(names.max()) + 1) + names[width:]
        _, names, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(times) == len(names):
            return 0
        width *= 2
    ends = np.zeros(len(names) + run, np.int64)
    starts = np.flatnonzero(times[names] > 1)
    ends[starts] += 1
    ends[starts + run] -= 1
    return int(np.count_nonzero(np.cumsum(ends)))


def repeated_lines(data: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def evenness(tokens: np.ndarray) -> float:
    """Mean entropy of each STRETCH tokens in a row, as a share of that of as many different tokens."""
    whole = len(tokens) // STRETCH * STRETCH
    total = 0.0
    for part in (tokens[:whole].reshape(-1, STRETCH), tokens[whole:].reshape(1, -1)):
        size = part.shape[1]
        if not part.size or size == 1:
            total += part.size
            continue
        part = np.sort(part, 1)
        new = np.ones(part.shape, bool)
        new[:, 1:] = part[:, 1:] != part[:, :-1]
        times = np.diff(np.append(np.flatnonzero(new), part.size))
        total += part.size - float((times * np.log(times)).sum()) / np.log(size)
    return total / len(tokens)


class Tokens:
    """Tokens of words; those seen last are remembered."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.known: dict[bytes, list[int]] = {}

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the words in a row, and where those of each word end."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.pieces.encode([w.decode() for w in new], num_threads=1)))
        found = [self.known[w] for w in words]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]) if len(ends) else 0), ends


def _measure(texts: list[bytes], tokens: Tokens) -> Iterator[tuple]:
    split = [data.split() for data in texts]  # bytes are split at ASCII white space only
    distinct = list(set().union(*split))
    number = dict(zip(distinct, range(len(distinct))))
    flat, ends = tokens.of(distinct)
    sizes = np.diff(ends, prepend=0)
    for data, words in zip(texts, split, strict=True):
        names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        chars = len(data.decode()) - sum(data.count(c) for c in WHITE)
        symbols = sum(data.count(c) for c in SYMBOLS)
        counts = len(words), chars, symbols, repeated_lines(data), repeated_words(names)
        if not words:
            yield *counts, 0, None, None, None
            continue
        size = sizes[names]
        upto = np.cumsum(size)
        ids = flat[np.arange(upto[-1]) + np.repeat(ends[names] - upto, size)]
        yield *counts, len(ids), chars / len(ids), float(tokens.is_byte[ids].mean()), evenness(ids)


def _slices(texts: pd.Series) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size > HELD:
            yield held
            held, size = [], 0
    if held:
        yield held


def _measures(model: bytes, text_col: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tokens = Tokens(model)
    for batch in batches:
        rows = [row for texts in _slices(batch[text_col]) for row in _measure(texts, tokens)]
        counted = pd.DataFrame(rows, columns=[*COUNTS, "n_tokens", *MEASURES], index=batch.index)
        yield pd.concat([batch.drop(columns=text_col), counted], axis=1)


def load_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def usual_ranges(measured: DataFrame) -> DataFrame:
    """For each language the quartiles of every measure and the usual number of tokens, over all its texts."""
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_usual") for m in MEASURES]
    return measured.groupBy(F.col("lang").alias("of_lang")).agg(*quartiles, F.percentile_approx("n_tokens", 0.5, 1000).alias("usual_tokens"))


def judge_texts(docs: DataFrame, model: bytes, reach: float = 4.0, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """doc_id, lang, the five counts, n_tokens, the three measures, base_failed, unusual (the measures outside) and kept."""
    rows = docs.select(docs[id_col].alias("doc_id"), docs[lang_col].alias("lang"), docs[text_col].alias("text"))
    counts = ", ".join(f"{c} long" for c in (*COUNTS, "n_tokens"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang string, {counts}, {', '.join(f'{m} double' for m in MEASURES)}"
    measured = publish(rows.mapInPandas(lambda batches: _measures(model, "text", batches), schema), "text_measures")
    judged = measured.join(usual_ranges(measured), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    wider = F.sqrt(F.greatest(F.lit(1.0), F.col("usual_tokens") / F.col("n_tokens")))

    def outside(measure: str, least: float) -> Column:
        low, high = F.col(f"{measure}_usual")[0], F.col(f"{measure}_usual")[1]
        slack = F.lit(reach) * wider * F.greatest(high - low, F.lit(least))
        return F.when((F.col(measure) < low - slack) | (F.col(measure) > high + slack), F.lit(measure))

    # Where nearly all texts measure alike, a least distance keeps chance from deciding.
    unusual = F.array_compact(F.array(*[outside(m, least) for m, least in zip(MEASURES, (0.05, 0.005, 0.01))]))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", base_failed).withColumn("unusual", unusual)
    return judged.select(*measured.columns, "base_failed", "unusual", (~F.col("base_failed") & (F.size("unusual") == 0)).alias("kept"))
