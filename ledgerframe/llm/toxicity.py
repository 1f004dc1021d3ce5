"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

A text is read as words. Each word goes in as the mean vector of its hashed character sequences, so that
unseen forms of a known stem count, next to the vector of the hashed word. Two gated recurrent networks
read every window of WINDOW words, one in each direction; attention weighs their states, and the weighted
mean gives the window's score. Windows overlap and cover the whole text. A document scores as its worst
window.

Labels are of documents, while a toxic document may be harmless in most windows. So after the first
lessons, only the worst window of each toxic document is held to be toxic, and the others are left out. A
fifth of the labelled documents is kept back, to place the limit between the classes at 0.5.

Null, empty and wordless texts are scored as one window without words. Without labels of both kinds, all
texts score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import nets

#: Labelled documents that the network learns from, at most; those with the smallest hash of their id.
SAMPLE_DOCS = 6_000
WINDOW, STEP = 64, 48
#: Rows of the tables that character sequences and words are hashed to, and numbers in each row.
GRAMS, WORDS, WIDTH = 32_768, 16_384, 12
HIDDEN = 10
#: Rounds over the lessons; a small sample gets more, up to STEPS steps.
EPOCHS, STEPS = 8, 250
#: Windows of a document without toxicity that a lesson uses, at most.
CLEAN_WINDOWS = 2
#: Texts are scored together until they have so many characters.
TOGETHER = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.array([chr(i).isalnum() for i in range(0x3000)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of some texts: hashed character sequences with their number per word, and hashed words."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("\n".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.ones(len(codes), bool)
        low = codes < len(_LETTERS)
        inside[low] = _LETTERS[codes[low]]
        codes = np.where(inside, codes, 0).astype(np.uint64)
        # Four characters from the one before on; 0 stands for what is around a word.
        grams = codes[:-3] * np.uint64(1_000_003) + codes[1:-2]
        grams = (grams * np.uint64(1_000_003) + codes[2:-1]) * np.uint64(1_000_003) + np.where(codes[2:-1] > 0, codes[3:], 0)
        at = np.flatnonzero(inside[1:-2])
        grams = _mix(grams[at] + _ODD)
        starts = np.flatnonzero(~inside[at])  # the character before is outside
        counts = np.diff(starts, append=len(at))
        words = _mix(np.add.reduceat(grams, starts)) if len(at) else np.zeros(0, np.uint64)
        ends = np.cumsum([len(t.lower()) + 1 for t in texts])
        text = np.searchsorted(ends, at[starts], side="right")
        new = np.ones(len(words), bool)  # a word repeated in a row is read once
        new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
        self.sizes = np.bincount(text[new], minlength=len(texts))
        self.words = (words[new] % np.uint64(WORDS)).astype(np.int32)
        self.grams = (grams[np.repeat(new, counts)] % np.uint64(GRAMS)).astype(np.int32)
        self.counts = counts[new]
        self.first = np.cumsum(self.counts) - self.counts


def _words_of_many(texts: list[str]) -> Words:
    """As ``Words(texts)``, read in parts to spare memory."""
    parts = [Words(texts[i : i + 200]) for i in range(0, len(texts), 200)]
    all_words = Words([])
    for name in ("grams", "counts", "words", "sizes"):
        setattr(all_words, name, np.concatenate([getattr(p, name) for p in parts]))
    all_words.first = np.cumsum(all_words.counts) - all_words.counts
    return all_words


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of each window; one window at least for each text."""
    numbers = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), numbers)
    place = np.arange(len(text)) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    first = (np.cumsum(sizes) - sizes)[text] + place * STEP
    return text, first, np.minimum(WINDOW, sizes[text] - place * STEP)


class Network:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.shift = 0.0  # the logit at which a text counts as toxic
        self.params = {"grams": nets.initial(rng, GRAMS, WIDTH, scale=0.3), "words": nets.initial(rng, WORDS, WIDTH, scale=0.1)}
        for way in ("on", "back"):
            self.params |= {f"w_{way}": nets.initial(rng, 2 * WIDTH, 3 * HIDDEN), f"b_{way}": np.zeros(3 * HIDDEN, np.float32), f"u_{way}": nets.initial(rng, HIDDEN, 3 * HIDDEN)}
        self.params |= {"look": nets.initial(rng, 2 * HIDDEN, 1), "out": nets.initial(rng, 2 * HIDDEN, 1), "bias": np.full(1, -2, np.float32)}

    def vectors(self, grams: np.ndarray, counts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.concatenate([nets.bag_means(self.params["grams"], grams, counts), self.params["words"][words]], 1)

    def forward(self, on: np.ndarray, back: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Score of each window from the inputs of both directions, (time, window, gates)."""
        p = self.params
        h_on, kept_on = nets.gru(on, mask, p["u_on"], keep)
        h_back, kept_back = nets.gru(back[::-1], mask[::-1], p["u_back"], keep)
        states = np.concatenate([h_on, h_back[::-1]], 2)
        looks = np.exp(np.clip(states @ p["look"], -30, 30)) * mask
        weights = looks / np.maximum(looks.sum(0), 1e-9)
        pooled = (states * weights).sum(0)
        return nets.sigmoid(pooled @ p["out"] + p["bias"])[:, 0], (states, weights, pooled, kept_on, kept_back)

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text: that of its worst window."""
        words, p = Words(texts), self.params
        text, first, length = windows(words.sizes)
        rows = self.vectors(words.grams, words.counts, words.words) if len(words.words) else np.zeros((0, 2 * WIDTH), np.float32)
        # A last row of zeros stands for the words past a window's end.
        inputs = [np.concatenate([rows @ p[f"w_{way}"] + p[f"b_{way}"], np.zeros((1, 3 * HIDDEN), np.float32)]) for way in ("on", "back")]
        scores = np.zeros(len(text), np.float32)
        for at in range(0, len(text), 1024):
            part = slice(at, at + 1024)
            steps = np.arange(max(1, length[part].max()))[:, None]
            mask = steps < length[part]
            place = np.where(mask, first[part] + steps, len(rows))
            scores[part], _ = self.forward(inputs[0][place], inputs[1][place], mask[:, :, None].astype(np.float32))
        worst = np.zeros(len(texts), np.float32)
        np.maximum.at(worst, text, scores)
        odds = np.log(worst.clip(1e-7, 1 - 1e-7)) - np.log1p(-worst.clip(1e-7, 1 - 1e-7))
        return nets.sigmoid(odds - self.shift)


class _Lessons:
    """Windows of labelled texts, ready to be drawn in any order."""

    def __init__(self, texts: list[str], toxic: np.ndarray, rng: np.random.Generator):
        self.words = _words_of_many(texts)
        text, first, length = windows(self.words.sizes)
        drawn = rng.random(len(text))
        order = np.lexsort((drawn, text))
        place = np.arange(len(text)) - np.searchsorted(text[order], text[order])
        use = order[(toxic[text[order]] == 1) | (place < CLEAN_WINDOWS)]
        use = np.sort(use[length[use] > 0])
        self.text, self.first, self.length = text[use], first[use], length[use]
        self.labels = toxic[self.text].astype(np.float32)

    def inputs(self, use: np.ndarray) -> tuple[np.ndarray, ...]:
        """Word numbers (time, window), mask, and the runs of character sequences of the distinct words."""
        steps = np.arange(self.length[use].max())[:, None]
        mask = steps < self.length[use]
        distinct, place = np.unique((self.first[use] + steps)[mask], return_inverse=True)
        counts = self.words.counts[distinct]
        runs = np.repeat(self.words.first[distinct] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return mask, place, self.words.grams[runs], counts, self.words.words[distinct]

    def worst(self, net: Network) -> np.ndarray:
        """All windows of harmless texts, and the worst one of each toxic text."""
        scores = np.zeros(len(self.text), np.float32)
        for use in np.array_split(np.arange(len(self.text)), len(self.text) // 1024 + 1):
            mask, place, grams, counts, words = self.inputs(use)
            rows, x = net.vectors(grams, counts, words), np.zeros((*mask.shape, 2 * WIDTH), np.float32)
            x[mask] = rows[place]
            p = net.params
            scores[use], _ = net.forward(x @ p["w_on"] + p["b_on"], x @ p["w_back"] + p["b_back"], mask[:, :, None].astype(np.float32))
        order = np.lexsort((-scores, self.text))
        first = np.concatenate([[True], np.diff(self.text[order]) > 0])
        return order[first | (self.labels[order] == 0)]


def _lesson(net: Network, inputs: tuple, labels: np.ndarray) -> nets.Params:
    """Gradients of the mean loss over some windows."""
    mask, place, grams, counts, words = inputs
    p, time = net.params, mask[:, :, None].astype(np.float32)
    rows = net.vectors(grams, counts, words)
    x = np.zeros((*mask.shape, 2 * WIDTH), np.float32)
    x[mask] = rows[place]
    scores, (states, looks, pooled, kept_on, kept_back) = net.forward(x @ p["w_on"] + p["b_on"], x @ p["w_back"] + p["b_back"], time, keep=True)
    error = ((scores - labels) / len(labels))[:, None].astype(np.float32)
    grads = {"out": pooled.T @ error, "bias": error.sum(0)}
    dpooled = error @ p["out"].T
    dlooks = looks * ((states - pooled) * dpooled).sum(2, keepdims=True)
    dstates = looks * dpooled + dlooks * p["look"][:, 0]
    grads["look"] = np.tensordot(states, dlooks, ((0, 1), (0, 1)))
    d_on, grads["u_on"] = nets.gru_back(dstates[:, :, :HIDDEN], time, p["u_on"], kept_on)
    d_back, grads["u_back"] = nets.gru_back(dstates[::-1, :, HIDDEN:], time[::-1], p["u_back"], kept_back)
    d_back = d_back[::-1]
    for way, d in (("on", d_on), ("back", d_back)):
        grads |= {f"w_{way}": np.tensordot(x, d, ((0, 1), (0, 1))), f"b_{way}": d.sum((0, 1))}
    dx = (d_on @ p["w_on"].T + d_back @ p["w_back"].T)[mask]
    drows = np.stack([np.bincount(place, dx[:, k], len(words)) for k in range(dx.shape[1])], 1)
    grads["grams"] = nets.bag_grads(p["grams"], grams, counts, drows[:, :WIDTH])
    grads["words"] = nets.bag_grads(p["words"], words, np.ones(len(words), int), drows[:, WIDTH:])
    return grads


def _leanings(ids: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, count: int) -> np.ndarray:
    """How much more often than by chance an id stands in toxic texts; 0 unless that is clear."""
    seen, seen_toxic, at = np.zeros(count), np.zeros(count), 0
    for size, is_toxic in zip(sizes.tolist(), toxic.tolist(), strict=True):
        own = np.unique(ids[at : at + size])
        seen[own] += 1
        seen_toxic[own] += is_toxic
        at += size
    expected = seen * toxic.mean()
    lean = (seen_toxic - expected) / np.sqrt(expected + 1)
    return np.where(np.abs(lean) < 3, 0, np.clip(lean / 4, -3, 3)).astype(np.float32)


def train(texts: list[str], toxic: list[int], seed: int = 0) -> Network | None:
    """Learn from labelled texts; None without texts of both kinds."""
    rng, toxic = np.random.default_rng(seed), np.array(toxic)
    if len(set(toxic.tolist())) < 2:
        return None
    kept_back = np.arange(0, len(texts), 5)
    taught = np.setdiff1d(np.arange(len(texts)), kept_back)
    lessons, net = _Lessons([texts[i] for i in taught], toxic[taught], rng), Network(seed)
    if len(set(lessons.labels.tolist())) < 2:
        return None
    # A head start from counts: the first number of each vector says how its word leans.
    words = lessons.words
    ends = np.concatenate([[0], np.cumsum(words.counts)])[np.concatenate([[0], np.cumsum(words.sizes)])]
    net.params["words"][:, 0] = _leanings(words.words, words.sizes, toxic[taught], WORDS)
    net.params["grams"][:, 0] = _leanings(words.grams, np.diff(ends), toxic[taught], GRAMS)
    teacher = nets.Adam(net.params, 0.01)
    use = np.arange(len(lessons.text))
    size = int(np.clip(len(use) // 30, 32, 256))
    epochs = max(EPOCHS, STEPS * size // len(use))
    for epoch in range(epochs):
        teacher.rate = 0.01 * (1 - epoch / epochs)
        if epoch in (epochs // 4, epochs // 2):
            use = lessons.worst(net)
        for part in np.array_split(rng.permutation(use), -(-len(use) // size)):
            teacher.step(_lesson(net, lessons.inputs(part), lessons.labels[part]))
    scores = [net.score([texts[i] for i in part]) for part in np.array_split(kept_back, len(kept_back) // 100 + 1)]
    net.shift = _limit(np.concatenate(scores), toxic[kept_back])
    return net


def _limit(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts the classes with the fewest errors, in the middle of the gap around it."""
    logits = np.log(scores.clip(1e-7, 1 - 1e-7)) - np.log1p(-scores.clip(1e-7, 1 - 1e-7))
    order = np.argsort(logits)
    logits, toxic = np.concatenate([[-8.0], logits[order], [8.0]]), np.concatenate([[0], toxic[order], [1]])
    errors = np.cumsum(toxic) + (toxic == 0).sum() - np.cumsum(toxic == 0)
    best = np.flatnonzero(errors[:-1] == errors[:-1].min())
    return float((logits[best[0]] + logits[best[-1] + 1]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of SAMPLE_DOCS labelled documents at most. ``labels``: doc_id, toxic."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    return docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``docs``, then score (0 to 1), learnt from ``labels`` (doc_id, toxic) of some of them."""
    sample = labelled_sample(docs, labels).orderBy("doc_id").toPandas()
    net = train(list(sample["text"]), list(sample["toxic"]))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, scores, start, size = [t or "" for t in batch], [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= TOGETHER or i == len(texts) - 1:
                    scores.append(net.score(texts[start : i + 1]) if net else np.zeros(i + 1 - start))
                    start, size = i + 1, 0
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.select(*[docs[c] for c in docs.columns if c != "score"], F.pandas_udf(score, "double")(docs["text"]).alias("score"))
