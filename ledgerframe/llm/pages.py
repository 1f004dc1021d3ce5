"""Main text of web pages by a recurrent block labeller.

A page is read as the sequence of its leaf blocks: runs of text between block-level tags. Each block is
described by its tag path (tags, classes, ids and roles of the elements around it) and its hashed words. A
bidirectional LSTM reads the whole sequence and labels every block as main text or not.

It is trained on SAMPLE_PAGES pages whose markup says what is what: blocks inside ``article`` or ``main``,
but not inside menus, comments and the like, are main text. The telling tags are hidden from the network
in half of its lessons, so that it also learns from words, lengths and neighbours, and can label pages
without such markup. Without a single telling page, blocks of ten words outside links are main text.

Null and empty pages give an empty text. Scripts, styles and comments are never text. Repeated rows are
labelled alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm import nets

#: Pages that the labeller learns from, at most: those with the smallest hashes.
SAMPLE_PAGES = 400
#: Rows of the table that tags and words are hashed to, and numbers in each row.
HASHES, WIDTH = 4096, 8
HIDDEN = 12
EPOCHS = 12

# Elements that end the text before them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is not shown or not part of the page's text.
HIDDEN_TAGS = frozenset("head title script style noscript template svg math iframe object select textarea button".split())
# Tags, classes, ids and roles of main text and of what surrounds it.
MAIN = frozenset("article main articlebody".split())
BESIDE = frozenset(
    "nav aside footer form ad ads advert advertisement banner breadcrumb comment comments cookie cookies menu navbar navigation newsletter notice popup "
    "promo related search share sidebar social sponsored subscribe toolbar complementary contentinfo".split()
)


# Class names with such a first or last word say how the page is set up, not what their element holds.
HAVING = frozenset("has have with without no not is show hide".split())
STATES = frozenset("open opened closed on off enabled disabled allowed active".split())


def path_words(names: str) -> set[str]:
    """Words of an element's classes, ids and roles that tell what it holds."""
    split = [re.findall(r"[a-z]+", name) for name in names.lower().split()]
    return {w for words in split if words and words[0] not in HAVING and (len(words) == 1 or words[-1] not in STATES) for w in words}


@dataclass
class Block:
    path: frozenset[str]
    text: str
    linked: int


@dataclass
class _Open:
    tag: str
    tags: frozenset[str]  # of the element and those around it
    path: frozenset[str]  # the tags and the words of their classes, ids and roles


class _Reader(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Open("", frozenset(), frozenset())]
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.open[-1].path, text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open ``tag``, unless an element of ``within`` lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag == "body":
                self.leave("head")
            self.leave("p", BLOCKS - {"p"})  # a paragraph ends where the next block begins
            if tag == "li":
                self.leave("li", frozenset({"ul", "ol"}))
        elif tag in VOID:
            self.parts.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
            around = self.open[-1]
            # The classes of the whole page say nothing of its parts.
            words = set() if tag in ("html", "body") else path_words(names)
            self.open.append(_Open(tag, around.tags | {tag}, around.path | {tag} | words))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag not in VOID:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].tags & HIDDEN_TAGS:
            self.parts.append(data)
            if "a" in self.open[-1].tags:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def _markup_labels(blocks: list[Block]) -> list[int] | None:
    """What the markup says of each block; None if it names no main text."""
    labels = [int(bool(b.path & MAIN) and not b.path & BESIDE) for b in blocks]
    return labels if any(labels) else None


@dataclass
class Features:
    """Blocks of many pages as runs of hashed ids, with sizes of the pages."""

    paths: list[int] = field(default_factory=list)
    path_counts: list[int] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    word_counts: list[int] = field(default_factory=list)
    numbers: list[tuple[float, float]] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def add(self, blocks: list[Block], hidden: frozenset[str] = frozenset()) -> None:
        for b in blocks:
            words = b.text.lower().split()
            path = b.path - hidden
            self.paths += [crc32(x.encode()) % HASHES for x in path] or [0]
            self.path_counts.append(max(1, len(path)))
            self.words += [crc32(x.encode("utf-8", "replace")) % HASHES for x in words]
            self.word_counts.append(len(words))
            self.numbers.append((np.log1p(len(words)) / 4, b.linked / len(b.text)))
        self.sizes.append(len(blocks))


class Labeller:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs = 2 * WIDTH + 2
        self.params = {"paths": nets.initial(rng, HASHES, WIDTH, scale=0.3), "words": nets.initial(rng, HASHES, WIDTH, scale=0.3)}
        for way in ("on", "back"):
            self.params |= {f"w_{way}": nets.initial(rng, inputs, 4 * HIDDEN), f"b_{way}": np.zeros(4 * HIDDEN, np.float32), f"u_{way}": nets.initial(rng, HIDDEN, 4 * HIDDEN)}
        self.params |= {"out": nets.initial(rng, 2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def forward(self, f: Features, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Scores of all blocks, in order."""
        p = self.params
        runs = [np.array(x) for x in (f.paths, f.path_counts, f.words, f.word_counts)]
        rows = np.concatenate([nets.bag_means(p["paths"], *runs[:2]), nets.bag_means(p["words"], *runs[2:]), np.array(f.numbers, np.float32)], 1)
        sizes = np.array(f.sizes)
        page = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(page)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        x = np.zeros((sizes.max(), len(sizes), rows.shape[1]), np.float32)
        mask = np.zeros((*x.shape[:2], 1), np.float32)
        x[place, page], mask[place, page] = rows, 1
        on, kept_on = nets.lstm(x @ p["w_on"] + p["b_on"], mask, p["u_on"], keep)
        back, kept_back = nets.lstm(x[::-1] @ p["w_back"] + p["b_back"], mask[::-1], p["u_back"], keep)
        states = np.concatenate([on, back[::-1]], 2)[place, page]
        return nets.sigmoid(states @ p["out"] + p["bias"])[:, 0], (runs, x, mask, place, page, kept_on, kept_back, states)

    def backward(self, error: np.ndarray, kept: tuple) -> nets.Params:
        p, (runs, x, mask, place, page, kept_on, kept_back, states) = self.params, kept
        error = (error / len(error))[:, None].astype(np.float32)
        grads = {"out": states.T @ error, "bias": error.sum(0)}
        dstates = np.zeros((*x.shape[:2], 2 * HIDDEN), np.float32)
        dstates[place, page] = error @ p["out"].T
        d_on, grads["u_on"] = nets.lstm_back(dstates[:, :, :HIDDEN], mask, p["u_on"], kept_on)
        d_back, grads["u_back"] = nets.lstm_back(dstates[::-1, :, HIDDEN:], mask[::-1], p["u_back"], kept_back)
        for way, d, seen in (("on", d_on, x), ("back", d_back, x[::-1])):
            grads |= {f"w_{way}": np.tensordot(seen, d, ((0, 1), (0, 1))), f"b_{way}": d.sum((0, 1))}
        drows = (d_on @ p["w_on"].T + (d_back @ p["w_back"].T)[::-1])[place, page]
        grads["paths"] = nets.bag_grads(p["paths"], *runs[:2], drows[:, :WIDTH])
        grads["words"] = nets.bag_grads(p["words"], *runs[2:], drows[:, WIDTH : 2 * WIDTH])
        return grads

    def main_text(self, pages: list[str]) -> list[str]:
        blocks = [read_blocks(p) for p in pages]
        out = [""] * len(pages)
        order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
        at = 0
        while at < len(order):  # pages of like length together: padding stays small
            group = [i for i in order[at : at + 128] if len(blocks[i]) <= 2 * len(blocks[order[at]]) + 16]
            features = Features()
            for i in group:
                features.add(blocks[i])
            scores, _ = self.forward(features)
            ends = np.cumsum(features.sizes)
            for i, end in zip(group, ends, strict=True):
                out[i] = " ".join(b.text for b, s in zip(blocks[i], scores[end - len(blocks[i]) : end], strict=True) if s >= 0.5)
            at += len(group)
        return out


def train_labeller(pages: list[str], seed: int = 0) -> Labeller:
    rng = np.random.default_rng(seed)
    read = [b for b in map(read_blocks, pages) if b]
    lessons = [(b, labels) for b in read if (labels := _markup_labels(b)) is not None]
    if not lessons:
        lessons = [(b, [int(len(x.text.split()) >= 10 and x.linked < len(x.text) / 2) for x in b]) for b in read]
    labeller = Labeller(seed)
    teacher = nets.Adam(labeller.params, 0.01)
    for _ in range(EPOCHS if lessons else 0):
        rng.shuffle(lessons)
        # Short lessons are repeated, so that a small sample gets as many steps.
        for at in range(0, max(len(lessons), SAMPLE_PAGES), 16):
            features, labels = Features(), []
            for k in range(at, at + 16):
                blocks, said = lessons[k % len(lessons)]
                features.add(blocks, MAIN if rng.random() < 0.5 else frozenset())
                labels += said
            scores, kept = labeller.forward(features, keep=True)
            teacher.step(labeller.backward(scores - np.array(labels), kept))
    return labeller


def _sample(pages: DataFrame) -> list[str]:
    """SAMPLE_PAGES different pages at most. Only their hashes are sorted, so that few pages travel."""
    hashed = pages.select(F.xxhash64("html").alias("hash"), "html")
    limit = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(limit).cast("long")).groupBy("hash").agg(F.min("html").alias("html"))
    return [r["html"] for r in chosen.orderBy("hash").collect()]


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the html, then text (main blocks joined by spaces) and n_chars."""
    html = F.coalesce(pages[html_col], F.lit(""))
    labeller = train_labeller(_sample(pages.select(html.alias("html")).where("html != ''")))
    kept = [f for f in pages.schema.fields if f.name not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = labeller.main_text(list(batch[html_col]))
            yield batch.drop(columns=html_col).assign(text=texts, n_chars=[len(t) for t in texts])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["text string", "n_chars long"])
    return pages.select(*[f.name for f in kept], html.alias(html_col)).mapInPandas(extract, schema)
