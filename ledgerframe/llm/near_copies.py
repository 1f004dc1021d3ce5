"""Near-duplicate documents by ProbMinHash over word shingles.

A document is its set of five-word shingles, weighted by how often they occur. Every shingle sends arrivals
of a Poisson process, at the rate of its weight, to random registers; a register keeps the shingle that
arrived first. Arrivals later than the last register's are not drawn. So the share of equal registers of two
documents estimates the probability Jaccard similarity of their weighted shingles. Documents that agree in a
whole band of registers meet in a bucket, and are then compared by the exact Jaccard similarity of their
shingle sets. The weights stay below HEAVIEST, so a text that repeats passages still meets its copies.

Large buckets are never paired out. First, each document is compared with the first one of its buckets.
Where a bucket still holds several classes, all documents outside the largest one are compared with the
whole bucket, in blocks of bounded size. So no link between classes is lost within a bucket.

Odd rows: equal texts are one class, also empty ones; a null counts as empty. Texts of fewer than five
words are one shingle. Rows that repeat id and text are one class. Ids may be null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerframe.operators.components import components
from ledgerframe.session import publish

SHINGLE, SIMILAR = 5, 0.8
#: A shingle that occurs n times weighs HEAVIEST - (HEAVIEST - 1) / n: 1 if it occurs once.
HEAVIEST = 1.5
#: A pair of similarity 0.8 agrees in a register with a probability of 0.8 if all weights are equal and of some
#: 0.64 if they differ as much as they can. So it meets in one of the bands with a probability of 0.997 or more.
BANDS, ROWS = 32, 4
#: Documents that are compared in one group, about.
BLOCK = 512
#: Texts are sketched together until they have so many characters.
TOGETHER = 2_000_000
#: Words whose hash a task remembers.
REMEMBERED = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORDS: dict[str, int] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hash(word: str) -> int:
    known = _WORDS.get(word)
    if known is None:
        if len(_WORDS) >= REMEMBERED:
            _WORDS.clear()
        known = _WORDS[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
    return known


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, and how often each occurs."""
    words = np.fromiter(map(_word_hash, text.lower().split()), np.uint64)
    size = min(SHINGLE, len(words))
    joined = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        joined = joined * _ODD + words[i : len(words) - size + 1 + i]
    return np.unique(_mix(joined), return_counts=True)


def registers(sets: list[tuple[np.ndarray, np.ndarray]], count: int = BANDS * ROWS) -> np.ndarray:
    """For each set of elements with their numbers, the element that arrives first at each register; 0 for an empty set."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    element = np.concatenate([s for s, _ in sets])
    weight = HEAVIEST - (HEAVIEST - 1) / np.concatenate([n for _, n in sets])
    first = np.full(len(sets) * count, np.inf)
    winner = np.zeros(len(sets) * count, np.uint64)
    time, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        drawn = _mix(element + np.uint64(turn * int(_ODD) % 2**64))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        at = of * count + (_mix(drawn) % np.uint64(count)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = element[won]
        # Later arrivals of an element count only while some register of its set is still later.
        alive = time < first.reshape(-1, count).max(1)[of]
        of, element, time, weight = of[alive], element[alive], time[alive], weight[alive]
    return winner.reshape(-1, count)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out, sets, size = [], [], 0
        for i, text in enumerate(batch["text"]):
            sets.append(shingles(text))
            size += len(text)
            if size >= TOGETHER or i == len(batch) - 1:
                bands = registers(sets).reshape(len(sets), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for row in range(ROWS):
                    keys = _mix(keys * _ODD + bands[:, :, row])
                out += [k if len(s) else [] for k, (s, _) in zip(keys.view(np.int64), sets, strict=True)]
                sets, size = [], 0
        yield batch.drop(columns="text").assign(bands=out)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # 32 bits a shingle: two sets of a thousand meet by chance in one shingle of 4000 such pairs.
        yield pd.DataFrame({"node": batch["node"], "shingles": [np.unique(shingles(t)[0].astype(np.uint32)).tobytes() for t in batch["text"]]})


def _compare(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links found in each group: rows that ask are compared with all others of another component."""

    def links(group: pd.DataFrame) -> list[tuple[int, int]]:
        sets = [np.frombuffer(s, np.uint32) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, ids = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        node, part, found = group["node"].to_numpy(), group["component"].to_numpy().copy(), []
        for i in np.flatnonzero(group["asks"]):
            if (part == part[i]).all():
                break
            mine = np.zeros(ids.max() + 1, np.int64)
            mine[ids[starts[i] : starts[i] + sizes[i]]] = 1
            common = np.add.reduceat(mine[ids], starts)
            for j in np.flatnonzero(common >= SIMILAR * (sizes + sizes[i] - common)):
                if part[j] != part[i]:
                    found.append((node[i], node[j]))
                    part[part == part[j]] = part[i]
        return found

    rest = None
    for batch in groups:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key = batch["bucket"].ne(batch["bucket"].shift()) | batch["block"].ne(batch["block"].shift()) | batch["part"].ne(batch["part"].shift())
        cuts = np.flatnonzero(key)
        out = [x for a, b in zip(cuts, cuts[1:], strict=False) for x in links(batch.iloc[a:b])]
        rest = batch.iloc[cuts[-1] :] if len(cuts) else None  # the last group may go on in the next batch
        yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    if rest is not None:
        yield pd.DataFrame(links(rest), columns=["a", "b"], dtype="int64")


def _links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """``rows``: bucket, block, part, node, component, asks."""
    groups = rows.join(sets, "node").repartition("bucket", "block", "part").sortWithinPartitions("bucket", "block", "part")
    return publish(groups.mapInPandas(_compare, "a long, b long"), "near_links")


def _text_key(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit("second"), text).alias("hash_b")]


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class), class_size, component (numbers the class), hash_a, hash_b (of the text)."""
    texts = docs.select(docs[id_col].alias("doc_id"), *_text_key(docs[text_col]), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    schema = f"row long, doc_id {docs.schema[id_col].dataType.simpleString()}, hash_a long, hash_b long, bands array<long>"
    signed = publish(texts.select(F.monotonically_increasing_id().alias("row"), "*").mapInPandas(_bands, schema), "near_signatures")

    # One node for each distinct text.
    nodes = publish(signed.groupBy("hash_a", "hash_b").agg(F.min(F.struct("row", "doc_id", "bands")).alias("first")).select("hash_a", "hash_b", "first.*").withColumnRenamed("row", "node"), "near_nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("leader"), F.expr("bit_xor(xxhash64(node))").alias("who"))
    # Documents that meet in several bands often make up the same bucket: one of them will do.
    buckets = buckets.where("size > 1").groupBy("who", "leader", "size").agg(F.min("bucket").alias("bucket"))
    members = publish(members.join(buckets.drop("who"), "bucket"), "near_buckets")

    meeting = members.select("node").distinct().join(nodes.drop("bands"), "node").select("node", F.col("doc_id").alias("node_id"), F.col("hash_a").alias("node_a"), F.col("hash_b").alias("node_b"))
    same = F.col("doc_id").eqNullSafe(F.col("node_id")) & (F.col("hash_a") == F.col("node_a")) & (F.col("hash_b") == F.col("node_b"))
    sets = publish(texts.join(meeting, same).select("node", "text").mapInPandas(_sets, "node long, shingles binary").dropDuplicates(["node"]), "near_shingles")

    # First, everyone against the first of each bucket.
    led = members.select("leader", "node").where("leader != node").distinct()
    blocks = led.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    asked = led.join(blocks, "leader").select(F.col("leader").alias("bucket"), F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node", F.lit(False).alias("asks"))
    asking = blocks.select(F.col("leader").alias("bucket"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("leader").alias("node"), F.lit(True).alias("asks"))
    rows = asked.unionByName(asking).withColumns({"part": F.lit(0), "component": F.col("node")})
    links = _links(rows, sets)

    # Then, in buckets of several classes, all but the largest class against everyone.
    placed = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = classes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.count(F.lit(1)).alias("classes")).where("classes > 1 and all > 2")
    sizes = open_buckets.select(
        "bucket", F.col("main.component").alias("main"),
        F.ceil(F.col("all") / BLOCK).alias("blocks"), F.ceil((F.col("all") - F.col("main.n")) / BLOCK).alias("parts"),
    )
    placed = placed.select("bucket", "node", "component").join(sizes, "bucket").withColumn("asks", F.col("component") != F.col("main"))
    spot = F.xxhash64("node")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    asked = placed.withColumn("block", F.pmod(spot, "blocks")).withColumn("part", F.explode(every("parts"))).withColumn("asks", F.col("asks") & (F.pmod(spot, "parts") == F.col("part")))
    asking = placed.where("asks").withColumn("part", F.pmod(spot, "parts")).withColumn("block", F.explode(every("blocks"))).where(F.pmod(spot, "blocks") != F.col("block"))
    columns = ["bucket", "block", "part", "node", "component", "asks"]
    more = _links(asked.select(columns).unionByName(asking.select(columns)), sets)

    found = components(links.unionByName(more))
    classed = signed.select("doc_id", "hash_a", "hash_b").join(nodes.select("hash_a", "hash_b", "node"), ["hash_a", "hash_b"])
    classed = classed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = classed.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(named, "component").select("doc_id", "class_id", "class_size", "component", "hash_a", "hash_b")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest id, then text hash."""
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "hash_a", "hash_b")
    stays = near_classes(docs, id_col, text_col).groupBy("component").agg(F.min(rank).alias("first"))
    stays = stays.select(F.col("first.doc_id").alias("id"), F.col("first.hash_a").alias("a"), F.col("first.hash_b").alias("b"))
    rows = docs.select(docs[id_col].alias("doc_id"), *_text_key(docs[text_col]), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash_a") == F.col("a")) & (F.col("hash_b") == F.col("b"))
    return rows.join(stays, same, "left_semi").dropDuplicates(["doc_id", "hash_a", "hash_b"]).select("doc.*")
