"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves, ordered within their group. While a group has several nodes, every 16 neighbours become
their common digest; the groups' last nodes are joined likewise into the root. A row's path to the root
holds the digests of each run of neighbours on the way, so a reader can check one row, or find out that it
was changed, without any other row.

The tree is built by nesting: the digits of a row's rank, base 16, are grouped away one by one, and each
step puts the runs into the struct of the node above them. This stays within blocks of 256 rows, all in
the task that a block was dealt to. One pass over a block's struct then emits the path of every row in it.
The digests of the blocks, few as they are, go through the same steps until one is left. A block meets the
path above it by an equality join; rows never do.

Odd rows: a null field differs from an empty one. Null groups and null keys stand first and are proven like
others. Rows that tie in group, key and leaf are leaves of their own. An empty table has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.numbering import ranked
from ledgerframe.session import publish

#: Neighbours that become one node: 2 to the power of BITS.
BITS = 4
RUN = 1 << BITS
#: Digits of the rank that are grouped away within a block.
DIGITS = 2


def row_digest(*fields: Column) -> Column:
    """SHA-256, in lower-case hex, of the fields: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _nest(nodes: DataFrame) -> DataFrame:
    """tree, tree_rows, block, node(hash, inner): the nodes of each block as nested structs.

    ``nodes``: tree, tree_rows, rank, hash, inner.
    """
    digits = [F.shiftright("rank", BITS * i).bitwiseAND(F.lit(RUN - 1)).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    block = F.shiftright("rank", BITS * DIGITS).alias("block")
    nested = nodes.select("tree", "tree_rows", block, *digits, F.struct("hash", "inner").alias("node")).repartition("tree", "block")
    for i in range(DIGITS):
        above = [f"digit{k}" for k in range(i + 1, DIGITS)]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"digit{i}").alias("at"), "node")))
        nested = nested.groupBy("tree", "tree_rows", "block", *above).agg(run.alias("inner"))
        hashes = F.transform("inner", lambda x: x["node"]["hash"])
        # A tree that has come down to one node is done: the node goes up as it is.
        up = F.when(F.col("tree_rows") > RUN**i, _joined(hashes)).otherwise(hashes[0])
        nested = nested.select("tree", "tree_rows", "block", *above, F.struct(up.alias("hash"), "inner").alias("node"))
    return nested


def _unfold(run: Column, digit: int, above: Column) -> Column:
    """All nodes nested in ``run`` as an array of inner, hash and path."""
    hashes = F.transform(run, lambda x: x["node"]["hash"])

    def node(x: Column) -> Column:
        step = F.struct(hashes.alias("run"), x["at"].alias("at"))
        path = F.concat(F.filter(F.array(step), lambda _: F.col("tree_rows") > RUN**digit), above)
        if digit:
            return _unfold(x["node"]["inner"], digit - 1, path)
        return F.struct(x["node"]["inner"].alias("inner"), x["node"]["hash"].alias("hash"), path.alias("path"))

    nodes = F.transform(run, node)
    return F.flatten(nodes) if digit else nodes


def _prove(nodes: DataFrame, top: bool = False) -> DataFrame:
    """inner, hash, path, subroot and root of all nodes; ``nodes`` as for :func:`_nest`."""
    blocks = publish(_nest(nodes), "manifest_blocks")
    here = F.struct("tree", "block").alias("inner")
    heads = blocks.select("tree", F.ceil(F.col("tree_rows") / RUN**DIGITS).alias("tree_rows"), F.col("block").alias("rank"), "node.hash", here)
    if (heads.agg(F.max("tree_rows")).first()[0] or 1) > 1:
        upper = _prove(heads, top)
    elif top:
        nowhere = F.array().cast("array<struct<run:array<string>,at:int>>")
        upper = heads.select("inner", nowhere.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"))
    else:
        roots = ranked(heads.select(F.lit("").alias("all"), "tree", "hash", "inner"), "all", ["tree"], "manifest_roots")
        roots = roots.select(F.col("all").alias("tree"), F.col("group_rows").alias("tree_rows"), "rank", "hash", "inner")
        upper = _prove(roots, True).withColumn("subroot", F.col("hash"))
    upper = upper.select(F.col("inner.tree").alias("up_tree"), F.col("inner.block").alias("up_block"), F.col("path").alias("above"), "subroot", "root")
    found = blocks.join(upper, (F.col("tree") == F.col("up_tree")) & (F.col("block") == F.col("up_block")))
    return found.select("subroot", "root", F.inline(_unfold(F.col("node.inner"), DIGITS - 1, F.col("above"))))


def prove_rows(rows: DataFrame, leaf: Column, order: str, group: str) -> DataFrame:
    """row (a struct of all columns), leaf, path, subroot (the digest of the row's group) and root (that of all rows).

    ``leaf`` is a row's digest, see :func:`row_digest`. ``path`` lists the runs of neighbours from the leaf
    upwards: ``run`` with their digests and ``at``, the place of the row's own node. All columns must be of
    types that Spark can sort.
    """
    # Groups by name, the null one first: byte order holds behind the common first letter.
    tree = F.coalesce(F.concat(F.lit(":"), rows[group].cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), rows[order].alias("order"), leaf.alias("hash"), F.struct(*[rows[c] for c in rows.columns]).alias("inner"))
    # Written first: dealing by ranges reads its input twice, and the digests shall be made only once.
    leaves = ranked(publish(leaves, "manifest_digests"), "tree", ["order", "hash"], "manifest_leaves").withColumnRenamed("group_rows", "tree_rows")
    return _prove(leaves).select(F.col("inner").alias("row"), F.col("hash").alias("leaf"), "path", "subroot", "root")


def siblings_digest(path: Column) -> Column:
    """Digest of all digests that a proof needs beside the row's own, from the leaf upwards."""
    return _joined(F.flatten(F.transform(path, lambda step: F.filter(step["run"], lambda _, i: i != step["at"]))))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the true one only if the leaf is unchanged."""

    def up(node: Column, step: Column) -> Column:
        return _joined(F.transform(step["run"], lambda other, i: F.when(i == step["at"], node).otherwise(other)))

    return F.aggregate(path, leaf, up)
