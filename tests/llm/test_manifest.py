"""The Merkle manifest against a plain tree over lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerframe.llm.manifest import fold, prove_rows, row_digest, siblings_digest

SCHEMA = "doc_id long, source string, text string, path string, inner int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf its runs of neighbours with its own place in them."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i // 16 * 16 : i // 16 * 16 + 16], i % 16))
        level, at = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row[:3]))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(leaves, *plain_tree([leaf for *_, leaf in leaves])) for leaves in (sorted(groups[s]) for s in names)]
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    for (leaves, subroot, paths), top in zip(trees, tops):
        for (known, doc_id, leaf), path in zip(leaves, paths):
            beside = [h for run, at in path + top for i, h in enumerate(run) if i != at]
            yield doc_id if known else None, leaf, subroot, root, digest(*beside)


def made_rows(sizes):
    rows = [(1000 * g + i, source, f"text {i}", "p", i) for g, (source, n) in enumerate(sizes.items()) for i in range(n)]
    return [*rows, (None, "b", None, None, None), (3, "b", "", None, None), (3, "b", "", None, None)]


def prove(df):
    return prove_rows(df, row_digest(F.col("doc_id"), F.col("source"), F.col("text")), "doc_id", "source")


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 16, "a": 17, "é": 256, "z": 257, "b": 4500}, {f"s{i}": 2 for i in range(300)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = made_rows(sizes)
    proven = prove(spark.createDataFrame(rows, SCHEMA))
    got = proven.select("row.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path"))).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_manifest(rows)))
    whole, changed = fold(F.col("leaf"), F.col("path")), fold(F.sha2("leaf", 256), F.col("path"))
    assert proven.where((whole != F.col("root")) | (changed == F.col("root"))).isEmpty()


def test_manifest_of_nothing(spark):
    assert prove(spark.createDataFrame([], SCHEMA)).isEmpty()
