"""Lookups as of a moment, and ranks, against plain loops."""

import os
import random

import pytest

from ledgerframe.operators.as_of import lookup_as_of
from ledgerframe.operators.numbering import ranked
from ledgerframe.plans.customers import transfer_parties_as_of


@pytest.fixture
def many_ranges(spark):
    """Small tables are dealt to several tasks as well."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("unique", [False, True])
def test_ranks_across_ranges(spark, many_ranges, unique):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "b", None, ""]), rng.choice([None, *range(150)]), 0) for _ in range(700)]
    got = [tuple(r) for r in ranked(spark.createDataFrame(rows, "g string, v int, part int").repartition(5), "g", ["v"], "ranks", unique).select("g", "v", "rank", "group_rows").collect()]
    want = []
    for g in ("a", "b", None, ""):
        values = sorted((r[1] for r in (set(rows) if unique else rows) if r[0] == g), key=lambda v: (v is not None, v))
        want += [(g, v, i, len(values)) for i, v in enumerate(values)]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_lookup_as_of_with_a_busy_key(spark, many_ranges):
    rng = random.Random(1)
    key = lambda: 7 if rng.random() < 0.5 else rng.randrange(20)
    versions = [(key(), None if rng.random() < 0.05 else rng.randrange(300), seq, f"v{seq}" if seq % 5 else None) for seq in range(600)]
    requests = [(i, None if i % 50 == 0 else key(), rng.randrange(-5, 310)) for i in range(900)]

    def plain(k, at):
        rows = [v for v in versions if v[0] == k and (v[1] is None or v[1] <= at)]
        return max(rows, key=lambda v: v[2])[2:] if rows else None

    asked = spark.createDataFrame(requests, "request_id int, k int, at int")
    got = lookup_as_of(asked, spark.createDataFrame(versions, "k int, at int, seq int, name string"), "k", "at", "seq", ["name"], "as_of_test")
    assert {r.request_id: r.found and tuple(r.found) for r in got.collect()} == {i: plain(k, at) for i, k, at in requests}
    ranges = spark.read.parquet(os.path.dirname(got.inputFiles()[0])).where("k = 7").select("range").distinct().count()
    assert ranges > 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_transfer_parties(spark, data_root, name):
    folder = os.path.join(data_root, name)
    read = lambda table: [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]
    owner = {a["account_id"]: a["customer_id"] for a in read("accounts")}
    holders, changes = {h["customer_id"]: h for h in read("holders")}, {}
    for c in read("holder_updates"):
        changes.setdefault(c["customer_id"], []).append(c)

    def party(account, at):
        customer = owner.get(account)
        known = [c for c in changes.get(customer, []) if c["changed_at"] <= at]
        row = max(known, key=lambda c: c["seq"]) if known else holders.get(customer)
        if customer is None or row is None or row.get("op", "").lower() == "delete":
            return customer, False, None, None
        return customer, True, row["name"], row["is_vip"]

    want = {t["transfer_id"]: (*party(t["src"], t["requested_at"]), *party(t["dst"], t["requested_at"])) for t in read("transfers")}
    got = transfer_parties_as_of(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
