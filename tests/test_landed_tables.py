"""Landed-file jobs over the given tables against Python's own XML and JSON parsers."""

import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from ledgerframe.plans import access, accounts

NS = "{http://www.springframework.org/schema/beans}"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parse_files(files):
    records, posts, bad = [], [], set()
    for f in files:
        text = f["content"][1:] if f["content"].startswith("﻿") else f["content"]
        if f["format"] == "xml":
            try:
                root = ET.fromstring(text.encode("utf-8"))
            except ET.ParseError:
                bad.add(f["file_id"])
                continue
            top = root.find(NS + "bean")
            lst = top.find(f"{NS}constructor-arg/{NS}list")
            beans = list(lst.findall(NS + "bean")) if lst is not None else [top]
            for i, b in enumerate(beans):
                props = {}
                for p in b.findall(NS + "property"):
                    props.setdefault(p.get("name"), p.get("value"))
                records.append((f["file_id"], i, props.get("code"), props.get("name"), f["landed_at"]))
        else:
            try:
                items = json.loads(text)
                if not isinstance(items, list):
                    raise ValueError(text[:20])
            except ValueError:
                bad.add(f["file_id"])
                continue
            for i, o in enumerate(items):
                def num(k):
                    v = o.get(k)
                    return v if isinstance(v, int) and not isinstance(v, bool) else None

                def txt(k):
                    v = o.get(k)
                    return v if isinstance(v, str) else None

                posts.append((f["file_id"], i, num("id"), num("userId"), txt("title"), txt("body"), f["landed_at"]))
    return records, posts, bad


def test_country_lookup_first_match(spark, folder):
    records, _, _ = parse_files(table(folder, "landed_files"))
    first = {}
    for r in sorted(records, key=lambda r: (r[4], r[0], r[1])):
        if r[2] is not None:
            first.setdefault(r[2].lower(), r)
    want = {}
    for r in table(folder, "request_log"):
        m = re.fullmatch(r"/countries/([^/?]+)", r["path"])
        if m:
            hit = first.get(m.group(1).lower())
            want[r["request_id"]] = (m.group(1), hit[2] if hit else None, hit[3] if hit else None, hit is not None)
    got = {r.request_id: (r.requested, r.code, r.name, r.found) for r in access.country_code_lookup(spark, folder).collect()}
    assert got == want


def test_quantile_ranks(spark, folder):
    values = sorted(a["balance"] for a in table(folder, "accounts") if a["balance"] is not None)
    n = len(values)
    for r in accounts.balance_quantiles_approx(spark, folder).collect():
        lo = sum(1 for v in values if v < r.balance)
        hi = sum(1 for v in values if v <= r.balance)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
