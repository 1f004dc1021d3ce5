"""Jobs over the given tables against their DuckDB SQL, and laws of the jobs without SQL."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from ledgerframe.plans import access, accounts, activity, employees, holders, loans, squads, streams

TABLES = [
    "holders", "holder_updates", "accounts", "transfers", "loans", "employees", "countries",
    "landed_files", "request_log", "user_roles", "ui_events", "squads",
]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_ledger_money_law(spark, tables):
    folder, _ = tables
    rows = accounts.ledger_money_check(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.closing_total == r.opening_total - r.debited_only_total - r.null_credit_total


def test_replay_outcomes_cover_each_transfer_once(spark, tables):
    folder, con = tables
    got = accounts.transfer_replay_outcomes(spark, folder).collect()
    assert len(got) == len({r.transfer_id for r in got})
    assert len(got) == con.execute("SELECT count(DISTINCT transfer_id) FROM transfers").fetchone()[0]


def test_approximate_counts_within_five_percent(spark, tables):
    folder, con = tables
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT user_key) FROM ui_events GROUP BY 1").fetchall())
    got = {r.day_utc: r.active for r in activity.daily_active_keys_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_daily_users_within_five_percent(spark, tables):
    folder, _ = tables
    parsed = access.auth_header_parse(spark, folder).where("status = 'parsed'").select("request_id", "username")
    log = spark.read.parquet(f"{folder}/request_log.parquet").select("request_id", "ts")
    rows = parsed.join(log, "request_id").collect()
    days = {}
    for r in rows:
        days.setdefault(r.ts.date(), set()).add(r.username)
    got = {r.day_utc: r.users for r in access.daily_users_approx(spark, folder).collect()}
    assert set(got) == set(days)
    assert all(abs(got[d] - len(u)) <= 0.05 * len(u) for d, u in days.items())


def sequential_replay(folder):
    """The replay as a plain loop over all distinct transfers in seq order."""
    import pyarrow.parquet as pq

    acc = pq.read_table(f"{folder}/accounts.parquet").to_pylist()
    tr = pq.read_table(f"{folder}/transfers.parquet").to_pylist()
    bal = {a["account_id"]: a["balance"] for a in acc}
    led = {a["account_id"]: a["ledger"] for a in acc}
    seen, out = set(), {}
    for t in sorted(tr, key=lambda t: t["seq"]):
        if t["transfer_id"] in seen:
            continue
        seen.add(t["transfer_id"])
        s, d, a = t["src"], t["dst"], t["amount"]
        s_ok = s in bal and led[s] == t["ledger"]
        d_ok = d in bal and led[d] == t["ledger"]
        if not s_ok:
            status = "unknown_source"
        elif a is None or bal[s] is None or bal[s] < a:
            status = "insufficient"
        else:
            bal[s] -= a
            if d_ok:
                if bal[d] is not None:
                    bal[d] += a
                status = "applied"
            else:
                status = "debited_only"
        out[t["transfer_id"]] = (status, bal[s] if s_ok else None, bal[d] if d_ok else None, t)
    return out, bal


def test_replay_jobs_match_sequential_loop(spark, tables):
    folder, _ = tables
    out, bal = sequential_replay(folder)
    got = {r.transfer_id: (r.status, r.src_balance, r.dst_balance) for r in accounts.transfer_replay_outcomes(spark, folder).collect()}
    assert got == {k: v[:3] for k, v in out.items()}
    closing = {r.account_id: r.closing_balance for r in accounts.transfer_replay_balances(spark, folder).collect()}
    assert closing == bal
    streamed = {r.account_id: r.closing_balance for r in streams.transfer_stream_replay(spark, folder).collect()}
    assert streamed == bal
    refused = {}
    for status, _, _, t in out.values():
        if status == "insufficient":
            n, total = refused.get(t["src"], (0, None))
            amt = t["amount"]
            refused[t["src"]] = (n + 1, total if amt is None else (total or 0) + amt)
    got_refused = {r.account_id: (r.n_refused, r.refused_total) for r in accounts.transfer_refusals_by_account(spark, folder).collect()}
    assert got_refused == refused
    red = {r.account_id: r.closing_balance for r in accounts.overdrawn_accounts(spark, folder).collect()}
    assert red == {a: b for a, b in bal.items() if b is not None and b < 0}


def parse_header(h):
    """Basic credentials read with the standard library: (status, user)."""
    import base64
    import re

    if h is None or not h.startswith("Basic "):
        return "missing_or_invalid", None
    rest = h[6:]
    bare = rest.rstrip("=")
    if not re.fullmatch(r"[A-Za-z0-9+/]*", bare) or len(bare) % 4 == 1 or len(rest) - len(bare) not in (0, -len(bare) % 4):
        return "bad_encoding", None
    text = base64.b64decode(bare + "=" * (-len(bare) % 4)).decode("utf-8", "replace")
    if ":" not in text:
        return "bad_format", None
    return "parsed", text.split(":", 1)[0]


def test_access_jobs_match_standard_library(spark, tables):
    import pyarrow.parquet as pq

    folder, _ = tables
    roles = {u["username"]: u["roles"] for u in pq.read_table(f"{folder}/user_roles.parquet").to_pylist()}
    parsed, audit, daily, per_user = {}, {}, Counter(), {}
    for r in pq.read_table(f"{folder}/request_log.parquet").to_pylist():
        status, user = parse_header(r["header"])
        if status != "parsed" or user not in roles:
            decision = "unauthenticated"
        elif r["path"].split("?", 1)[0] == "/countries":
            decision = "allowed" if roles[user] and "USER" in roles[user] else "forbidden"
        else:
            decision = "allowed"
        parsed[r["request_id"]] = (status, user)
        audit[r["request_id"]] = (user, decision)
        day = r["ts"].astimezone(dt.timezone.utc).date()
        daily[(day, decision)] += 1
        if status == "parsed":
            n, ok = per_user.get((day, user), (0, 0))
            per_user[(day, user)] = (n + 1, ok + (decision == "allowed"))
    assert {r.request_id: (r.status, r.username) for r in access.auth_header_parse(spark, folder).collect()} == parsed
    assert {r.request_id: (r.username, r.decision) for r in access.access_audit(spark, folder).collect()} == audit
    assert {r.request_id: (r.username, r.decision) for r in streams.access_audit_stream(spark, folder).collect()} == audit
    assert {(r.day_utc, r.decision): r.n for r in access.access_decisions_daily(spark, folder).collect()} == dict(daily)
    got = {(r.day_utc, r.username): (r.n, r.n_allowed) for r in access.requests_per_user_daily(spark, folder).collect()}
    assert got == per_user


def test_split_replay_job_matches_sequential_loop(spark, tables):
    folder, _ = tables
    out, bal = sequential_replay(folder)
    spark.conf.set("ledgerframe.replay.chunkSize", "40")
    try:
        got = {r.transfer_id: (r.status, r.src_balance, r.dst_balance) for r in accounts.transfer_replay_outcomes(spark, folder).collect()}
        closing = {r.account_id: r.closing_balance for r in accounts.transfer_replay_balances(spark, folder).collect()}
    finally:
        spark.conf.unset("ledgerframe.replay.chunkSize")
    assert got == {k: v[:3] for k, v in out.items()}
    assert closing == bal
