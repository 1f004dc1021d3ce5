import datetime as dt
import random

from ledgerframe.operators.activity import counter_history, login_history, login_sessions

SCHEMA = "event_id bigint, user_key bigint, ts timestamp, seq bigint, action string"
ACTIONS = ["increment", "decrement", "login", "logout", "LOGIN", "Increment", None, "click"]


def made_up_events(n=400, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(hours=rnd.randrange(0, 24 * 5), seconds=rnd.choice([0, 0, 7]))
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), ts, 10_000 - i, rnd.choice(ACTIONS)))
    rows += [rows[5], rows[17], rows[17]]
    rnd.shuffle(rows)
    return rows


def ordered(rows):
    distinct = {r[0]: r for r in rows}.values()
    return sorted(distinct, key=lambda r: (r[1], r[2], r[3]))


def test_counter_history_matches_loop(spark):
    rows = made_up_events()
    want, run = {}, {}
    for e, u, ts, seq, a in ordered(rows):
        if a in ("increment", "decrement"):
            run[u] = run.get(u, 0) + (1 if a == "increment" else -1)
            want[e] = run[u]
    got = {r.event_id: r.counter for r in counter_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want


def test_login_history_and_sessions_match_loop(spark):
    rows = made_up_events()
    state, want, sessions, open_ = {}, {}, {}, {}
    for e, u, ts, seq, a in ordered(rows):
        if a == "login" and not state.get(u, False):
            open_[u] = (e, ts)
        if a == "logout" and state.get(u, False):
            le, lts = open_.pop(u)
            sessions[le] = (u, lts, ts, int((ts - lts).total_seconds()))
        if a in ("login", "logout"):
            state[u] = a == "login"
        want[e] = state.get(u, False)
    for u, (le, lts) in open_.items():
        sessions[le] = (u, lts, None, None)
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r.event_id: r.logged_in for r in login_history(df).collect()} == want
    got = {r.login_event_id: (r.user_key, r.login_ts, r.logout_ts, r.seconds) for r in login_sessions(df).collect()}
    norm = {k: (v[0], v[1].replace(tzinfo=None), v[2].replace(tzinfo=None) if v[2] else None, v[3]) for k, v in sessions.items()}
    assert got == norm
