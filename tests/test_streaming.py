"""Stream jobs stopped and restarted between arrivals give the batch result."""

import datetime as dt
import random
from decimal import Decimal

from ledgerframe.operators.changes import merge_changes
from ledgerframe.operators.ledger import closing_balances, replay_transfers
from ledgerframe.streaming import jobs, runner
from ledgerframe.streaming.runner import StreamSource

EVENTS = "event_id bigint, user_key bigint, ts timestamp, seq bigint, action string"


def land(spark, rows, schema, folder, parts):
    """Write rows as ``parts`` Parquet files into ``folder`` in arrival order."""
    step = max(1, len(rows) // parts)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], schema).coalesce(1).write.mode("append").parquet(folder)


def made_up_events(n=300, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rnd.choice([1, 2, 3, 4]), base + dt.timedelta(minutes=rnd.randrange(0, 5000)), 100_000 - i,
             rnd.choice(["increment", "decrement", "login", "logout", "LOGIN", None])) for i in range(n)]
    rows += [rows[3], rows[50], rows[200]]
    return rows


def test_counter_login_and_hourly_survive_restart(spark, tmp_path):
    rows = made_up_events()
    src = str(tmp_path / "events")
    out_c, out_l, out_h = (str(tmp_path / p) for p in ("counter", "login", "hourly"))
    source = StreamSource(src, "*.parquet", max_files_per_trigger=1)
    land(spark, rows[:150], EVENTS, src, 3)
    jobs.run_counter_state(spark, source, out_c)
    jobs.run_login_state(spark, source, out_l)
    jobs.run_hourly_counts(spark, source, out_h)
    land(spark, rows[150:], EVENTS, src, 3)
    jobs.run_counter_state(spark, source, out_c)
    jobs.run_login_state(spark, source, out_l)
    jobs.run_hourly_counts(spark, source, out_h)

    distinct = {r[0]: r for r in rows}.values()
    counter, last = {}, {}
    for e, u, ts, seq, a in distinct:
        counter[u] = counter.get(u, 0) + (1 if a == "increment" else -1 if a == "decrement" else 0)
        if a in ("login", "logout") and (u not in last or (ts, seq) > last[u][0]):
            last[u] = ((ts, seq), a == "login")
    assert {r.user_key: r.counter for r in jobs.read_counter_state(spark, out_c).collect()} == counter
    assert {r.user_key: r.logged_in for r in jobs.read_login_state(spark, out_l).collect()} == {
        u: last.get(u, (None, False))[1] for u in counter
    }
    hours = {}
    for e, u, ts, seq, a in distinct:
        h = ts.replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
        hours[(h, a)] = hours.get((h, a), 0) + 1
    assert {(r.hour_start, r.action): r.n for r in jobs.read_hourly_counts(spark, out_h).collect()} == hours


def test_holder_changes_out_of_order_across_restart(spark, tmp_path):
    holders = spark.createDataFrame(
        [(1, "A", 30, Decimal("5.0000"), Decimal("1.00"), "N"), (2, "B", 70, None, None, None)],
        "customer_id bigint, name string, age int, interest_rate decimal(7,4), balance decimal(18,2), is_vip string",
    )
    schema = ("change_id bigint, customer_id bigint, seq bigint, op string, name string, age int, "
              "interest_rate decimal(7,4), balance decimal(18,2), is_vip string")
    changes = [
        (1, 1, 20, "upsert", "A2", 31, None, Decimal("2.00"), "Y"),
        (2, 3, 5, "upsert", "C", 40, None, None, "N"),
        (3, 2, 30, "delete", None, None, None, None, None),
        (4, 1, 10, "UPSERT", "A-old", 1, None, None, None),
        (5, 2, 25, "upsert", "B-old", 1, None, None, None),
        (2, 3, 5, "upsert", "C", 40, None, None, "N"),
        (6, 9, 7, "delete", None, None, None, None, None),
    ]
    src = str(tmp_path / "changes")
    out = str(tmp_path / "holders")
    source = StreamSource(src, "*.parquet", max_files_per_trigger=1)
    land(spark, changes[:3], schema, src, 3)
    jobs.run_holder_changes(spark, source, holders, out)
    land(spark, changes[3:], schema, src, 4)
    jobs.run_holder_changes(spark, source, holders, out)
    got = sorted(tuple(r) for r in jobs.read_holder_snapshot(spark, out, holders).collect())
    values = ["name", "age", "interest_rate", "balance", "is_vip"]
    want = sorted(tuple(r) for r in merge_changes(holders, spark.createDataFrame(changes, schema), "customer_id", values)
                  .select("customer_id", *values, "last_seq").collect())
    assert got == want
    assert [r[0] for r in got] == [1, 3]


def test_transfer_stream_late_seq_takes_its_place(spark, tmp_path):
    acc = spark.createDataFrame([(1, 0, Decimal("100")), (2, 0, Decimal("0")), (3, 1, Decimal("5"))],
                                "account_id bigint, ledger bigint, balance decimal(18,2)")
    schema = "transfer_id bigint, ledger bigint, seq bigint, src bigint, dst bigint, amount decimal(18,2)"
    tr = [
        (2, 0, 20, 1, 2, Decimal("80")),
        (3, 1, 5, 3, 3, Decimal("1")),
        (1, 0, 10, 1, 2, Decimal("50")),
        (2, 0, 20, 1, 2, Decimal("80")),
        (4, 0, 30, 2, 1, Decimal("40")),
    ]
    src = str(tmp_path / "transfers")
    out = str(tmp_path / "balances")
    source = StreamSource(src, "*.parquet", max_files_per_trigger=1)
    land(spark, tr[:2], schema, src, 2)
    jobs.run_transfer_replay(spark, source, acc, out)
    land(spark, tr[2:], schema, src, 3)
    jobs.run_transfer_replay(spark, source, acc, out)
    got = {r.account_id: r.closing_balance for r in jobs.read_transfer_balances(spark, out, acc).collect()}
    want = {r.account_id: r.closing_balance for r in closing_balances(replay_transfers(acc, spark.createDataFrame(tr, schema))).collect()}
    assert got == want == {1: Decimal("90"), 2: Decimal("10"), 3: Decimal("5")}


def test_transfer_stream_continues_and_revises(spark, tmp_path):
    acc = spark.createDataFrame(
        [(1, 0, Decimal("100")), (2, 0, Decimal("0")), (3, 1, Decimal("50")), (4, 1, None), (5, 2, Decimal("7"))],
        "account_id bigint, ledger bigint, balance decimal(18,2)",
    )
    schema = "transfer_id bigint, ledger bigint, seq bigint, src bigint, dst bigint, amount decimal(18,2)"
    tr = [
        (1, 0, 10, 1, 2, Decimal("60")),
        (2, 1, 11, 3, 4, Decimal("20")),
        (3, 0, 12, 1, 2, Decimal("60")),
        (4, 1, 13, 3, 9, Decimal("20")),
        (5, 0, 14, 2, 1, Decimal("10")),
        (3, 0, 12, 1, 2, Decimal("60")),
        (6, 1, 9, 3, 3, Decimal("50")),
        (7, 0, 8, 2, 1, Decimal("5")),
        (8, 1, 20, 3, 4, Decimal("10")),
    ]
    src = str(tmp_path / "transfers")
    out = str(tmp_path / "balances")
    source = StreamSource(src, "*.parquet", max_files_per_trigger=1)
    all_tr = spark.createDataFrame(tr, schema)
    for i in range(0, len(tr), 2):
        land(spark, tr[i:i + 2], schema, src, 1)
        jobs.run_transfer_replay(spark, source, acc, out)
        seen = spark.createDataFrame(tr[: i + 2], schema)
        got = {r.account_id: r.closing_balance for r in jobs.read_transfer_balances(spark, out, acc).collect()}
        want = {r.account_id: r.closing_balance for r in closing_balances(replay_transfers(acc, seen)).collect()}
        assert got == want
    final = {r.account_id: r.closing_balance for r in closing_balances(replay_transfers(acc, all_tr)).collect()}
    assert got == final


def test_state_tables_stay_exact_without_their_oldest_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "WHOLE_EVERY", 2)
    folder, schema, want = str(tmp_path / "state"), "user_key bigint, counter bigint", {}
    assert runner.state_now(spark, folder, schema, ["user_key"]).count() == 0
    for bid, rows in enumerate([{1: 5, 2: 1, None: 4}, {1: 7}, {3: 2}, {2: 9, None: 8}, {3: None}]):
        runner.write_state(spark.createDataFrame(list(rows.items()), schema), folder, schema, ["user_key"], bid)
        want |= rows
        assert dict(runner.state_now(spark, folder, schema, ["user_key"]).collect()) == want
    assert dict(spark.read.parquet(f"{folder}/_batch=4").collect()) == want


def test_a_table_in_part_files_streams_like_one_file(spark, data_root, tmp_path):
    from ledgerframe.streaming.runner import StreamSource, read_stream, static_schema

    table = spark.read.parquet(f"{data_root}/sf0.001/ui_events.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/ui_events.parquet")
    for place in (f"{data_root}/sf0.001", str(tmp_path)):
        source = StreamSource.for_table(place, "ui_events")
        query = read_stream(spark, source, static_schema(spark, source)).writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("part_files").count() == table.count()


def test_seen_ids_take_less_state_than_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "WHOLE_EVERY", 2)
    folder, seen, ids = str(tmp_path / "seen"), set(), [-40_000, -1, 0, 1, 32_768, 32_769, 2**40]
    for bid, part in enumerate([ids[:4] + list(range(100, 3000)), ids[2:] + [5, 5, 2999], ids + [3000], [7, 5, -1], [7, 8]]):
        batch = spark.createDataFrame([(i, "x") for i in part], "event_id bigint, other string")
        for _ in range(2):  # a replayed batch gets the same rows
            fresh = [r.event_id for r in runner.drop_seen(batch, folder, bid).collect()]
            assert sorted(fresh) == sorted(set(part) - seen)
        seen |= set(part)
    assert runner.state_now(spark, folder, "slot bigint, bits binary", ["slot"]).count() == 5


def test_session_activity_equals_a_loop_for_late_events_and_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "WHOLE_EVERY", 2)
    rnd = random.Random(8)
    base = dt.datetime(2026, 1, 1)
    actions = ["increment", "decrement", "convert", "login", "logout", "LOGIN", None]
    events = [(i, rnd.choice([1, 1, 1, 2, 3]), base + dt.timedelta(hours=rnd.randrange(0, 240)), 1000 - i, rnd.choice(actions)) for i in range(160)]
    events += [events[3], events[70]]
    want = {}
    for user in (1, 2, 3):
        session = None
        for e, _, ts, _, action in sorted({r for r in events if r[1] == user}, key=lambda r: (r[2], r[3])):
            if session is None and action == "login":
                session = want[e] = [user, ts, None, 0, 0]
            elif session is not None and action == "logout":
                session[2], session = ts, None
            elif session is not None:
                session[3] += {"increment": 1, "decrement": -1}.get(action, 0)
                session[4] += action == "convert"
    source, out = StreamSource(str(tmp_path / "events"), max_files_per_trigger=1), str(tmp_path / "sessions")
    for part in (events[:100], events[100:150], events[150:]):  # each run goes on where the last one stopped
        land(spark, part, EVENTS, source.folder, 1)
        jobs.run_session_activity(spark, source, out)
    got = jobs.read_session_activity(spark, out).collect()
    assert len(got) == len(want)
    assert {r.login_event_id: [r.user_key, r.login_ts, r.logout_ts, r.counter_change, r.n_conversions] for r in got} == want
