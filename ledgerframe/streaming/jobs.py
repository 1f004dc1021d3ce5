"""Stateful stream jobs: per-user counters and login state, hourly counts,
access labelling, post ingestion, the holder change feed and transfer replay.

Each ``run_*`` function processes what is available in its source and stops;
calling it again with the same output folder continues from the checkpoint.
Each ``read_*`` function returns the job's current result from its output folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.access import audit_access
from ledgerframe.operators.activity import (
    activity_steps,
    counter_delta,
    day_runs,
    day_summaries,
    link_days,
    login_label,
    login_value,
    sessions_of_days,
)
from ledgerframe.operators.changes import merge_latest
from ledgerframe.operators.ledger import check_ledgers, closing_balances, replay_transfers
from ledgerframe.session import publish
from ledgerframe.sources.keyed import read_keyed
from ledgerframe.sources.landed import parse_post_files, post_records
from ledgerframe.streaming.runner import (
    StreamSource,
    drop_seen,
    latest_per_key,
    read_parts,
    read_stream,
    run_available,
    state_before,
    state_now,
    static_schema,
    write_batch_part,
    write_state,
)

HOLDER_VALUES = ["name", "age", "interest_rate", "balance", "is_vip"]


def _stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    return read_stream(spark, source, static_schema(spark, source))


# Per-user counter ---------------------------------------------------------------

COUNTER_STATE = "user_key bigint, counter bigint"


def _add_to_totals(deltas: DataFrame, folder: str, schema: str, keys: list[str], total: str, bid: int) -> None:
    """Add a micro-batch's sums to the running totals of a state table."""
    before = state_before(deltas.sparkSession, folder, schema, keys, bid)
    same = F.lit(True)
    for k in keys:
        same &= F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}"))
    summed = F.col(f"new.{total}") + F.coalesce(F.col(f"old.{total}"), F.lit(0))
    changed = deltas.alias("new").join(before.alias("old"), same, "left").select(*[f"new.{k}" for k in keys], summed.alias(total))
    write_state(changed, folder, schema, keys, bid)


def run_counter_state(spark: SparkSession, source: StreamSource, out: str) -> None:
    """Per-user counter: +1 per increment, -1 per decrement, redeliveries once.

    Each micro-batch leaves out the events seen before (:func:`drop_seen`), adds the rest to the counters
    of its users, and writes these counters only. Arrival order does not matter.
    """
    def count(batch: DataFrame, bid: int) -> None:
        fresh = drop_seen(batch.select("event_id", "user_key", "action"), f"{out}/seen", bid)
        deltas = fresh.groupBy("user_key").agg(F.sum(counter_delta(F.col("action"))).cast("bigint").alias("counter"))
        _add_to_totals(deltas, f"{out}/state", COUNTER_STATE, ["user_key"], "counter", bid)

    run_available(_stream(spark, source).writeStream.foreachBatch(count), f"{out}/_checkpoint")


def read_counter_state(spark: SparkSession, out: str) -> DataFrame:
    return state_now(spark, f"{out}/state", COUNTER_STATE, ["user_key"])


# Login state ----------------------------------------------------------------------

LOGIN_STATE = "user_key bigint, ts timestamp, seq bigint, v boolean"


def run_login_state(spark: SparkSession, source: StreamSource, out: str) -> None:
    """Latest login or logout per user by (ts, seq); late events count by their ts.

    The state is the maximum (ts, seq, value) per user, which copies and
    arrival order cannot change.
    """
    ev = _stream(spark, source)
    last = F.max(F.when(login_value(F.col("action")).isNotNull(), F.struct("ts", "seq", login_value(F.col("action")).alias("v"))))
    agg = ev.groupBy("user_key").agg(last.alias("_last")).select(
        "user_key", F.col("_last.ts").alias("ts"), F.col("_last.seq").alias("seq"), F.col("_last.v").alias("v")
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_state(df, f"{out}/state", LOGIN_STATE, ["user_key"], bid)
    )
    run_available(writer, f"{out}/_checkpoint")


def read_login_state(spark: SparkSession, out: str) -> DataFrame:
    cur = state_now(spark, f"{out}/state", LOGIN_STATE, ["user_key"])
    logged_in = F.coalesce(F.col("v"), F.lit(False))
    return cur.select("user_key", logged_in.alias("logged_in"), login_label(logged_in).alias("label"))


# Login sessions --------------------------------------------------------------------

_DAYS = "user_key bigint, _day bigint, ends timestamp, delta bigint, converts bigint, leaves boolean"


def run_session_activity(spark: SparkSession, source: StreamSource, out: str) -> None:
    """Keep login sessions, and what users did in them, current while events arrive in any order.

    A micro-batch adds its events to a log and summarises anew the days of users that it touches. Linking a
    user's days, before and after, tells which other days have sessions that now end elsewhere or begin
    otherwise. The sessions that begin on all these days are worked out again and replace the former ones in
    the sessions table; it is partitioned by day, and other partitions stay as they are. Copies of an event
    fall on the same day of the same user, so the log of that day is enough to tell them. A replayed batch
    does the same again.
    """
    cell = ["user_key", "_day"]

    def revise(batch: DataFrame, bid: int) -> None:
        # In order of days, so that a late event reads few of the log's row groups.
        write_batch_part(activity_steps(batch).repartitionByRange("_day", "user_key").sortWithinPartitions("_day"), f"{out}/events", bid)
        log = spark.read.parquet(f"{out}/events").where(F.col("_batch") <= bid).drop("_batch")
        new = spark.read.parquet(f"{out}/events/_batch={bid}").select(*cell).distinct()

        def runs_of(cells: DataFrame) -> DataFrame:
            first, last = cells.agg(F.min("_day"), F.max("_day")).first()
            return day_runs(log.where(F.col("_day").between(first, last)).join(cells, cell, "left_semi"))

        runs = publish(runs_of(new), "session_runs")
        write_state(day_summaries(runs), f"{out}/days", _DAYS, cell, bid)
        users = new.select("user_key").distinct()
        before, after = (
            link_days(state_before(spark, f"{out}/days", _DAYS, cell, b).join(users, "user_key", "left_semi")) for b in (bid, bid + 1)
        )
        revised = after.subtract(before).select(*cell).union(new).distinct()
        links = publish(after.join(revised, cell, "left_semi"), "session_links")
        runs = runs.unionByName(runs_of(links.select(*cell).join(new, cell, "left_anti")))

        # A user's day without a session keeps a row without a login, so that its partition is replaced too.
        sessions = links.select(*cell).join(sessions_of_days(runs, links), cell, "left")
        stored = read_keyed(spark, f"{out}/sessions")
        if stored is not None:
            days = [r[0] for r in links.select("_day").distinct().collect()]
            others = stored.withColumn("_day", F.col("_day").cast("bigint")).where(F.col("_day").isin(days))
            sessions = sessions.unionByName(others.join(links, cell, "left_anti"))
        sessions = publish(sessions, "session_parts").hint("rebalance", "_day")
        sessions.write.partitionBy("_day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{out}/sessions")

    run_available(_stream(spark, source).writeStream.foreachBatch(revise), f"{out}/_checkpoint")


def read_session_activity(spark: SparkSession, out: str) -> DataFrame:
    columns = "user_key bigint, login_event_id bigint, login_ts timestamp, logout_ts timestamp, counter_change bigint, n_conversions bigint"
    table = read_keyed(spark, f"{out}/sessions")
    if table is None:
        return spark.createDataFrame([], columns)
    return table.where(F.col("login_event_id").isNotNull()).drop("_day")


# Hourly action counts -------------------------------------------------------------

HOURLY_COUNTS = "hour_start timestamp, action string, n bigint"


def run_hourly_counts(spark: SparkSession, source: StreamSource, out: str) -> None:
    """Distinct events per one-hour event-time window and action.

    No watermark: an event days late still updates its window. That takes a count for each window and
    action, and one bit for each event id (:func:`drop_seen`).
    """
    def count(batch: DataFrame, bid: int) -> None:
        fresh = drop_seen(batch.select("event_id", "ts", "action"), f"{out}/seen", bid)
        deltas = fresh.groupBy(F.window("ts", "1 hour").start.alias("hour_start"), "action").agg(F.count(F.lit(1)).alias("n"))
        _add_to_totals(deltas, f"{out}/state", HOURLY_COUNTS, ["hour_start", "action"], "n", bid)

    run_available(_stream(spark, source).writeStream.foreachBatch(count), f"{out}/_checkpoint")


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    return state_now(spark, f"{out}/state", HOURLY_COUNTS, ["hour_start", "action"])


# Access labels ---------------------------------------------------------------------

def run_access_audit(spark: SparkSession, source: StreamSource, user_roles: DataFrame, out: str) -> None:
    """Label requests as they arrive and append them to a Parquet table.

    The roles are a static table joined to each micro-batch; the file sink's
    commit log makes each request appear once across restarts.
    """
    log = _stream(spark, source).select("request_id", "path", "header")
    labelled = audit_access(log, user_roles).select("request_id", "username", "decision")
    run_available(labelled.writeStream.format("parquet").outputMode("append"), f"{out}/_checkpoint", f"{out}/table")


def read_access_audit(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{out}/table")
    except AnalysisException:
        return spark.createDataFrame([], "request_id bigint, username string, decision string")


# Post ingestion --------------------------------------------------------------------

def run_posts_ingest(spark: SparkSession, source: StreamSource, out: str) -> None:
    """Ingest landed JSON post files: rows to the posts table, invalid files to the quarantine."""
    files = _stream(spark, source).where(F.col("format") == "json")

    def ingest(batch: DataFrame, bid: int) -> None:
        parsed = parse_post_files(batch).drop("content").persist()
        write_batch_part(post_records(parsed), f"{out}/posts", bid)
        bad = parsed.where(~F.col("_valid")).select("file_id", "path", "format", "landed_at")
        write_batch_part(bad, f"{out}/quarantine", bid)
        parsed.unpersist()

    run_available(files.writeStream.foreachBatch(ingest), f"{out}/_checkpoint")


def read_posts(spark: SparkSession, out: str) -> DataFrame:
    schema = "file_id bigint, pos int, id bigint, user_id bigint, title string, body string"
    return read_parts(spark, f"{out}/posts", schema).drop("_batch")


# Holder change feed ----------------------------------------------------------------

_CHANGE_SCHEMA = (
    "customer_id bigint, _seq bigint, _deleted boolean, name string, age int, "
    "interest_rate decimal(7,4), balance decimal(18,2), is_vip string"
)


def run_holder_changes(spark: SparkSession, source: StreamSource, holders: DataFrame, out: str) -> None:
    """Merge the change feed into the holder table as changes arrive.

    The state store keeps the highest-seq change per customer (deletes
    included, as tombstones), so a change that arrives after a higher seq of
    the same customer, or arrives twice, cannot override it. Each micro-batch
    writes only the customers whose latest change moved, as one partition of
    the table's change log; the snapshot is the starting table merged with the
    latest change per customer (:func:`read_holder_snapshot`). A replayed batch
    rewrites its own partition.
    """
    changes = _stream(spark, source)
    payload = F.struct(
        F.col("seq").alias("_seq"),
        (F.lower(F.col("op")) == "delete").alias("_deleted"),
        *[F.col(v) for v in HOLDER_VALUES],
    )
    latest = changes.groupBy("customer_id").agg(F.max_by(payload, F.col("seq")).alias("_c")).select("customer_id", "_c.*")
    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_state(df, f"{out}/changes", _CHANGE_SCHEMA, ["customer_id"], bid)
    )
    run_available(writer, f"{out}/_checkpoint")


def read_holder_snapshot(spark: SparkSession, out: str, holders: DataFrame) -> DataFrame:
    """The holder table with every change merged so far: one row per surviving customer."""
    latest = state_now(spark, f"{out}/changes", _CHANGE_SCHEMA, ["customer_id"])
    base = holders.select("customer_id", *HOLDER_VALUES).withColumn("last_seq", F.lit(None).cast("bigint"))
    return merge_latest(base, latest, "customer_id", HOLDER_VALUES).select("customer_id", *HOLDER_VALUES, "last_seq")


# Transfer replay -------------------------------------------------------------------

def run_transfer_replay(spark: SparkSession, source: StreamSource, accounts: DataFrame, out: str) -> None:
    """Keep closing balances current as transfers arrive, in seq order per ledger.

    State lives in three tables under ``out``, each written per micro-batch: the
    log of distinct transfers, the closing balances of the ledgers a batch
    replayed, and each such ledger's last applied seq. For a ledger whose new
    transfers all come after its last applied seq, the batch continues from the
    stored balances with only the new transfers. A ledger that receives a
    transfer at or below its last applied seq (a late arrival or a redelivery)
    is replayed from its opening balances over its whole log, so the late
    transfer takes its place in order and later outcomes are revised. A
    replayed batch rewrites exactly its own partitions and reads only earlier
    ones, so a restart never applies a transfer twice.
    """
    bal_schema = "account_id bigint, ledger bigint, closing_balance decimal(18,2)"
    led_schema = "ledger bigint, last_seq bigint"

    def apply(batch: DataFrame, bid: int) -> None:
        write_batch_part(batch.dropDuplicates(["transfer_id"]), f"{out}/log", bid)
        new = spark.read.parquet(f"{out}/log/_batch={bid}")
        touched = None
        if bid == 0:
            # No earlier state: every ledger starts from its opening balances.
            acc_in, tr = accounts.select("account_id", "ledger", "balance"), new
        else:
            earlier = F.col("_batch") < bid
            applied = latest_per_key(
                read_parts(spark, f"{out}/ledgers", led_schema).where(earlier), ["ledger"], ["last_seq"]
            )
            touched = (
                new.groupBy("ledger").agg(F.min("seq").alias("_first"))
                .join(applied, "ledger", "left")
                .select("ledger", F.coalesce(F.col("_first") <= F.col("last_seq"), F.lit(False)).alias("_late"))
                .persist()
            )
            late = touched.where("_late").select("ledger")
            onward = touched.where("NOT _late").select("ledger")
            current = latest_per_key(
                read_parts(spark, f"{out}/balances", bal_schema).where(earlier), ["account_id"], ["closing_balance"]
            )
            acc_onward = (
                accounts.join(onward, "ledger", "left_semi")
                .join(current, "account_id", "left")
                .select("account_id", "ledger", F.coalesce("closing_balance", "balance").alias("balance"))
            )
            acc_late = accounts.join(late, "ledger", "left_semi").select("account_id", "ledger", "balance")
            history = spark.read.parquet(f"{out}/log").where(F.col("_batch") <= bid).drop("_batch")
            acc_in = acc_onward.unionByName(acc_late)
            tr = new.join(onward, "ledger", "left_semi").unionByName(history.join(late, "ledger", "left_semi"))
        replayed = replay_transfers(acc_in, tr).persist()
        check_ledgers(replayed, accounts)
        write_batch_part(closing_balances(replayed).drop("opening_balance"), f"{out}/balances", bid)
        last = replayed.where(F.col("kind") == "transfer").groupBy("ledger").agg(F.max("seq").alias("last_seq"))
        write_batch_part(last, f"{out}/ledgers", bid)
        replayed.unpersist()
        if touched is not None:
            touched.unpersist()

    run_available(_stream(spark, source).writeStream.foreachBatch(apply), f"{out}/_checkpoint")


def read_transfer_balances(spark: SparkSession, out: str, accounts: DataFrame) -> DataFrame:
    schema = "account_id bigint, ledger bigint, closing_balance decimal(18,2)"
    cur = latest_per_key(read_parts(spark, f"{out}/balances", schema), ["account_id"], ["closing_balance"])
    a = accounts.select("account_id", "ledger", F.col("balance").alias("opening_balance"))
    j = a.join(cur, "account_id", "left")
    # A balance never turns NULL, so a NULL closing balance means "not replayed yet"
    # or "NULL from the start"; both keep the opening balance.
    return j.select(
        "account_id",
        "ledger",
        "opening_balance",
        F.coalesce(F.col("closing_balance"), F.col("opening_balance")).alias("closing_balance"),
    )
