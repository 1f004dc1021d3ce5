"""Stream jobs over a folder of tables: each table file is read as a file stream.

Every call processes the whole table into a fresh output folder under the
session's work folder and returns the job's final result. The ``run_*`` and
``read_*`` functions in :mod:`ledgerframe.streaming.jobs` run the same jobs
against a landing folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.session import new_path, read_table
from ledgerframe.streaming import jobs
from ledgerframe.streaming.runner import StreamSource


def counter_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-user counter over the app event stream."""
    out = new_path(spark, "counter_state")
    jobs.run_counter_state(spark, StreamSource.for_table(tables_dir, "ui_events"), out)
    return jobs.read_counter_state(spark, out)


COUNTER_STATE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_key, action FROM ui_events)
SELECT user_key, CAST(sum(CASE WHEN action = 'increment' THEN 1 WHEN action = 'decrement' THEN -1 ELSE 0 END) AS BIGINT) AS counter
FROM e GROUP BY user_key
"""


def login_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final login state and greeting per user over the app event stream."""
    out = new_path(spark, "login_state")
    jobs.run_login_state(spark, StreamSource.for_table(tables_dir, "ui_events"), out)
    return jobs.read_login_state(spark, out)


LOGIN_STATE_SQL = """
WITH l AS (SELECT user_key, arg_max(action = 'login', (ts, seq)) AS v FROM ui_events
           WHERE action IN ('login', 'logout') GROUP BY user_key),
u AS (SELECT DISTINCT user_key FROM ui_events)
SELECT u.user_key, COALESCE(l.v, false) AS logged_in,
       CASE WHEN COALESCE(l.v, false) THEN 'Welcome back' ELSE 'Please sign up.' END AS label
FROM u LEFT JOIN l ON u.user_key = l.user_key
"""


def session_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login session with the counter changes and conversions in it, over the app event stream."""
    out = new_path(spark, "session_activity")
    jobs.run_session_activity(spark, StreamSource.for_table(tables_dir, "ui_events"), out)
    return jobs.read_session_activity(spark, out)


SESSION_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_key, ts, seq, action FROM ui_events),
s AS (SELECT *, COALESCE(last(CASE WHEN action = 'login' THEN true WHEN action = 'logout' THEN false END IGNORE NULLS)
                 OVER (PARTITION BY user_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS was_in FROM e),
n AS (SELECT *, count(*) FILTER (WHERE action = 'login' AND NOT was_in)
                 OVER (PARTITION BY user_key ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT user_key,
       max(event_id) FILTER (WHERE action = 'login' AND NOT was_in) AS login_event_id,
       max(ts) FILTER (WHERE action = 'login' AND NOT was_in) AS login_ts,
       max(ts) FILTER (WHERE action = 'logout' AND was_in) AS logout_ts,
       count(*) FILTER (WHERE action = 'increment' AND was_in) - count(*) FILTER (WHERE action = 'decrement' AND was_in) AS counter_change,
       count(*) FILTER (WHERE action = 'convert' AND was_in) AS n_conversions
FROM n WHERE session > 0 GROUP BY user_key, session
"""


def hourly_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct app events per UTC hour and action, late events included."""
    out = new_path(spark, "hourly_actions")
    jobs.run_hourly_counts(spark, StreamSource.for_table(tables_dir, "ui_events"), out)
    return jobs.read_hourly_counts(spark, out)


HOURLY_ACTION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, action FROM ui_events)
SELECT date_trunc('hour', ts) AS hour_start, action, count(*) AS n FROM e GROUP BY 1, 2
"""


def access_audit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access decisions of the request log processed as a stream."""
    out = new_path(spark, "access_audit_stream")
    roles = read_table(spark, tables_dir, "user_roles")
    jobs.run_access_audit(spark, StreamSource.for_table(tables_dir, "request_log"), roles, out)
    return jobs.read_access_audit(spark, out)


def posts_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the landed JSON files ingested as a stream of landed files."""
    out = new_path(spark, "posts_stream")
    jobs.run_posts_ingest(spark, StreamSource.for_table(tables_dir, "landed_files"), out)
    return jobs.read_posts(spark, out)


def holder_change_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holder snapshot after the change feed is applied as a stream."""
    out = new_path(spark, "holder_stream")
    holders = read_table(spark, tables_dir, "holders")
    jobs.run_holder_changes(spark, StreamSource.for_table(tables_dir, "holder_updates"), holders, out)
    return jobs.read_holder_snapshot(spark, out, holders)


def transfer_stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balances after the transfers are applied as a stream."""
    out = new_path(spark, "transfer_stream")
    accounts = read_table(spark, tables_dir, "accounts")
    jobs.run_transfer_replay(spark, StreamSource.for_table(tables_dir, "transfers"), accounts, out)
    return jobs.read_transfer_balances(spark, out, accounts)
