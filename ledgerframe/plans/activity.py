"""App event jobs: counter and login histories, sessions, conversions and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import distinct_estimate, utc_day
from ledgerframe.operators import activity
from ledgerframe.operators.measures import convert_currency
from ledgerframe.session import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ui_events")


def counter_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's counter after every increment or decrement, in (ts, seq) order."""
    return activity.counter_history(_events(spark, tables_dir))


COUNTER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_key, ts, seq, action FROM ui_events WHERE action IN ('increment', 'decrement'))
SELECT event_id, user_key, ts, seq,
       sum(CASE WHEN action = 'increment' THEN 1 ELSE -1 END) OVER (PARTITION BY user_key ORDER BY ts, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS counter
FROM e
"""


def login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's login state right after every one of their events."""
    return activity.login_history(_events(spark, tables_dir))


LOGIN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_key, ts, seq, action FROM ui_events)
SELECT event_id, user_key,
       COALESCE(last(CASE WHEN action = 'login' THEN true WHEN action = 'logout' THEN false END IGNORE NULLS)
           OVER (PARTITION BY user_key ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS logged_in
FROM e
"""


def login_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions from a login while logged out to the next logout, with their length in seconds."""
    return activity.login_sessions(_events(spark, tables_dir))


LOGIN_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_key, ts, seq, action FROM ui_events WHERE action IN ('login', 'logout')),
s AS (SELECT *, action = 'login' AS v,
             COALESCE(last(action = 'login' IGNORE NULLS) OVER (PARTITION BY user_key ORDER BY ts, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS before FROM e),
f AS (SELECT *, lead(ts) OVER (PARTITION BY user_key ORDER BY ts, seq) AS next_ts FROM s WHERE v <> before)
SELECT user_key, event_id AS login_event_id, ts AS login_ts, next_ts AS logout_ts,
       CAST(floor((epoch_us(next_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS seconds
FROM f WHERE v
"""


def currency_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The converter's answer for every distinct submitted conversion."""
    conv = _events(spark, tables_dir).where(F.col("action") == "convert").select("event_id", "amount", "currency")
    # Copies of an event give the same answer, so de-duplicating the (event_id, result)
    # pairs after the projection drops redeliveries with a hash aggregate.
    return convert_currency(conv).select("event_id", "result").dropDuplicates()


def daily_active_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per UTC day (HLL sketch: exact for small days, under 1% error for large ones)."""
    e = _events(spark, tables_dir).select("ts", "user_key")
    return e.groupBy(utc_day("ts").alias("day_utc")).agg(
        distinct_estimate("user_key").alias("active")
    )
