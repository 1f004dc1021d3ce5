"""Per-user state over the app event stream: counters, login state and sessions.

The batch histories need each user's events in (ts, seq) order. A window over
one user would put a heavy user's whole history in one task, so events are
split into (user, UTC day) buckets: the running value inside a bucket is a
window over that bucket, and the value carried in from earlier buckets comes
from a small per-bucket summary with a window over the user's days. One
shuffle on (user, day) serves the de-duplication, the in-bucket windows and the
summary; only the summary is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INCREMENT = "increment"
DECREMENT = "decrement"
LOGIN = "login"
LOGOUT = "logout"
CONVERT = "convert"
WELCOME = "Welcome back"
SIGN_UP = "Please sign up."

_DAY_US = 86_400_000_000


def _bucketed(events: DataFrame, key: str, cols: list[Column | str]) -> DataFrame:
    """Distinct events (by event_id), hash-partitioned by (key, UTC day of ts).

    Callers pass only fixed-width columns, so the de-duplication runs as a hash
    aggregate.
    """
    return (
        events.select(*cols)
        .withColumn("_day", F.floor(F.unix_micros(F.col("ts")) / _DAY_US))
        .repartition(key, "_day")
        .dropDuplicates([key, "_day", "event_id"])
    )


def counter_delta(action: Column) -> Column:
    """+1 for an increment, -1 for a decrement, 0 otherwise (case-sensitive)."""
    return F.when(action == INCREMENT, 1).when(action == DECREMENT, -1).otherwise(0)


def login_value(action: Column) -> Column:
    """True for a login, false for a logout, NULL for every other action (case-sensitive)."""
    return F.when(action == LOGIN, F.lit(True)).when(action == LOGOUT, F.lit(False))


def counter_history(events: DataFrame, key: str = "user_key") -> DataFrame:
    """Running counter of each user after every increment or decrement, in (ts, seq) order.

    Redelivered events (same event_id) count once. Returns
    (event_id, user_key, ts, seq, counter).
    """
    ev = _bucketed(
        events.where(F.col("action").isin(INCREMENT, DECREMENT)),
        key,
        ["event_id", key, "ts", "seq", counter_delta(F.col("action")).cast("bigint").alias("_d")],
    )
    local = Window.partitionBy(key, "_day").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("_run", F.sum("_d").over(local))
    days = ev.groupBy(key, "_day").agg(F.sum("_d").alias("_tot"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carry", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    return ev.join(days, on=[key, "_day"], how="inner").select(
        "event_id", key, "ts", "seq", (F.col("_carry") + F.col("_run")).cast("bigint").alias("counter")
    )


def _login_states(events: DataFrame, key: str) -> DataFrame:
    """Distinct events with ``_val`` (login value), ``_after`` (state after the event)
    and ``_before`` (state before it), users starting logged out."""
    ev = _bucketed(events, key, ["event_id", key, "ts", "seq", login_value(F.col("action")).alias("_val")])
    ordered = Window.partitionBy(key, "_day").orderBy("ts", "seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    prior = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_local_after", F.last("_val", ignorenulls=True).over(upto)).withColumn(
        "_local_before", F.last("_val", ignorenulls=True).over(prior)
    )
    last_in_day = F.max(F.when(F.col("_val").isNotNull(), F.struct("ts", "seq", "_val")))
    days = ev.groupBy(key, "_day").agg(last_in_day.alias("_last"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_carry", F.last(F.col("_last._val"), ignorenulls=True).over(before)).drop("_last")
    ev = ev.join(days, on=[key, "_day"], how="inner")
    return ev.withColumn(
        "_after", F.coalesce(F.col("_local_after"), F.col("_carry"), F.lit(False))
    ).withColumn("_before", F.coalesce(F.col("_local_before"), F.col("_carry"), F.lit(False)))


def login_history(events: DataFrame, key: str = "user_key") -> DataFrame:
    """Login state of each user right after every distinct event: (event_id, user_key, logged_in)."""
    return _login_states(events, key).select("event_id", key, F.col("_after").alias("logged_in"))


def login_sessions(events: DataFrame, key: str = "user_key") -> DataFrame:
    """Sessions from a login while logged out to the next logout.

    A login while logged in and a logout while logged out change nothing, so
    opening logins and closing logouts alternate per user and each session's end
    is the next state change after its start. Open sessions have NULL
    logout_ts and seconds. Returns (user_key, login_event_id, login_ts, logout_ts, seconds).
    """
    st = _login_states(events.where(F.col("action").isin(LOGIN, LOGOUT)), key)
    flips = st.where(F.col("_val") != F.col("_before")).select(key, "_day", "event_id", "ts", "seq", "_val")
    nxt = Window.partitionBy(key, "_day").orderBy("ts", "seq")
    flips = flips.withColumn("_next_ts", F.lead("ts").over(nxt))
    firsts = flips.groupBy(key, "_day").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    later = Window.partitionBy(key).orderBy("_day")
    firsts = firsts.withColumn("_next_day_ts", F.lead(F.col("_first.ts")).over(later)).drop("_first")
    opened = flips.where(F.col("_val")).join(firsts, on=[key, "_day"], how="inner")
    logout_ts = F.coalesce(F.col("_next_ts"), F.col("_next_day_ts"))
    return opened.select(
        key,
        F.col("event_id").alias("login_event_id"),
        F.col("ts").alias("login_ts"),
        logout_ts.alias("logout_ts"),
        F.floor((F.unix_micros(logout_ts) - F.unix_micros(F.col("ts"))) / 1_000_000).cast("bigint").alias("seconds"),
    )


def activity_steps(events: DataFrame, key: str = "user_key") -> DataFrame:
    """Events that matter to sessions: key, _day, event_id, ts, seq, and what each does (_val, _delta, _converts)."""
    action = F.col("action")
    return events.where(action.isin(LOGIN, LOGOUT, INCREMENT, DECREMENT, CONVERT)).select(
        key, F.floor(F.unix_micros(F.col("ts")) / _DAY_US).alias("_day"), "event_id", "ts", "seq",
        login_value(action).alias("_val"), counter_delta(action).alias("_delta"), (action == CONVERT).cast("int").alias("_converts"),
    )


def day_runs(steps: DataFrame, key: str = "user_key") -> DataFrame:
    """A user's day cut where the login state changes: one row per run of steps in the same state.

    Run 0 comes before the day's first login or logout, its ``login`` is NULL. Copies of an event count once.
    """
    ordered = Window.partitionBy(key, "_day").orderBy("ts", "seq")
    steps = steps.repartition(key, "_day").dropDuplicates([key, "_day", "event_id"])
    before = F.last("_val", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("_turns", F.col("_val").isNotNull() & ~F.col("_val").eqNullSafe(before))
    steps = steps.withColumn("run", F.sum(F.col("_turns").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.when(F.col("_turns"), F.struct("ts", "seq", "event_id", "_val")))
    runs = steps.groupBy(key, "_day", "run").agg(first.alias("_first"), F.sum("_delta").alias("delta"), F.sum("_converts").alias("converts"))
    return runs.select(
        key, "_day", "run", F.col("_first._val").alias("login"), F.col("_first.event_id").alias("event_id"),
        F.col("_first.ts").alias("ts"), "delta", "converts",
    )


def day_summaries(runs: DataFrame, key: str = "user_key") -> DataFrame:
    """What a day means to a session that is open when it begins: when it ends (NULL: not on this day) and
    what the user did in it; and the login state after the day (NULL: as before)."""
    goes_on = (F.col("run") == 0) | ((F.col("run") == 1) & F.col("login"))
    return runs.groupBy(key, "_day").agg(
        F.min(F.when(~F.col("login"), F.col("ts"))).alias("ends"),
        F.sum(F.when(goes_on, F.col("delta")).otherwise(0)).alias("delta"),
        F.sum(F.when(goes_on, F.col("converts")).otherwise(0)).alias("converts"),
        F.max_by("login", F.when(F.col("login").isNotNull(), F.col("run"))).alias("leaves"),
    )


def link_days(days: DataFrame, key: str = "user_key") -> DataFrame:
    """For each day of a user: whether a session is open when it begins, and for a session open at its end,
    when that ends and what happens in it on later days. Takes :func:`day_summaries`, a row per user and day."""
    ordered = Window.partitionBy(key).orderBy("_day")
    upto, later = ordered.rowsBetween(Window.unboundedPreceding, 0), ordered.rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumns({"_delta": F.sum("delta").over(upto), "_converts": F.sum("converts").over(upto)})
    end = F.first(F.when(F.col("ends").isNotNull(), F.struct("ends", "_delta", "_converts")), ignorenulls=True).over(later)
    days = days.withColumns({"_end": end, "_last": F.last(F.struct("_delta", "_converts")).over(later)})
    carried = F.last("leaves", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    rest = lambda c: F.coalesce(F.col(f"_end.{c}"), F.col(f"_last.{c}"), F.col(c)) - F.col(c)
    return days.select(
        key, "_day", F.coalesce(carried, F.lit(False)).alias("open_before"), F.col("_end.ends").alias("end_after"),
        rest("_delta").alias("delta_after"), rest("_converts").alias("converts_after"),
    )


def sessions_of_days(runs: DataFrame, links: DataFrame, key: str = "user_key") -> DataFrame:
    """Sessions that begin on the given days, with the day (``_day``) of their login."""
    following = F.lead("ts").over(Window.partitionBy(key, "_day").orderBy("run"))
    opened = runs.withColumn("_end", following).join(links, [key, "_day"])
    opened = opened.where(F.col("login") & ((F.col("run") > 1) | ~F.col("open_before")))
    whole = lambda c: (F.col(c) + F.when(F.col("_end").isNull(), F.col(f"{c}_after")).otherwise(0)).cast("bigint")
    return opened.select(
        key, F.col("event_id").alias("login_event_id"), F.col("ts").alias("login_ts"),
        F.coalesce("_end", "end_after").alias("logout_ts"), whole("delta").alias("counter_change"), whole("converts").alias("n_conversions"), "_day",
    )


def login_label(logged_in: Column) -> Column:
    return F.when(logged_in, F.lit(WELCOME)).otherwise(F.lit(SIGN_UP))
