"""Holder table maintenance: views, rate discount, VIP promotion, change feed, appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.changes import change_history, merge_changes
from ledgerframe.operators.constraints import ColumnSpec, TableSpec, append_rows, check_constraints, load_table
from ledgerframe.operators.rules import filter_rows
from ledgerframe.operators.updates import change_log, discount_rate, flag_vip, update_by_keys
from ledgerframe.session import publish, read_table

HOLDER_VALUES = ["name", "age", "interest_rate", "balance", "is_vip"]

# Declared holders table: key, name up to 50 characters, one-character VIP flag.
HOLDERS_SPEC = TableSpec(
    key="customer_id",
    columns=(
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("name", "string", max_length=50, too_long="name_too_long"),
        ColumnSpec("age", "int"),
        ColumnSpec("interest_rate", "decimal(7,4)"),
        ColumnSpec("balance", "decimal(18,2)"),
        ColumnSpec("is_vip", "string", max_length=1, default="N", too_long="flag_too_long"),
    ),
)

# Declared VIP-customer table that account rows are loaded into.
VIP_CUSTOMERS_SPEC = TableSpec(
    key="customer_id",
    columns=(
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("name", "string", max_length=50),
        ColumnSpec("balance", "decimal(18,2)"),
        ColumnSpec("is_vip", "string", max_length=1, default="N"),
    ),
)

SNAPSHOT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holders")


def holder_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List view: every holder with id, name and balance."""
    return _holders(spark, tables_dir).select("customer_id", "name", "balance")


HOLDER_VIEW_SQL = "SELECT customer_id, name, balance FROM holders"


def holder_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders older than 60, the rows the senior discount selects; the filter reaches the scan."""
    return filter_rows(_holders(spark, tables_dir), "age", ">", 60)


HOLDERS_OVER_60_SQL = "SELECT * FROM holders WHERE age > 60"


def senior_rate_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One percentage point off the rate of holders older than 60, written as a new snapshot.

    Holders are read through their declared schema, so the update sees the
    declared types whatever the stored file holds. The audit lines are written
    from the published snapshot.
    """
    h = load_table(_holders(spark, tables_dir), HOLDERS_SPEC).select("customer_id", "name", "age", "interest_rate")
    updated = publish(discount_rate(h, over_age=60, points=1), "holders_discounted")
    publish(_discount_log(updated), "holders_discounted_messages")
    return updated


def _discount_log(updated: DataFrame) -> DataFrame:
    return change_log(
        updated, "customer_id", F.lit("1% discount applied for: "), F.col("name"), F.lit(" (Customer ID: "),
        F.col("customer_id"), F.lit(")"),
    )


SENIOR_DISCOUNT_SQL = """
SELECT customer_id, name, age,
       CAST(CASE WHEN age > 60 THEN interest_rate - 1 ELSE interest_rate END AS DECIMAL(7,4)) AS interest_rate,
       COALESCE(age > 60, false) AS changed
FROM holders
"""


def senior_discount_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines of the senior discount, one per lowered rate."""
    return _discount_log(discount_rate(_holders(spark, tables_dir).select("customer_id", "name", "age", "interest_rate")))


SENIOR_DISCOUNT_MESSAGES_SQL = """
SELECT customer_id, '1% discount applied for: ' || COALESCE(name, '') || ' (Customer ID: ' || customer_id || ')' AS message
FROM holders WHERE age > 60
"""


def vip_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag holders with a balance above 10000 as VIP, never demoting; a new snapshot with its audit lines beside it."""
    h = _holders(spark, tables_dir).select("customer_id", "name", "balance", "is_vip")
    updated = publish(flag_vip(h, over_balance=10000), "holders_vip")
    publish(_promotion_log(updated), "holders_vip_messages")
    return updated.drop("name")


def _promotion_log(updated: DataFrame) -> DataFrame:
    return change_log(
        updated, "customer_id", F.lit("Promoted to VIP: "), F.col("name"), F.lit(" (Customer ID: "),
        F.col("customer_id"), F.lit(")"),
    )


VIP_PROMOTION_SQL = """
SELECT customer_id, balance, CASE WHEN balance > 10000 THEN 'Y' ELSE is_vip END AS is_vip,
       COALESCE(balance > 10000, false) AS changed
FROM holders
"""


def vip_promotion_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit lines of the VIP promotion, one per holder above 10000, flagged before or not."""
    return _promotion_log(flag_vip(_holders(spark, tables_dir).select("customer_id", "name", "balance", "is_vip")))


VIP_PROMOTION_MESSAGES_SQL = """
SELECT customer_id, 'Promoted to VIP: ' || COALESCE(name, '') || ' (Customer ID: ' || customer_id || ')' AS message
FROM holders WHERE balance > 10000
"""


def vip_from_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag holders owning any account above 10000, updating holders by that key set."""
    h = _holders(spark, tables_dir).select("customer_id", "is_vip")
    keys = read_table(spark, tables_dir, "accounts").where(F.col("balance") > 10000).select("customer_id")
    return update_by_keys(h, keys, "customer_id", {"is_vip": F.lit("Y")})


VIP_FROM_ACCOUNTS_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM accounts WHERE balance > 10000 AND customer_id IS NOT NULL)
SELECT h.customer_id, CASE WHEN k.customer_id IS NOT NULL THEN 'Y' ELSE h.is_vip END AS is_vip,
       k.customer_id IS NOT NULL AS changed
FROM holders h LEFT JOIN k ON h.customer_id = k.customer_id
"""


def _merge(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    changes = read_table(spark, tables_dir, "holder_updates")
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of))
    merged = merge_changes(_holders(spark, tables_dir), changes, "customer_id", HOLDER_VALUES)
    return merged.select("customer_id", *HOLDER_VALUES, "last_seq")


def holder_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change feed into holders (highest seq per customer wins; deletes remove).

    Redelivered changes share their seq and collapse in the per-customer
    aggregate. The merged snapshot is written as a new table version.
    """
    return publish(_merge(spark, tables_dir), "holders_merged")


def holder_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of the merge: every applied change with the holder's values before and after."""
    changes = read_table(spark, tables_dir, "holder_updates")
    return publish(change_history(_holders(spark, tables_dir), changes, "customer_id", HOLDER_VALUES), "holder_change_history")


HOLDER_MERGE_SQL_TEMPLATE = """
WITH c AS (SELECT DISTINCT * FROM holder_updates {where}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM c) WHERE rn = 1)
SELECT COALESCE(l.customer_id, h.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NULL THEN h.name ELSE l.name END AS name,
       CASE WHEN l.customer_id IS NULL THEN h.age ELSE l.age END AS age,
       CASE WHEN l.customer_id IS NULL THEN h.interest_rate ELSE l.interest_rate END AS interest_rate,
       CASE WHEN l.customer_id IS NULL THEN h.balance ELSE l.balance END AS balance,
       CASE WHEN l.customer_id IS NULL THEN h.is_vip ELSE l.is_vip END AS is_vip,
       l.seq AS last_seq
FROM holders h FULL OUTER JOIN latest l ON h.customer_id = l.customer_id
WHERE l.customer_id IS NULL OR lower(l.op) <> 'delete'
"""
HOLDER_MERGE_SQL = HOLDER_MERGE_SQL_TEMPLATE.format(where="")
HOLDER_SNAPSHOT_AS_OF_SQL = HOLDER_MERGE_SQL_TEMPLATE.format(
    where="WHERE changed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'"
)


def holder_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Holders as they stood at ``as_of``: only changes recorded up to then take part."""
    return _merge(spark, tables_dir, as_of)


def _append(spark: SparkSession, tables_dir: str, materialize=None):
    changes = read_table(spark, tables_dir, "holder_updates")
    cand = changes.where(F.lower(F.col("op")) == "upsert").dropDuplicates(["change_id"])
    return append_rows(
        _holders(spark, tables_dir), cand, HOLDERS_SPEC, order="seq", row_id="change_id", materialize=materialize
    )


def holder_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert new customers from the change feed; constraint breakers go to a rejects table.

    The classified candidates are written once and both outputs read from them.
    """
    extended, rejects = _append(spark, tables_dir, lambda df: publish(df, "holder_append_candidates"))
    publish(rejects, "holder_append_rejects")
    return publish(extended, "holders_appended")


def holder_append_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected append candidates with the first constraint they break."""
    return _append(spark, tables_dir)[1]


HOLDER_APPEND_REJECTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM holder_updates WHERE lower(op) = 'upsert'),
r1 AS (
  SELECT c.*, CASE WHEN length(name) > 50 THEN 'name_too_long'
                   WHEN length(is_vip) > 1 THEN 'flag_too_long'
                   WHEN c.customer_id IN (SELECT customer_id FROM holders) THEN 'duplicate_key' END AS reason
  FROM c),
r2 AS (
  SELECT r1.*, min(CASE WHEN reason IS NULL THEN seq END) OVER (PARTITION BY customer_id) AS first_seq FROM r1)
SELECT change_id, customer_id, COALESCE(reason, CASE WHEN seq <> first_seq THEN 'duplicate_key' END) AS violation
FROM r2 WHERE COALESCE(reason, CASE WHEN seq <> first_seq THEN 'duplicate_key' END) IS NOT NULL
"""


HOLDER_APPEND_SQL = """
WITH c AS (SELECT DISTINCT * FROM holder_updates WHERE lower(op) = 'upsert'),
r1 AS (
  SELECT c.*, CASE WHEN length(name) > 50 THEN 'name_too_long'
                   WHEN length(is_vip) > 1 THEN 'flag_too_long'
                   WHEN c.customer_id IN (SELECT customer_id FROM holders) THEN 'duplicate_key' END AS reason
  FROM c),
r2 AS (
  SELECT r1.*, min(CASE WHEN reason IS NULL THEN seq END) OVER (PARTITION BY customer_id) AS first_seq FROM r1)
SELECT customer_id, name, age, interest_rate, balance, is_vip, false AS appended FROM holders
UNION ALL
SELECT customer_id, name, age, interest_rate, balance, is_vip, true FROM r2 WHERE reason IS NULL AND seq = first_seq
"""


def holder_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of holders that break its declared key and length constraints."""
    return check_constraints(_holders(spark, tables_dir), HOLDERS_SPEC)


HOLDER_VIOLATIONS_SQL = """
SELECT customer_id, 'customer_id' AS column_name, 'null_key' AS violation FROM holders WHERE customer_id IS NULL
UNION ALL
SELECT customer_id, 'customer_id', 'duplicate_key' FROM holders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT customer_id, 'name', 'too_long' FROM holders WHERE length(name) > 50
UNION ALL
SELECT customer_id, 'is_vip', 'too_long' FROM holders WHERE length(is_vip) > 1
"""


def vip_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load account rows into the declared VIP-customer table; the omitted flag gets its default."""
    acc = read_table(spark, tables_dir, "accounts")
    return load_table(acc, VIP_CUSTOMERS_SPEC, {"customer_id": "account_id", "name": "account_holder", "balance": "balance"})


VIP_TABLE_LOAD_SQL = "SELECT account_id AS customer_id, account_holder AS name, balance, 'N' AS is_vip FROM accounts"


def holder_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly run: merge the change feed, then the senior discount and the VIP promotion.

    Both rules read the merged values from before either update. The final
    snapshot and both audit logs are written from one materialized frame.
    """
    merged = _merge(spark, tables_dir)
    d = discount_rate(merged).withColumnRenamed("changed", "discounted")
    p = flag_vip(d).withColumnRenamed("changed", "promoted")
    final = publish(p.select("customer_id", *HOLDER_VALUES, "discounted", "promoted"), "holders_nightly")
    messages = final.select(
        "customer_id",
        F.when(F.col("discounted"), F.concat_ws("", F.lit("1% discount applied for: "), F.col("name"),
               F.lit(" (Customer ID: "), F.col("customer_id").cast("string"), F.lit(")"))).alias("discount_message"),
        F.when(F.col("promoted"), F.concat_ws("", F.lit("Promoted to VIP: "), F.col("name"),
               F.lit(" (Customer ID: "), F.col("customer_id").cast("string"), F.lit(")"))).alias("vip_message"),
    ).where(F.col("discounted") | F.col("promoted"))
    publish(messages, "holders_nightly_messages")
    return final


HOLDER_MAINTENANCE_SQL = f"""
WITH m AS ({HOLDER_MERGE_SQL})
SELECT customer_id, name, age,
       CAST(CASE WHEN age > 60 THEN interest_rate - 1 ELSE interest_rate END AS DECIMAL(7,4)) AS interest_rate,
       balance, CASE WHEN balance > 10000 THEN 'Y' ELSE is_vip END AS is_vip,
       COALESCE(age > 60, false) AS discounted, COALESCE(balance > 10000, false) AS promoted
FROM m
"""
