"""Access-log jobs: credential parsing, access decisions, daily counts and keyed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import distinct_estimate, path_param, utc_day
from ledgerframe.operators.access import ALLOWED, PARSED, audit_access, parse_auth_headers
from ledgerframe.operators.lookups import lookup_by_key, lookup_ignore_case
from ledgerframe.session import new_path, publish, read_table
from ledgerframe.sources.io import json_object, write_json_records
from ledgerframe.sources.landed import read_xml_records


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def auth_header_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and user name of every request's Authorization header; no password."""
    return parse_auth_headers(_log(spark, tables_dir).select("request_id", "header")).select(
        "request_id", "status", "username"
    )


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir).select("request_id", "ts", "path", "header")
    return audit_access(log, read_table(spark, tables_dir, "user_roles"))


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed, forbidden or unauthenticated for every request; the labelled log is written as a table."""
    return publish(_audit(spark, tables_dir).select("request_id", "username", "decision"), "access_audit")


def access_decisions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day and access decision."""
    a = _audit(spark, tables_dir)
    return a.groupBy(utc_day("ts").alias("day_utc"), "decision").agg(F.count(F.lit(1)).alias("n"))


def requests_per_user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with a parsed user name per UTC day and name, and how many were allowed."""
    a = _audit(spark, tables_dir).where(F.col("status") == PARSED)
    return a.groupBy(utc_day("ts").alias("day_utc"), "username").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("decision") == ALLOWED, 1)).alias("n_allowed")
    )


def daily_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct parsed user names per UTC day (HLL sketch: exact for small days, under 1% error for large ones)."""
    p = parse_auth_headers(_log(spark, tables_dir).select("ts", "header")).where(F.col("status") == PARSED)
    return p.groupBy(utc_day("ts").alias("day_utc")).agg(
        distinct_estimate("username").alias("users")
    )


def _requested(log: DataFrame, prefix: str, out: str) -> DataFrame:
    return log.select("request_id", path_param(F.col("path"), prefix).alias(out)).where(F.col(out).isNotNull())


def top_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested country codes (lower-cased), ties by code."""
    req = _requested(_log(spark, tables_dir), "/countries/", "code").select(F.lower("code").alias("code"))
    counts = req.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "code").limit(10)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "code"))
    return top.select(rank.cast("int").alias("rank"), "code", "n")


TOP_COUNTRY_CODES_SQL = """
WITH r AS (SELECT lower(regexp_extract(path, '^/countries/([^/?]+)$', 1)) AS code FROM request_log
           WHERE regexp_matches(path, '^/countries/([^/?]+)$')),
c AS (SELECT code, count(*) AS n FROM r GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY n DESC, code) AS INTEGER) AS rank, code, n FROM c ORDER BY n DESC, code LIMIT 10
"""


def account_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every account-by-number request; the smallest account id answers a shared number."""
    req = _requested(_log(spark, tables_dir), "/accounts/", "number")
    acc = read_table(spark, tables_dir, "accounts")
    return lookup_by_key(req, acc, "number", "number", ["account_id", "balance"], pick="account_id")


ACCOUNT_LOOKUP_SQL = """
WITH r AS (SELECT request_id, regexp_extract(path, '^/accounts/([^/?]+)$', 1) AS number FROM request_log
           WHERE regexp_matches(path, '^/accounts/([^/?]+)$')),
a AS (SELECT number, arg_min(account_id, account_id) AS account_id, arg_min(balance, account_id) AS balance
      FROM accounts GROUP BY number)
SELECT r.request_id, r.number, a.account_id, a.balance, a.number IS NOT NULL AS found
FROM r LEFT JOIN a ON r.number = a.number
"""


def loan_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every loan-by-number request with type, amount, instalment and tenure."""
    req = _requested(_log(spark, tables_dir), "/loans/", "number")
    loans = read_table(spark, tables_dir, "loans")
    return lookup_by_key(req, loans, "number", "number", ["loan_type", "principal", "emi", "tenure"], pick="loan_id")


LOAN_LOOKUP_SQL = """
WITH r AS (SELECT request_id, regexp_extract(path, '^/loans/([^/?]+)$', 1) AS number FROM request_log
           WHERE regexp_matches(path, '^/loans/([^/?]+)$')),
l AS (SELECT number, arg_min(loan_type, loan_id) AS loan_type, arg_min(principal, loan_id) AS principal,
             arg_min(emi, loan_id) AS emi, arg_min(tenure, loan_id) AS tenure FROM loans GROUP BY number)
SELECT r.request_id, r.number, l.loan_type, l.principal, l.emi, l.tenure, l.number IS NOT NULL AS found
FROM r LEFT JOIN l ON r.number = l.number
"""


def country_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every country-by-code request from the landed country lists.

    Codes match ignoring case and without trimming; the first record by
    (landed_at, file_id, pos) wins; a miss gives NULLs. Answers are also
    written as JSON records.
    """
    req = _requested(_log(spark, tables_dir), "/countries/", "requested")
    files = read_table(spark, tables_dir, "landed_files").where(F.col("format") == "xml")
    records = read_xml_records(files, ["code", "name"], keep=["landed_at"])
    out = lookup_ignore_case(req, records, "requested", "code", ["code", "name"], ["landed_at", "file_id", "pos"])
    out = publish(out, "country_lookup")
    write_json_records(
        out.select(json_object("request_id", "requested", "code", "name", "found").alias("json")),
        new_path(spark, "country_lookup_json"),
    )
    return out
