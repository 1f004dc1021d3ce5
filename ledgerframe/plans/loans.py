"""Loan jobs: due-date reminders and colour labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators.rules import due_reminders, label_status, label_threshold
from ledgerframe.session import new_path, publish, read_table
from ledgerframe.sources.io import write_text_report

REMINDER_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)
REMINDER_DAYS = 30
RENT_LIMIT = 60000


def reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reminder lines for loans due by 30 days after 2026-04-01, overdue ones included."""
    loans = read_table(spark, tables_dir, "loans").select("loan_id", "customer_name", "due_date")
    return due_reminders(loans, REMINDER_AS_OF, REMINDER_DAYS)


def loan_due_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reminder lines, also written as text."""
    out = publish(reminders(spark, tables_dir), "loan_reminders")
    write_text_report(out, new_path(spark, "loan_reminder_lines"), "message")
    return out


LOAN_DUE_REMINDERS_SQL = """
SELECT loan_id, customer_name, due_date,
       'Reminder: Loan ID ' || loan_id || ' for ' || COALESCE(customer_name, '') || ' is due on ' || upper(strftime(due_date, '%d-%b-%Y')) AS message
FROM loans WHERE due_date <= TIMESTAMP '2026-05-01 00:00:00'
"""


def loan_principal_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """textRed for principals up to 60000, textGreen above."""
    loans = read_table(spark, tables_dir, "loans").select("loan_id", "principal")
    return label_threshold(loans, "principal", RENT_LIMIT)


LOAN_PRINCIPAL_LABEL_SQL = """
SELECT loan_id, principal, CASE WHEN principal <= 60000 THEN 'textRed' ELSE 'textGreen' END AS label FROM loans
"""


def loan_status_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """green when the status is exactly Ongoing, blue otherwise."""
    loans = read_table(spark, tables_dir, "loans").select("loan_id", "status")
    return label_status(loans, "status", {"Ongoing": "green"}, "blue")


LOAN_STATUS_LABEL_SQL = """
SELECT loan_id, status, CASE WHEN status = 'Ongoing' THEN 'green' ELSE 'blue' END AS label FROM loans
"""
