"""Keyed tables, repeated loads of a landing folder, and the numbered log."""

import os

import pytest

from ledgerframe.plans import accounts, employees, holders, loans, log


def stamps(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files}


def test_maintenance_log(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = sorted(tuple(r) for r in log.maintenance_log(spark, folder).collect())
    seq = {r.transfer_id: r.seq for r in spark.read.parquet(f"{folder}/transfers.parquet").collect()}
    jobs = [holders.senior_discount_messages, holders.vip_promotion_messages, loans.loan_due_reminders,
            accounts.monthly_interest_messages, employees.department_bonus_messages, accounts.transfer_messages]
    want = []
    for part, job in enumerate(jobs, 1):
        lines = [(seq[r[0]] if part == 6 else r[0], r.message) for r in job(spark, folder).collect()]
        want += [(part, message) for _, message in sorted(lines, key=lambda x: x[0])]
    assert [p for p, *_ in got] == list(range(len(want)))
    # Transfers of different ledgers may share a seq; then either order is right.
    assert sorted(g[1:] for g in got) == sorted(want) and [g[1] for g in got] == [w[0] for w in want]
    ordered = len(want) - sum(w[0] == 6 for w in want)
    assert [g[1:] for g in got[:ordered]] == want[:ordered]
