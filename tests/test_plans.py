"""Physical plans: no Python outside the transfer replay, no shuffle in the row-wise jobs,
and scans that read only the needed columns."""

import os

import pytest

from ledgerframe.operators.ledger import replay_transfers
from ledgerframe.plans import access, accounts, activity, employees, holders, loans, squads
from ledgerframe.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn", "PythonUDF")

ROW_WISE = [
    holders.holder_view, holders.holder_filter, holders.senior_discount_messages, holders.vip_promotion_messages,
    holders.vip_table_load, accounts.monthly_interest_messages, accounts.interest_compounded,
    employees.department_bonus_messages, loans.loan_principal_label, loans.loan_status_label, squads.squad_concat,
    squads.squad_odd_even, squads.squad_players_indexed, squads.squad_score, access.auth_header_parse,
]

SHUFFLING = [
    holders.vip_from_accounts, holders.holder_snapshot_as_of, holders.holder_append_rejects,
    holders.holder_constraint_violations, accounts.hot_accounts_top10, accounts.daily_transfer_volume,
    access.top_country_codes, access.account_lookup, access.loan_lookup, access.daily_users_approx,
    activity.counter_history, activity.login_history, activity.login_sessions, activity.currency_conversions,
    activity.daily_active_keys_approx,
]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", ROW_WISE, ids=[j.__name__ for j in ROW_WISE])
def test_row_wise_jobs_do_not_shuffle(spark, small, job, capsys):
    plan = plan_of(job(spark, small), capsys)
    assert "Exchange" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


@pytest.mark.parametrize("job", SHUFFLING, ids=[j.__name__ for j in SHUFFLING])
def test_keyed_jobs_stay_in_the_jvm(spark, small, job, capsys):
    plan = plan_of(job(spark, small), capsys)
    assert not any(n in plan for n in PYTHON_NODES)


def test_projection_and_filter_reach_the_scan(spark, small, capsys):
    plan = plan_of(holders.holder_filter(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,60)]" in plan
    plan = plan_of(holders.holder_view(spark, small), capsys)
    assert "ReadSchema: struct<customer_id:bigint,name:string,balance:decimal(18,2)>" in plan


def test_replay_shuffles_once_on_the_ledger(spark, small, capsys):
    r = replay_transfers(read_table(spark, small, "accounts"), read_table(spark, small, "transfers"))
    plan = plan_of(r, capsys)
    assert plan.count("Exchange (") == 1 and "hashpartitioning(ledger" in plan
    assert "MapInArrow" in plan
