import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.operators.rules import due_reminders, filter_rows, label_status, label_threshold
from ledgerframe.operators.updates import (
    accrue_interest,
    apply_bonus,
    change_log,
    discount_rate,
    flag_vip,
    update_by_keys,
)

D = Decimal


def test_senior_discount_seed_and_edges(spark):
    rows = [
        (1, "Rajesh Verma", 65, D("9.5000")),
        (2, "Sunita Sharma", 58, D("10.0000")),
        (3, "Meena Joshi", 70, D("8.8000")),
        (4, "Amit Patel", 45, D("9.2000")),
        (5, "Suresh Reddy", 62, D("10.5000")),
        (6, "  Edge Sixty ", 60, D("5.0000")),
        (7, None, None, D("6.0000")),
        (8, "Null Rate", 61, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, name string, age int, interest_rate decimal(7,4)")
    out = {r.customer_id: (r.interest_rate, r.changed) for r in discount_rate(df).collect()}
    assert out[1] == (D("8.5000"), True)
    assert out[2] == (D("10.0000"), False)
    assert out[3] == (D("7.8000"), True)
    assert out[5] == (D("9.5000"), True)
    assert out[6] == (D("5.0000"), False)
    assert out[7] == (D("6.0000"), False)
    assert out[8] == (None, True)
    twice = {r.customer_id: r.interest_rate for r in discount_rate(discount_rate(df).drop("changed")).collect()}
    assert twice[1] == D("7.5000")
    log = {r.customer_id: r.message for r in change_log(
        discount_rate(df), "customer_id", F.lit("1% discount applied for: "), F.col("name"),
        F.lit(" (Customer ID: "), F.col("customer_id"), F.lit(")")).collect()}
    assert log[1] == "1% discount applied for: Rajesh Verma (Customer ID: 1)"
    assert log[8] == "1% discount applied for: Null Rate (Customer ID: 8)"
    assert set(log) == {1, 3, 5, 8}


def test_vip_seed_never_demotes_and_is_idempotent(spark):
    rows = [
        (101, D("8000"), "N"), (102, D("15000"), "N"), (103, D("25000"), "N"), (104, D("7000"), "N"),
        (105, D("12000"), "N"), (106, D("10000.00"), "Y"), (107, None, "YES"), (108, D("20000"), "Y"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, balance decimal(18,2), is_vip string")
    once = flag_vip(df)
    out = {r.customer_id: (r.is_vip, r.changed) for r in once.collect()}
    assert out[101] == ("N", False) and out[102] == ("Y", True) and out[105] == ("Y", True)
    assert out[106] == ("Y", False) and out[107] == ("YES", False) and out[108] == ("Y", True)
    again = {r.customer_id: r.is_vip for r in flag_vip(once.drop("changed")).collect()}
    assert again == {k: v[0] for k, v in out.items()}


def test_interest_exact_and_compounding(spark):
    df = spark.createDataFrame(
        [(1, D("10000.00")), (2, D("-12.34")), (3, None), (4, D("0.00"))], "account_id bigint, balance decimal(18,2)"
    )
    one = {r.account_id: r.balance for r in accrue_interest(df, "0.01", 1).collect()}
    assert one[1] == D("10100.0000") and one[2] == D("-12.4634") and one[3] is None and one[4] == 0
    six = accrue_interest(df, "0.01", 6, result_type="decimal(38,14)").collect()
    want = {}
    for r in df.collect():
        b = r.balance
        for _ in range(6):
            b = None if b is None else b + b * D("0.01")
        want[r.account_id] = b
    assert {r.account_id: r.balance for r in six} == want
    assert want[2] == D("-13.09915865841634")


def test_bonus_case_sensitive_and_null_percent(spark):
    rows = [(101, "IT", D("50000")), (102, "HR", D("45000")), (105, "HR", D("48000")), (106, "hr", D("1")),
            (107, " HR", D("1")), (108, None, D("1")), (109, "HR", None)]
    df = spark.createDataFrame(rows, "emp_id bigint, department string, salary decimal(18,2)")
    out = {r.emp_id: (r.salary, r.changed) for r in apply_bonus(df, "HR", 10).collect()}
    assert out[102] == (D("49500"), True) and out[105] == (D("52800"), True)
    assert out[101] == (D("50000"), False) and out[106][1] is False and out[107][1] is False and out[108][1] is False
    assert out[109] == (None, True)
    assert all(r.salary is None for r in apply_bonus(df, "HR", None).where("changed").collect())
    assert not any(r.changed for r in apply_bonus(df, "Nobody", 10).collect())


def test_reminders_include_overdue_and_bound(spark):
    rows = [
        (1, "Iva Moor", dt.datetime(2031, 3, 9)),
        (2, "On the day", dt.datetime(2031, 3, 1)),
        (3, "Far off", dt.datetime(2031, 8, 1)),
        (4, "Soon", dt.datetime(2031, 3, 30, 23, 59)),
        (5, None, dt.datetime(2030, 6, 1)),
        (6, "Edge", dt.datetime(2031, 3, 31, 0, 0, 0)),
        (7, "Late", dt.datetime(2031, 3, 31, 0, 0, 1)),
        (8, "Null", None),
    ]
    df = spark.createDataFrame(rows, "loan_id bigint, customer_name string, due_date timestamp_ntz")
    out = {r.loan_id: r.message for r in due_reminders(df, dt.datetime(2031, 3, 1), 30).collect()}
    assert set(out) == {1, 2, 4, 5, 6}
    assert out[1] == "Reminder: Loan ID 1 for Iva Moor is due on 09-MAR-2031"
    assert out[5] == "Reminder: Loan ID 5 for  is due on 01-JUN-2030"


def test_filters_and_labels(spark):
    players = spark.createDataFrame([("low", -5), ("just", 70), ("over", 71), ("none", None)], "name string, score int")
    assert {r.name for r in filter_rows(players, "score", "<=", 70).collect()} == {"low", "just"}
    offices = spark.createDataFrame([("Small", 59999), ("Edge", 60000), ("Big", 60001), ("Null", None)], "name string, rent bigint")
    labels = {r.name: r.label for r in label_threshold(offices, "rent", 60000).collect()}
    assert labels == {"Small": "textRed", "Edge": "textRed", "Big": "textGreen", "Null": "textGreen"}
    cohorts = spark.createDataFrame([("a", "Ongoing"), ("b", "ongoing"), ("c", "Ongoing "), ("d", None), ("e", "Scheduled")],
                                    "code string, status string")
    st = {r.code: r.label for r in label_status(cohorts, "status", {"Ongoing": "green"}, "blue").collect()}
    assert st == {"a": "green", "b": "blue", "c": "blue", "d": "blue", "e": "blue"}


def test_update_by_keys_counts_each_key_once(spark):
    table = spark.createDataFrame([(1, "N"), (2, "N"), (3, "y")], "customer_id bigint, is_vip string")
    keys = spark.createDataFrame([(1,), (1,), (9,), (None,)], "customer_id bigint")
    out = {r.customer_id: (r.is_vip, r.changed) for r in update_by_keys(table, keys, "customer_id", {"is_vip": F.lit("Y")}).collect()}
    assert out == {1: ("Y", True), 2: ("N", False), 3: ("y", False)}


def test_updates_do_not_shuffle(spark, capsys):
    df = spark.createDataFrame([(1, D("1.00"), "N", 61, D("5.0000"))],
                               "customer_id bigint, balance decimal(18,2), is_vip string, age int, interest_rate decimal(7,4)")
    discount_rate(flag_vip(df).drop("changed")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
