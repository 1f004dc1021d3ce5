"""Employee jobs: department bonus, its audit log and constraint report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.constraints import ColumnSpec, TableSpec, check_constraints
from ledgerframe.operators.updates import apply_bonus, change_log
from ledgerframe.session import publish, read_table

# Declared employees table: key, name up to 50 and department up to 30 characters.
EMPLOYEES_SPEC = TableSpec(
    key="emp_id",
    columns=(
        ColumnSpec("emp_id", "bigint"),
        ColumnSpec("name", "string", max_length=50),
        ColumnSpec("department", "string", max_length=30),
        ColumnSpec("salary", "decimal(18,2)"),
    ),
)

BONUS_DEPARTMENT = "HR"
BONUS_PERCENT = Decimal(10)


def department_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise salaries in department HR by 10%, exact and unrounded; a new snapshot with its audit lines."""
    e = read_table(spark, tables_dir, "employees").select("emp_id", "department", "salary")
    updated = publish(apply_bonus(e, BONUS_DEPARTMENT, BONUS_PERCENT), "employees_bonus")
    publish(_bonus_log(updated), "employees_bonus_messages")
    return updated


def _bonus_log(updated: DataFrame) -> DataFrame:
    return change_log(updated, "emp_id", F.lit("Bonus applied to Employee ID: "), F.col("emp_id"))


DEPARTMENT_BONUS_SQL = """
SELECT emp_id, department,
       CAST(CASE WHEN department = 'HR' THEN salary + salary * 10 / 100 ELSE salary END AS DECIMAL(30,8)) AS salary,
       COALESCE(department = 'HR', false) AS changed
FROM employees
"""


def department_bonus_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit line for every employee whose salary was raised."""
    e = apply_bonus(read_table(spark, tables_dir, "employees").select("emp_id", "department", "salary"),
                    BONUS_DEPARTMENT, BONUS_PERCENT)
    return _bonus_log(e)


DEPARTMENT_BONUS_MESSAGES_SQL = """
SELECT emp_id, 'Bonus applied to Employee ID: ' || emp_id AS message FROM employees WHERE department = 'HR'
"""


def employee_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of employees that break its declared key and length constraints."""
    return check_constraints(read_table(spark, tables_dir, "employees"), EMPLOYEES_SPEC)


EMPLOYEE_VIOLATIONS_SQL = """
SELECT emp_id, 'emp_id' AS column_name, 'null_key' AS violation FROM employees WHERE emp_id IS NULL
UNION ALL
SELECT emp_id, 'emp_id', 'duplicate_key' FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING count(*) > 1
UNION ALL
SELECT emp_id, 'name', 'too_long' FROM employees WHERE length(name) > 50
UNION ALL
SELECT emp_id, 'department', 'too_long' FROM employees WHERE length(department) > 30
"""
