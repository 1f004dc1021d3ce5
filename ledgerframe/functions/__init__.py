"""Column expressions shared by the operators. All are built-in Spark functions."""

from ledgerframe.functions.auth import basic_auth
from ledgerframe.functions.text import (
    concat_text,
    distinct_estimate,
    js_number,
    js_trim,
    path_param,
    plain_decimal_text,
    to_fixed,
    utc_day,
)

__all__ = [
    "basic_auth",
    "concat_text",
    "distinct_estimate",
    "js_number",
    "js_trim",
    "path_param",
    "plain_decimal_text",
    "to_fixed",
    "utc_day",
]
