"""Text, number and time expressions with browser-script and PL/SQL semantics."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that a script engine's trim() removes: ASCII white space,
# Unicode space separators and the byte order mark.
_JS_SPACE = r"[\s\p{Z}\x{FEFF}]"

# Decimal and exponent forms that a script engine reads as a number.
_JS_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c: Column | str) -> Column:
    """trim() of a script engine: strips tabs, Unicode spaces and BOMs at both ends."""
    return F.regexp_replace(_col(c), f"^{_JS_SPACE}+|{_JS_SPACE}+$", "")


def js_number(c: Column | str) -> Column:
    """Read text as a double the way a script engine's Number() does.

    Surrounding white space is ignored, empty text and NULL give 0, decimal and
    exponent forms are read, and anything else (full-width digits included) is NaN.
    """
    t = js_trim(F.coalesce(_col(c), F.lit("")))
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike(_JS_DECIMAL), t.try_cast("double"))
        .otherwise(F.lit(float("nan")))
    )


def to_fixed(c: Column | str, digits: int) -> Column:
    """Number.prototype.toFixed(digits) of a double.

    Rounds the exact binary value half away from zero. ``format_number`` rounds
    the exact value half to even, which differs only on exact binary ties; those
    are the values x with x * 2^(digits+1) an odd integer, where ``%.Nf`` is exact.
    A negative value keeps its sign even when it rounds to zero; negative zero
    prints without one.
    """
    x = _col(c).cast("double")
    pattern = "0" if digits == 0 else "0." + "0" * digits
    tie = F.abs(x * float(2 ** (digits + 1))) % 2 == 1
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(tie, F.format_string(f"%.{digits}f", x))
        .otherwise(F.call_function("format_number", x + F.lit(0.0), F.lit(pattern)))
    )


def plain_decimal_text(c: Column | str) -> Column:
    """Decimal as text without trailing zeros after the point: 5000.00 -> 5000, 12.50 -> 12.5."""
    s = _col(c).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return F.when(s.contains("."), stripped).otherwise(s)


def concat_text(*parts: Column | str) -> Column:
    """String concatenation where a NULL part counts as empty text, as in PL/SQL."""
    return F.concat_ws("", *[_col(p).cast("string") for p in parts])


def path_param(path: Column | str, prefix: str) -> Column:
    """The segment after ``prefix`` when the path is ``prefix`` plus a non-empty text
    without '/' or '?'; NULL for every other path."""
    p = _col(path)
    rx = "^" + re.escape(prefix) + r"([^/?]+)$"
    return F.when(p.rlike(rx), F.regexp_extract(p, rx, 1))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def distinct_estimate(c: Column | str, lg_config_k: int = 14) -> Column:
    """Aggregate: estimated number of distinct values, as a double.

    A mergeable HLL sketch (2^lg_config_k buckets, relative error about 0.8% at
    the default) is built per partition and merged, so no group's values are
    gathered in one place. While a group is small the sketch keeps exact hash
    coupons, so small counts come out exact. The sketch passes over empty text,
    so each value gets a character in front.
    """
    value = F.concat(F.lit("."), _col(c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).cast("double")
