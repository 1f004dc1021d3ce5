"""Parsing of HTTP Basic credentials from a logged Authorization header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_OR_INVALID = "missing_or_invalid"
BAD_ENCODING = "bad_encoding"
BAD_FORMAT = "bad_format"
PARSED = "parsed"

# Standard Base64: groups of four characters; the last may have two or three, filled up with '=' or not at all.
_LETTER = "[A-Za-z0-9+/]"
_BASE64 = rf"^(?:{_LETTER}{{4}})*+(?:{_LETTER}{{2}}(?:==)?|{_LETTER}{{3}}=?)?\z"


def basic_auth(header: Column | str) -> Column:
    """struct(status, username) for an Authorization header.

    The prefix ``Basic `` is case-sensitive. The rest must be standard Base64;
    decoded bytes are read as UTF-8 with invalid bytes replaced, and only the
    first ':' splits user from password. The password is never returned.
    """
    h = F.col(header) if isinstance(header, str) else header
    rest = F.substring(h, 7, 1 << 30)
    is_basic = F.coalesce(h.startswith("Basic "), F.lit(False))
    encoded_ok = rest.rlike(_BASE64)
    text = F.make_valid_utf8(F.when(encoded_ok, F.unbase64(F.regexp_replace(rest, r"=+\z", ""))).cast("string"))
    has_colon = F.instr(text, ":") > 0
    status = (
        F.when(~is_basic, F.lit(MISSING_OR_INVALID))
        .when(~encoded_ok, F.lit(BAD_ENCODING))
        .when(~has_colon, F.lit(BAD_FORMAT))
        .otherwise(F.lit(PARSED))
    )
    username = F.when(is_basic & encoded_ok & has_colon, F.substring_index(text, ":", 1))
    return F.struct(status.alias("status"), username.alias("username"))
