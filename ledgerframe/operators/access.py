"""Access-log analysis: credential parsing and the services' access decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import basic_auth
from ledgerframe.functions.auth import PARSED
from ledgerframe.operators.lookups import with_spread_key

ALLOWED = "allowed"
FORBIDDEN = "forbidden"
UNAUTHENTICATED = "unauthenticated"

# Path rules of the services: an exact path (query string removed) and the role it needs.
# Every other path needs any known user.
DEFAULT_RULES = {"/countries": "USER"}

__all__ = ["ALLOWED", "FORBIDDEN", "UNAUTHENTICATED", "PARSED", "parse_auth_headers", "audit_access"]


def parse_auth_headers(log: DataFrame, header: str = "header") -> DataFrame:
    """Add ``status`` and ``username`` parsed from the Authorization header.

    Status is missing_or_invalid, bad_encoding, bad_format or parsed; the
    username is set only when parsed. The password is never kept.
    """
    return log.withColumn("_auth", basic_auth(F.col(header))).select(
        *[c for c in log.columns], F.col("_auth.status").alias("status"), F.col("_auth.username").alias("username")
    )


def _base_path(path: Column) -> Column:
    return F.substring_index(path, "?", 1)


def audit_access(
    log: DataFrame,
    user_roles: DataFrame,
    rules: dict[str, str] | None = None,
    header: str = "header",
    path: str = "path",
) -> DataFrame:
    """Label each logged request allowed, forbidden or unauthenticated.

    A request is authenticated when its header parses and the user name equals a
    known user exactly; passwords are not checked. On a ruled path (exact match
    of the path without its query string) the user needs the rule's role,
    otherwise any known user is allowed. Adds ``status``, ``username`` and ``decision``.

    The roles table is joined on the user name; Spark broadcasts it when its
    measured size allows and adaptive execution splits a hot user's partition
    otherwise.
    """
    rules = DEFAULT_RULES if rules is None else rules
    parsed = parse_auth_headers(log, header)
    # Requests without a parsed name would all share the NULL join key.
    parsed = with_spread_key(parsed, F.col("username"), "_key")
    roles = user_roles.select(F.col("username").alias("_user"), F.col("roles").alias("_roles"))
    j = parsed.join(roles, (parsed["_key"] == roles["_user"]) & parsed["username"].isNotNull(), "left")
    known = F.col("_user").isNotNull()
    base = _base_path(F.col(path))
    need: Column | None = None
    for p, role in rules.items():
        has = F.coalesce(F.array_contains(F.col("_roles"), F.lit(role)), F.lit(False))
        ok = F.when(has, F.lit(ALLOWED)).otherwise(F.lit(FORBIDDEN))
        need = F.when(base == p, ok) if need is None else need.when(base == p, ok)
    ruled = F.lit(ALLOWED) if need is None else need.otherwise(F.lit(ALLOWED))
    decision = F.when(~known, F.lit(UNAUTHENTICATED)).otherwise(ruled)
    return j.select(*[c for c in parsed.columns if c != "_key"], decision.alias("decision"))
