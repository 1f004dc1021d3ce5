import base64

from ledgerframe.functions.auth import basic_auth
from ledgerframe.operators.access import audit_access, parse_auth_headers

# Credentials below are made up for the test.


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def test_header_statuses(spark):
    rows = [
        (1, None),
        (2, "Bearer x"),
        (3, "Basic !!"),
        (4, "Basic YQ=="),
        (5, "Basic YTpiOmM="),
        (6, ""),
        (7, "basic YTpi"),
        (8, "Basic "),
        (9, "Basic " + b64(b"\xff\xfeab\xc3:pw")),
        (10, "Basic YTpi Yw=="),
        (11, "Basic YTpiY"),
        (12, "Basic " + b64(b"user:pass:word")),
        (13, "Basic  YTpi"),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, header string")
    out = {r.request_id: (r.status, r.username) for r in parse_auth_headers(df).collect()}
    assert out[1] == ("missing_or_invalid", None)
    assert out[2] == ("missing_or_invalid", None)
    assert out[3] == ("bad_encoding", None)
    assert out[4] == ("bad_format", None)
    assert out[5] == ("parsed", "a")
    assert out[6] == ("missing_or_invalid", None)
    assert out[7] == ("missing_or_invalid", None)
    assert out[8] == ("bad_format", None)
    assert out[9] == ("parsed", "��ab�")
    assert out[10] == ("bad_encoding", None)
    assert out[11] == ("bad_encoding", None)
    assert out[12] == ("parsed", "user")
    assert out[13] == ("bad_encoding", None)
    cols = parse_auth_headers(df).columns
    assert "password" not in cols


def test_access_rules(spark):
    roles = spark.createDataFrame(
        [("user", ["USER"]), ("admin", ["ADMIN"]), ("empty", []), ("none", None), ("lower", ["user"])],
        "username string, roles array<string>",
    )
    hdr = {u: "Basic " + b64(f"{u}:secret".encode()) for u in ["user", "admin", "empty", "none", "lower", "ghost", "User"]}
    log = spark.createDataFrame(
        [
            (1, "/countries", hdr["user"]),
            (2, "/countries", hdr["admin"]),
            (3, "/countries", hdr["ghost"]),
            (4, "/countries?page=2", hdr["user"]),
            (5, "/countries/", hdr["admin"]),
            (6, "/Countries", hdr["admin"]),
            (7, "/countries", hdr["empty"]),
            (8, "/countries", hdr["none"]),
            (9, "/countries", hdr["lower"]),
            (10, "/hello", hdr["User"]),
            (11, "/hello", None),
            (12, "/loans/LN1", hdr["none"]),
        ],
        "request_id bigint, path string, header string",
    )
    out = {r.request_id: r.decision for r in audit_access(log, roles).collect()}
    assert out == {
        1: "allowed", 2: "forbidden", 3: "unauthenticated", 4: "allowed", 5: "allowed", 6: "allowed",
        7: "forbidden", 8: "forbidden", 9: "forbidden", 10: "unauthenticated", 11: "unauthenticated", 12: "allowed",
    }


def test_headers_at_the_edge_of_base64(spark):
    made = {  # made-up credentials
        "YQ": "bad_format", "YQ==": "bad_format", "YQ=": "bad_encoding", "YTpiYw": "parsed", "YTpiYw==": "parsed", "YTpiYw=": "bad_encoding",
        "YTpi": "parsed", "YTpi=": "bad_encoding", "YTpi==": "bad_encoding", "YTo\n": "bad_encoding", "YTo": "parsed", "YTo=": "parsed",
        "====": "bad_encoding", "": "bad_format", "Y": "bad_encoding", "YTpi" * 50_000: "parsed",
    }
    rows = spark.createDataFrame([(f"Basic {h}",) for h in made], "h string")
    got = [tuple(r["a"]) for r in rows.select(basic_auth("h").alias("a")).collect()]
    assert got == [(status, "a" if status == "parsed" else None) for status in made.values()]
