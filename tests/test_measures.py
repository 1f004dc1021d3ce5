from decimal import Decimal

from ledgerframe.operators.arrays import concat_ordered, explode_indexed, pick_positions
from ledgerframe.operators.lookups import lookup_by_key, lookup_ignore_case
from ledgerframe.operators.measures import approx_quantiles, convert_currency, score_ratio


def test_currency_examples(spark):
    rows = [
        (1, "80", "rupees"), (2, "200", " Rupees "), (3, "2", "EURO"), (4, "", "euro"), (5, "1", "usd"),
        (6, None, None), (7, "abc", "rupees"), (8, "１", "euro"), (9, "1e3", "\tRupees "), (10, "-40", "rupees"),
        (11, " 150 ", "INR"), (12, "12.5", "euros"), (13, "-0.4", "euro"), (14, "-4", "rupees"), (15, "40", "rupees"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, amount string, currency string")
    out = {r.event_id: r.result for r in convert_currency(df).collect()}
    bad = "Please enter valid currency: Euro or Rupees"
    assert out == {
        1: "1 EUR", 2: "3 EUR", 3: "160 INR", 4: "0 INR", 5: bad, 6: bad, 7: "NaN EUR", 8: "NaN INR",
        9: "13 EUR", 10: "-1 EUR", 11: bad, 12: bad, 13: "-32 INR", 14: "-0 EUR", 15: "1 EUR",
    }


def test_score_rounds_exact_binary_value(spark):
    rows = [(1, 284.0, 3.0), (2, 1.005, 1.0), (3, 0.125, 1.0), (4, 1.0, 0.0), (5, None, 2.0), (6, 1.0, None),
            (7, -0.125, 1.0), (8, 2.675, 1.0)]
    df = spark.createDataFrame(rows, "squad_id bigint, total double, goal double")
    out = {r.squad_id: r.score for r in score_ratio(df).collect()}
    assert out == {1: "94.67%", 2: "1.00%", 3: "0.13%", 4: None, 5: None, 6: None, 7: "-0.13%", 8: "2.67%"}


def test_squad_lists(spark):
    rows = [
        (1, ["p1", "p2", "p3"], ["p4", "p5", "p6"]),
        (2, None, ["a", None, "a"]),
        (3, [], None),
        (4, ["x"], ["y", "z", "w", "v", "u", "t"]),
    ]
    df = spark.createDataFrame(rows, "squad_id bigint, t20 array<string>, ranji array<string>")
    joined = concat_ordered(df, "t20", "ranji", "players")
    got = {r.squad_id: r.players for r in joined.collect()}
    assert got[1] == ["p1", "p2", "p3", "p4", "p5", "p6"]
    assert got[2] == ["a", None, "a"] and got[3] == []
    picks = {r.squad_id: (r.p1, r.p3, r.p5, r.p2, r.p4, r.p6) for r in pick_positions(joined, "players", [1, 3, 5, 2, 4, 6]).collect()}
    assert picks[1] == ("p1", "p3", "p5", "p2", "p4", "p6")
    assert picks[2] == ("a", "a", None, None, None, None)
    assert picks[4] == ("x", "z", "v", "y", "w", "u")
    idx = sorted((r.squad_id, r.idx, r.name) for r in explode_indexed(joined.select("squad_id", "players"), "players").collect())
    assert [x for x in idx if x[0] == 2] == [(2, 0, "a"), (2, 1, None), (2, 2, "a")]
    assert not [x for x in idx if x[0] == 3]


def test_lookups(spark):
    table = spark.createDataFrame(
        [(5, "AC1", Decimal("1.00")), (3, "AC1", Decimal("2.00")), (7, " AC2", Decimal("3.00"))],
        "account_id bigint, number string, balance decimal(18,2)",
    )
    req = spark.createDataFrame([(1, "AC1"), (2, "AC2"), (3, "ac1")], "request_id bigint, number string")
    out = {r.request_id: (r.account_id, r.found) for r in lookup_by_key(req, table, "number", "number", ["account_id", "balance"], "account_id").collect()}
    assert out == {1: (3, True), 2: (None, False), 3: (None, False)}
    dim = spark.createDataFrame(
        [(1, 0, "OV", "Orvia"), (1, 1, "QT", "Quatra"), (2, 0, "ov", "Later Orvia"), (1, 2, " ZE", "Zeland")],
        "file_id bigint, pos int, code string, name string",
    )
    creq = spark.createDataFrame([(1, "ov"), (2, "OV"), (3, "xx"), (4, " OV"), (5, "ze")], "request_id bigint, requested string")
    got = {r.request_id: (r.name, r.found) for r in lookup_ignore_case(creq, dim, "requested", "code", ["code", "name"], ["file_id", "pos"]).collect()}
    assert got == {1: ("Orvia", True), 2: ("Orvia", True), 3: (None, False), 4: (None, False), 5: (None, False)}


def test_quantiles_rank_error(spark):
    df = spark.range(0, 10001).selectExpr("cast(id as decimal(18,2)) as balance")
    out = {r.q: r.value for r in approx_quantiles(df, "balance", [0.5, 0.9, 0.99]).collect()}
    for q, v in out.items():
        assert abs(float(v) - q * 10000) <= 0.01 * 10001


def test_null_request_keys_spread_but_never_match(spark):
    from ledgerframe.operators.lookups import with_spread_key

    table = spark.createDataFrame([(1, "A"), (2, None)], "id bigint, name string")
    req = spark.createDataFrame([(10, None), (11, 1), (12, None)], "request_id bigint, id bigint")
    out = {r.request_id: (r.name, r.found) for r in lookup_by_key(req, table, "id", "id", ["name"], "id").collect()}
    assert out == {10: (None, False), 11: ("A", True), 12: (None, False)}
    keys = [r._key for r in with_spread_key(req, req["id"]).collect()]
    assert keys[1] == 1 and keys[0] is not None and keys[0] != keys[2]
