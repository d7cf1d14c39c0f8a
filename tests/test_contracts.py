from metaloom.operators.contracts import ColumnRule, Contract, validate_contract, validate_stored


def test_contract_reports_each_rule(spark):
    df = spark.createDataFrame(
        [("a", "1", {"x": "YES"}), (None, "2", {"x": "MAYBE"}), ("c", "z", {"x": None})],
        "name string, n string, s struct<x:string>")
    contract = Contract("t", (
        ColumnRule("name", "string", nullable=False),
        ColumnRule("n", "bigint", coerce=True),
        ColumnRule("s.x", "string", isin=("YES", "NO"), str_matches="^[A-Z]+$"),
        ColumnRule("missing", "string"),
        ColumnRule("optional", "string", required=False),
    ), min_rows=5)
    got = {(r["rule"], r["column"]): (r["success"], r["violations"])
           for r in validate_contract(df, contract).collect()}
    assert got[("not_null", "name")] == (False, 1)
    assert got[("dtype", "n")] == (False, 1)
    assert got[("isin", "s.x")] == (False, 1)
    assert got[("str_matches", "s.x")] == (True, 0)
    assert got[("exists", "missing")][0] is False
    assert got[("exists", "optional")][0] is True
    assert got[("min_rows", None)] == (False, 1)
    assert got[("dtype", "name")] == (True, 0)


def report(lines, contract):
    return {(r["rule"], r["column"]): (r["success"], r["violations"]) for r in validate_stored(lines, contract).collect()}


def test_stored_documents_are_checked_by_the_types_they_have(spark):
    # Made-up documents: one field changes its type, one is sometimes missing, one line is cut off.
    lines = spark.createDataFrame([(v,) for v in (
        '{"name": "a", "n": 1, "s": {"x": "YES", "flag": true}, "none": null}',
        '{"name": 5, "n": "2", "s": {"x": "MAYBE", "flag": false}, "none": null}',
        '{"name": "c", "n": "z", "s": {"flag": null}}', '{"name": "d"', "[1]")], "value string")
    contract = Contract("t", (
        ColumnRule("name", "string", nullable=False), ColumnRule("n", "bigint", coerce=True),
        ColumnRule("s.x", "string", isin=("YES", "NO"), str_matches="^[A-Z]+$"),
        ColumnRule("s.flag", "boolean", nullable=False), ColumnRule("none", "string"),
        ColumnRule("missing", "string"), ColumnRule("optional", "string", required=False)), min_rows=9)
    got = report(lines.where("value LIKE '{%}'"), contract)
    assert got[("dtype", "name")] == (False, None) and got[("not_null", "name")] == (True, 0)
    assert got[("dtype", "n")] == (False, 1)
    assert got[("isin", "s.x")] == (False, 1) and got[("str_matches", "s.x")] == (True, 0)
    assert got[("dtype", "s.flag")] == (True, 0) and got[("not_null", "s.flag")] == (False, 1)
    assert got[("dtype", "none")] == (True, 0)
    assert got[("exists", "missing")] == (False, None) and got[("exists", "optional")] == (True, None)
    assert got[("min_rows", None)] == (False, 1) and got[("json", None)] == (True, 0)
    assert report(lines, contract)[("json", None)] == (False, 2)
    assert report(lines.limit(0), contract)[("exists", "name")] == (False, None)
