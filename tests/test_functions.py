import pytest
from pyspark.sql import functions as F

from metaloom.functions.names import qualified_name
from metaloom.functions.selection import Selection, parse_selection
from metaloom.functions.text import clean_description, is_blank, join_name_parts, split_list
from metaloom.functions.times import (iso_literal_millis, iso_to_millis, millis_to_iso,
                                      text_to_millis)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("<p>a  b</p> ", "a b "), ("a<br>b", "ab"), ("<>", "<>"), (None, None),
    ("x \t\ny", "x y"), ("<b\n>bold</b>", "bold"),
])
def test_clean_description(spark, text, expected):
    assert one(spark, clean_description, text) == expected


def test_clean_description_cuts_before_stripping(spark):
    text = "a" * 99_998 + "<b>tail"
    out = one(spark, clean_description, text)
    assert out == "a" * 99_998 + "<b"
    assert len(one(spark, clean_description, "x" * 150_000)) == 100_000


@pytest.mark.parametrize("text,blank", [
    (None, True), ("", True), (" \t\n", True), (" ", True), ("\u001c\u001f", True),
    ("　 ", True), ("a", False), ("<p></p>", False), (" . ", False),
])
def test_is_blank(spark, text, blank):
    assert one(spark, is_blank, text) is blank


@pytest.mark.parametrize("text,items", [
    (" a@x, b@y,, c ,", ["a@x", "b@y", "c"]), (" , ", []), ("", []), ("  ,  ,  ", []),
    (None, None), ("a,a", ["a", "a"]), ("\tA@X ", ["A@X"]),
])
def test_split_list(spark, text, items):
    assert one(spark, split_list, text) == items


def test_join_name_parts(spark):
    df = spark.createDataFrame([("  Ana", None), (None, None), ("A", "B"), (None, " Lee ")],
                               "a string, b string")
    got = [r[0] for r in df.select(join_name_parts(F.col("a"), F.col("b"))).collect()]
    assert got == ["Ana", None, "A B", "Lee"]


@pytest.mark.parametrize("text,ms", [
    ("2024-01-01T00:30:48Z", 1704069048000), ("2024-01-01T00:30:48+00:00", 1704069048000),
    ("2024-01-01T02:30:48+02:00", 1704069048000), ("2021-10-03T03:40:03.140Z", 1633232403140),
    ("2024-01-01", None), ("n/a", None), (None, None), ("2024-01-01T00:30:48", None),
])
def test_iso_to_millis(spark, text, ms):
    assert one(spark, iso_to_millis, text) == ms


def test_text_to_millis_takes_digits_as_ms(spark):
    assert one(spark, text_to_millis, "1633232403140") == 1633232403140
    assert one(spark, text_to_millis, "12ab") is None


def test_millis_to_iso_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert one(spark, millis_to_iso, 1704069048999, "bigint") == "2024-01-01T00:30:48Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_qualified_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(qualified_name("c/d", "x", "y")).collect()]
    assert got == ["c/d/a/b", None]


def test_selection_parsing():
    assert parse_selection('{"a": ["p"], "b": {"q": {}}, "c": []}') == {
        "a": ["p"], "b": ["q"], "c": []}
    with pytest.raises(ValueError):
        parse_selection("{not json")
    assert Selection.of("{}", '{"x": []}').mode == "exclude"
    assert Selection.of('{"y": []}', '{"x": []}').mode == "include"
    assert Selection.of(None, "").mode == "none"


def test_literal_parsing():
    assert iso_literal_millis("2024-02-01T00:00:00Z") == 1706745600000
