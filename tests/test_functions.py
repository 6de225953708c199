"""Column functions: lenient parsing, whitespace, ratios and non-finite cleaning."""

import math

import pytest
from pyspark.sql import functions as F

from aerolume.functions import blank_to_null, iso_utc, parse_decimal, parse_integer, safe_ratio, strip_whitespace
from aerolume.operators import sanitize_non_finite


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("12", 12), ("+7", 7), ("-3", -3), ("007", 7),
    ("1.5", None), ("12.0", None), ("1e3", None), ("1,5", None), ("0x1F", None),
    (" 12", None), ("12 ", None), ("", None), ("n/d", None), (None, None),
    ("99999999999999999999", None),
])
def test_parse_integer(spark, text, expected):
    assert one(spark, parse_integer, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1.5", 1.5), ("-2", -2.0), ("1.", 1.0), (".5", 0.5), ("1e3", 1000.0), ("2.5E-1", 0.25),
    ("1234,5", None), ("1d", None), ("1f", None), ("n/d", None), ("", None), (" 1", None), (None, None),
    ("inf", math.inf), ("-Infinity", -math.inf),
])
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


def test_parse_decimal_keeps_nan(spark):
    assert math.isnan(one(spark, parse_decimal, "NaN"))


@pytest.mark.parametrize("text,expected", [
    ("\tSP ", "SP"), (" SP ", "SP"), ("S P", "S P"), (" RJ\n", "RJ"), ("", ""),
])
def test_strip_whitespace(spark, text, expected):
    assert one(spark, strip_whitespace, text) == expected


@pytest.mark.parametrize("text", [" ", "\t", "  ", "", None])
def test_blank_to_null(spark, text):
    assert one(spark, blank_to_null, text) is None


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 4.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, 0.75, None]


def test_sanitize_non_finite_at_any_depth(spark):
    df = spark.createDataFrame(
        [(float("nan"), {"x": float("inf"), "y": 1.0}, [float("-inf"), 2.0], {"k": float("nan")})],
        "a double, s struct<x:double,y:double>, l array<double>, m map<string,double>",
    )
    r = sanitize_non_finite(df).first()
    assert r["a"] is None and r["s"]["x"] is None and r["s"]["y"] == 1.0
    assert r["l"] == [None, 2.0] and r["m"] == {"k": None}


def test_iso_utc_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1_700_000_000_123_456,)], "us bigint").select(F.timestamp_micros("us").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(iso_utc("t")).first()[0] == "2023-11-14T22:13:20.123456+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
