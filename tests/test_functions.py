"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_decimal, parse_integer, rate_decimal, rate_pct
from snapreg.functions.text import (county_key, county_key_strict, normalize_header, normalize_header_col,
                                    normalized_names, null_token_to_null, upper_status)
from snapreg.sources.history_feed import split_fields


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_decimal(spark):
    vals = ["12", "12.0", " 12 ", "-1", "1,200", "N/A", "", None, "1e3", "unknown", "Infinity", "1f", "\t7\t",
            ".5", "+3.5E-1"]
    got = [r[0] for r in one_col(spark, vals).select(parse_decimal("v", "float")).collect()]
    assert got == [12.0, 12.0, 12.0, -1.0, None, None, None, None, 1000.0, None, None, None, 7.0, None,
                   pytest.approx(0.35)]


def test_parse_integer(spark):
    got = [r[0] for r in one_col(spark, ["12", " 7 ", "-3", "1.5", "", None]).select(parse_integer("v")).collect()]
    assert got == [12, 7, -3, None, None, None]


def test_county_keys(spark):
    vals = ["  Yarrow Mesa ", "\tquillan mesa", " ", "Yarrow Mesa ", None, "ÉLAN"]
    rows = one_col(spark, vals).select(county_key("v"), county_key_strict("v")).collect()
    assert [r[0] for r in rows] == ["yarrow mesa", "\tquillan mesa", "", "yarrow mesa ", None, "élan"]
    assert [r[1] for r in rows] == ["yarrow mesa", "quillan mesa", "", "yarrow mesa", None, "élan"]


def test_upper_status_keeps_spaces(spark):
    got = [r[0] for r in one_col(spark, ["Licensed", "LICENSED ", None]).select(upper_status("v")).collect()]
    assert got == ["LICENSED", "LICENSED ", None]


def test_null_tokens(spark):
    got = [r[0] for r in one_col(spark, ["", "N/A", "NaN", "none", "null", " ", "x"]).select(
        null_token_to_null("v")).collect()]
    assert got == [None, None, None, "none", None, " ", "x"]


@pytest.mark.parametrize("part,whole,want", [(1, 3, 33.33), (1, 32, 3.13), (23, 4000, 0.58), (0, 5, 0.0),
                                              (5, 5, 100.0), (1, 8, 12.5), (1, 16, 6.25), (1, 0, None)])
def test_rate_rounds_half_up(spark, part, whole, want):
    df = spark.createDataFrame([(part, whole)], "k bigint, n bigint")
    row = df.select(rate_pct("k", "n"), rate_decimal("k", "n")).first()
    assert row[0] == want
    assert (None if row[1] is None else float(row[1])) == want


def test_rate_one_place(spark):
    df = spark.createDataFrame([(1, 16), (1, 3)], "k bigint, n bigint")
    assert [r[0] for r in df.select(rate_pct("k", "n", 1)).collect()] == [6.3, 33.3]


def test_header_rule():
    assert normalize_header(" Bed-Count (Total) ") == "bed_count_total"
    assert normalize_header("A - B") == "a___b"
    assert normalize_header("Facility ID") == "facility_id"
    with pytest.raises(ValueError):
        normalized_names(["A B", "a-b"])


def test_header_rule_as_column(spark):
    names = [" Bed-Count (Total) ", "A - B", " Year", "Beds (Licensed)"]
    got = [r[0] for r in one_col(spark, names).select(normalize_header_col("v")).collect()]
    assert got == [normalize_header(n) for n in names]


def test_split_fields(spark):
    recs = ['a,"b ""x"", c",d', ",,", '"",x', 'one', 'a,"multi\nline",b', 'x,"open']
    got = [r[0] for r in one_col(spark, recs).select(split_fields(F.col("v"))).collect()]
    assert got[0] == ["a", 'b "x", c', "d"]
    assert got[1] == ["", "", ""]
    assert got[2] == ["", "x"]
    assert got[3] == ["one"]
    assert got[4] == ["a", "multi\nline", "b"]
    assert len(got[5]) == 2
