"""Typing rules on hand-made edge cases, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import rules


def _apply(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_lenient_int(spark, ansi):
    values = ["12.7", "12.", " 12 ", "-12.7", "+5", ".5", "-0.5", "2.0", "1e2", "abc", "", "1,299",
              "3000000000", "2147483647", "-2147483648", "2147483648", "$899", "899.00", None,
              "0000000000000000000000042", "1 2", "\t3",
              "12.99999999999", "12\r", "12\n", "-.9", "+."]
    expected = [12, 12, 12, -12, 5, 0, 0, 2, None, None, None, None,
                None, 2147483647, -2147483648, None, None, 899, None,
                42, None, None, 12, None, None, 0, None]
    assert _apply(spark, values, rules.lenient_int) == expected


def test_day_first_date(spark, ansi):
    values = ["31-02-2023", "1-2-2023", "2023-02-01", "01-02-2023", " 01-02-2023", "29-02-2024", None, ""]
    expected = [None, None, None, dt.date(2023, 2, 1), None, dt.date(2024, 2, 29), None, None]
    assert _apply(spark, values, rules.day_first_date) == expected


def test_lenient_date(spark, ansi):
    values = ["2023-2-1", "2023-02-01 10:00:00", "2023-02-01T10:00", "2023", "2023-7", " 2023-02-01 ",
              "\t2023-02-01\t", "01-02-2023", "2023/02/01", "2023-02-30", "2023-13-01", "unknown", "",
              None, "12023-01-01", "2023-001-01",
              "2023 Q1", "2023-02-01 unknown", "2023-02-01 25:00", "2023-02-01T23:59:59.5Z"]
    expected = [dt.date(2023, 2, 1), dt.date(2023, 2, 1), dt.date(2023, 2, 1), dt.date(2023, 1, 1),
                dt.date(2023, 7, 1), dt.date(2023, 2, 1), dt.date(2023, 2, 1), None, None, None, None,
                None, None, None, None, None,
                None, None, None, dt.date(2023, 2, 1)]
    assert _apply(spark, values, rules.lenient_date) == expected


def test_product_name_split(spark):
    names = ["Tab (2nd Gen)", "Tab", "Tab ()", "Tab (A) Pro (B)", "Tab (A (B))", "Tab (A", "(A) Tab",
             "Tab ( )", None]
    stripped = _apply(spark, names, rules.strip_parenthetical)
    versions = _apply(
        spark, names, lambda c: rules.default_if_blank(rules.extract_parenthetical(c))
    )
    assert stripped == ["Tab", "Tab", "Tab", "Tab Pro", "Tab)", "Tab (A", " Tab", "Tab", None]
    assert versions == ["2nd Gen", "single version", "single version", "A", "A (B",
                        "single version", "A", " ", "single version"]


def test_trim_spaces_keeps_tabs_and_no_break_spaces(spark):
    values = ["  a  ", "\ta\t", " a ", " ", None]
    assert _apply(spark, values, rules.trim_spaces) == ["a", "\ta\t", " a ", "", None]


def test_utc_date_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp '2024-03-01 00:30:00 UTC' t union all select timestamp '1969-12-31 23:30:00 UTC'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {r[0] for r in times.select(rules.utc_date("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {dt.date(2024, 3, 1), dt.date(1969, 12, 31)}
