"""Column helpers on single made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.functions import default_if_null, json_field, period_label, round_money, safe_cast
from cabflow.operators.reports import sort_desc


@pytest.mark.parametrize("column, expected", [
    (lambda: period_label(F.lit(dt.date(2019, 3, 9))), "2019-03"),
    (lambda: period_label(F.lit(dt.date(2019, 3, 9)), "yyyy_MM"), "2019_03"),
    (lambda: safe_cast(F.lit("7.5"), "int", lenient=True), 8),
    (lambda: safe_cast(F.lit("6.5"), "int", lenient=True), 6),
    (lambda: safe_cast(F.lit("x"), "int", lenient=True), None),
    (lambda: safe_cast(F.lit("x"), "double", lenient=True), None),
    (lambda: default_if_null(F.lit(None).cast("int"), 3), 3),
    (lambda: round_money(F.lit("2.345").cast("decimal(10,3)")).cast("string"), "2.35"),
    (lambda: json_field(F.lit('{"a": "1"}'), "a", "none"), "1"),
    (lambda: json_field(F.lit('{"a": null}'), "a", "none"), None),
    (lambda: json_field(F.lit("{}"), "a", "none"), "none"),
])
def test_column_helpers(spark, column, expected):
    assert spark.range(1).select(column()).first()[0] == expected


def test_strict_cast_fails_the_job(spark):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        spark.createDataFrame([("x",)], "a string").select(safe_cast("a", "int")).collect()


def test_sort_desc_puts_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "a int")
    assert [r.a for r in sort_desc(df, "a").collect()] == [3, 1, None]
