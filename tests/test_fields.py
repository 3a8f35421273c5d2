"""Splitting lines into fields and strict integer parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestloom.functions.fields import split_fields, strict_int


@pytest.mark.parametrize(
    "line, sep, expected",
    [
        ("a;;b;;", ";", ["a", "", "b"]),
        ("", ";", [""]),
        (";;;", ";", []),
        (";a", ";", ["", "a"]),
        ("a;b;c;d", ";", ["a", "b", "c", "d"]),
        ('1,"a,b",c', ",", ["1", '"a', 'b"', "c"]),
        (" x ; y ", ";", [" x ", " y "]),
        ("a;b;\r", ";", ["a", "b", "\r"]),
        ("a||b||", "||", ["a", "b"]),
        ("a.b.", ".", ["a", "b"]),
    ],
)
def test_split_fields(spark, line, sep, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line", sep).alias("t")).first().t == expected


def test_split_fields_null_line(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(split_fields("line", ";").alias("t")).first().t is None


@pytest.mark.parametrize(
    "token, expected",
    [
        ("7", 7), ("+7", 7), ("007", 7), ("-7", -7), ("-0", 0), ("00000000000000000000012", 12),
        ("2147483647", 2147483647), ("-2147483648", -2147483648),
        ("2147483648", None), ("-2147483649", None), (" 7", None), ("7 ", None), ("7.0", None),
        ("7a", None), ("", None), ("+", None), ("1e3", None), ("٣", None), ("7\n", None), ("0x1F", None),
    ],
)
def test_strict_int(spark, token, expected):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(strict_int(F.col("t")).alias("v")).first().v == expected
