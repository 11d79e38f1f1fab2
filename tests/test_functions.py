"""Tests for rounding, probabilities, parsing and quoting against Python reference results."""

from __future__ import annotations

import csv
import datetime
import math
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statloom.functions import numbers, parsing, probability
from statloom.functions.hashing import random_bucket, random_uniform
from statloom.functions.sql import quoted, sql_double, sql_string
from statloom.sources.tables import literal_table
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import student_t_p_value


def collect_column(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def test_fractions_round_ties_exactly(table):
    pairs = [(n, d) for n in range(-40, 41) for d in (1, 3, -32, 160, 20_000, 10**15)]
    df = table("n bigint, d bigint", pairs)
    half_even = [float(round(Fraction(n, d), 4)) for n, d in pairs]
    assert (
        collect_column(df, numbers.rounded_fraction("n", "d", half_even=True))
        == half_even
    )
    half_up = [
        (Decimal(n) / d).quantize(Decimal("0.0001"), "ROUND_HALF_UP") for n, d in pairs
    ]
    assert collect_column(df, numbers.rounded_quotient("n", "d", 4)) == half_up


def test_quotient_just_below_tie_rounds_down(table):
    rows = [(49_999_999_999.0, 1e13), (1.0, 0.0), (1e30, 1.0), (1e40, 1.0), (None, 1.0)]
    quotient = numbers.rounded_quotient("n", "d", 2)
    assert collect_column(table("n double, d double", rows), quotient) == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_format_quotient(table):
    labels = {
        (1_000_500, 800): "1,250.63",
        (100.1, 20): "5.01",
        (-100.1, 20): "-5.01",
        (0, 7): "0.00",
        (-1, 1000): "0.00",
        (1, 1e-9): "1,000,000,000.00",
        (5, 0): None,
        (None, 3): None,
    }
    df = table("price double, area double", labels)
    assert collect_column(df, numbers.format_quotient("price", "area")) == list(
        labels.values()
    )


def test_normal_cdf_is_accurate_in_extreme_tail(table):
    z_scores = [z / 10 for z in range(-200, 90)]
    actual = collect_column(
        table("z double", zip(z_scores)), probability.normal_cdf("z")
    )
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_student_t_p_values(table):
    cases = [
        (t, v)
        for t in (0, -0.3, 1, 2.5, 8, 300)
        for v in (1, 2, 5, 29, 33, 400, 100_000)
    ]
    expected = [student_t_p_value(t, v) for t, v in cases]
    cases += [(1.959963985, 10**13), (math.inf, 1), (math.inf, 9), (1, 0), (None, 5)]
    expected += [0.05, 0, 0, None, None]
    actual = collect_column(
        table("t double, v bigint", cases), probability.student_p_value("t", "v")
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_parse_number_accepts_only_finite_decimals(table):
    valid = {"1": 1, "-2.": -2, "+.5": 0.5, "1E3": 1000, "007": 7}
    invalid = (
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1,000",
        "$5",
        "1e999",
        "1d",
        "0x1p3",
        "1\n",
        "١",
    )
    df = table("text string", zip([*valid, *invalid]))
    expected = [*valid.values(), *[None] * len(invalid)]
    assert collect_column(df, F.expr(parsing.parse_number("text"))) == expected


def test_parse_date_accepts_only_valid_dates(table):
    valid = {
        "2/29/2020": (2020, 2, 29),
        "01/02/0999": (999, 1, 2),
        "10/9/1582": (1582, 10, 9),
    }
    invalid = (
        "2/29/1500",
        "13/1/2020",
        "0/1/2020",
        "1/1/20",
        "001/1/2020",
        "2020-01-01",
    )
    df = table("text string", zip([*valid, *invalid]))
    expected = [
        *(datetime.date(*ymd) for ymd in valid.values()),
        *[None] * len(invalid),
    ]
    assert collect_column(df, F.expr(parsing.parse_date("text"))) == expected


def unquoted_fields_expr():
    return F.expr(
        f"transform({parsing.split_fields('line')}, field -> {parsing.unquote('field')})"
    )


@st.composite
def cut_lines(draw) -> str:
    """Generate a CSV line of well-formed fields, possibly truncated at an arbitrary position."""
    unquoted_field = st.text("a é\\#'\t", max_size=3)
    quoted_content = st.text('a ,"\\\n', max_size=5)
    quoted_field = quoted_content.map(lambda text: '"' + text.replace('"', '""') + '"')
    line = ",".join(
        draw(st.lists(unquoted_field | quoted_field, min_size=1, max_size=6))
    )
    return line[: draw(st.integers(1, 40))]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(cut_lines(), min_size=100, max_size=100))
def test_split_fields_matches_csv_reader(spark, lines):
    df = literal_table(spark, zip(lines), "line string")
    assert collect_column(df, unquoted_fields_expr()) == [
        next(csv.reader([line])) or [""] for line in lines
    ]


def test_long_field_is_not_truncated(table):
    line = '"' + 'a""' * 200_000 + '",end'
    assert collect_column(table("line string", [(line,)]), unquoted_fields_expr()) == [
        ['a"' * 200_000, "end"]
    ]


def test_string_literals_round_trip_in_spark_and_duckdb(spark):
    strings = (*EDGE_CASE_STRINGS, "''", "\\'", "\\", "${env:HOME}", "{x}")
    statement = "SELECT " + ", ".join(map(sql_string, strings))
    assert (
        tuple(spark.sql(statement).first())
        == strings
        == duckdb.sql(statement).fetchall()[0]
    )


def test_doubles_and_identifiers_round_trip_through_sql(spark):
    values = (0.1 + 0.2, -1e-320, 1.7e308, -math.inf, None)
    assert tuple(spark.range(1).selectExpr(*map(sql_double, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a`.b c')}").columns == ["a`.b c"]


def test_hash_based_random_values_are_uniform(spark):
    draws = (
        spark.range(20_000)
        .select(random_uniform(1, "id"), random_bucket(4, 1, "id"))
        .toPandas()
    )
    uniforms, buckets = (draws[name] for name in draws)
    assert list(uniforms.quantile([0, 0.25, 1])) == pytest.approx(
        [0, 0.25, 1], abs=0.01
    )
    assert list(buckets.value_counts(normalize=True)) == pytest.approx(
        [0.25] * 4, abs=0.01
    )
