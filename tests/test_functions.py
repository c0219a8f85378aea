"""Tests for the SQL expression builders."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.functions import statistics
from ridgepole.functions.hashing import key_hash
from ridgepole.functions.sql import aggregate, literal, project
from ridgepole.runtime import small_table
from tests.samples import EDGE_CASE_STRINGS


def evaluate(spark, expression: str):
    return spark.range(1).selectExpr(expression).first()[0]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(codec="utf-8"))),
    st.lists(st.floats(allow_nan=False)),
)
def test_literals_round_trip(spark, strings, numbers):
    for values in ([*EDGE_CASE_STRINGS, *strings], numbers):
        assert evaluate(spark, literal(values)) == values


def test_project_handles_special_column_names(spark):
    names = ["1st Flr SF", "Year Remod/Add", "a.b", "back`tick", "rows"]
    df = project(spark.range(1), **dict.fromkeys(names, "id"))
    assert project(df, *names).columns == names


def test_key_hash_is_md5_prefix(spark):
    assert evaluate(spark, key_hash("42", "7")) == 1409445407


def test_rounds_half_to_even(spark):
    values = literal([0.5, 1.5, 2.5, -0.5, 1e30])
    rounded = evaluate(spark, f"transform({values}, x -> {statistics.whole('x')})")
    assert rounded == [0, 2, 2, 0, None]


def test_rounded_percent_matches_exact_arithmetic(spark):
    cases = [
        (part, total) for part in range(0, 4000, 7) for total in (3, 20_000, 160_000)
    ]
    df = small_table(spark, cases, "part bigint, total bigint")
    percent_expr = statistics.rounded_percent("part", "total", 2)
    result = [row[0] for row in df.selectExpr(percent_expr).collect()]
    assert result == [
        round(Fraction(10_000 * part, total)) / 100 for part, total in cases
    ]


def test_correlation_skips_null_pairs_and_is_null_for_constant_columns(spark):
    points = [(1, 1, 0.1), (2, 3, 0.1), (None, 9, 5.0), (4, 4, 0.1)]
    df = small_table(spark, points, "x int, y int, flat double").repartition(3)
    result = aggregate(
        df, r=statistics.correlation("x", "y"), none=statistics.correlation("x", "flat")
    ).first()
    assert result == (pytest.approx(13 / 14), None)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1, 2, 3, 10], 1.763633), ([4, 4, 4], 0.0), ([1, 2], None)],
)
def test_skewness_is_bias_corrected(spark, values, expected):
    df = small_table(spark, zip(values), "x int")
    skewness_expr = statistics.sample_skewness("x", str(sum(values) / len(values)))
    assert aggregate(df, s=skewness_expr).first().s == pytest.approx(expected)
