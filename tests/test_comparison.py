"""Tests for comparing two prediction tables with duplicate join keys."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from ridgepole.operators.scoring import evaluate_predictions, publish
from ridgepole.queries import comparison, comparison_sql
from ridgepole.runtime import small_table
from ridgepole.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, run_sql

_rng = random.Random(0)
CASES = {
    "gaps on every bin edge": [
        [(1, 0), (1, 30), *((_rng.randrange(9), _rng.randrange(31)) for _ in range(80))]
        for _ in "ab"
    ],
    "tied gaps": [[(1, 5), (2, 0), (2, 10)], [(1, 0), (1, 10), (2, 5)]],
    "one gap": [[(1, 7), (1, 7), (2, 7)], [(1, 4), (2, 4), (3, 9)]],
    "no pairs": [[(1, 7)], [(2, 4)]],
}


def scores(spark, pairs):
    scored_at = datetime(2011, 1, 1)
    rows = [
        (key, 0, scored_at, float(price), 0.0, float(price % 4), 10 + key)
        for key, price in pairs
    ]
    return small_table(spark, rows, SCHEMAS["scores_a"])


@pytest.mark.parametrize("case", CASES)
def test_comparison_metrics_match_reference_sql(spark, tmp_path, case):
    for model, pairs in zip("ab", CASES[case]):
        scores(spark, pairs).coalesce(2).write.parquet(
            f"{tmp_path}/scores_{model}.parquet"
        )
    for query in (
        comparison.model_agreement,
        comparison.disagreement_histogram,
        comparison.predicted_vs_actual_density,
    ):
        sql = getattr(comparison_sql, query.__name__.upper())
        assert_same_rows(
            query(spark, str(tmp_path)).toArrow(), run_sql(sql, str(tmp_path))
        )


def test_published_interval_bounds_are_ordered_and_inclusive(spark):
    rows = [(2.5, 10.6, 9.4, 11), (1.5, None, 3.0, 0)]
    schema = "estimate double, bound_low double, bound_high double, paid bigint"
    df = small_table(spark, rows, schema)
    published = publish(df, actual="paid")
    assert published.collect() == [
        (2, 9, 11, 1, 11, -9, 81.82),
        (2, None, None, None, 0, 2, None),
    ]
    assert evaluate_predictions(published).first() == (2, 1, 9, 81.82, 1, 100)
