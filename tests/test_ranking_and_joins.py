"""Tests for exact ranks, quantiles and lookup joins on skewed data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ridgepole.operators import joins, ranking
from ridgepole.runtime import collect_at_most, small_table

QUANTILE_LEVELS = {"lowest": 0.0, "q1": 0.25, "middle": 0.5, "q9": 0.9, "highest": 1.0}


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "hot": rng.normal(0, 1e5, 9_000),
        "ties": rng.integers(-2, 3, 500).astype(float),
        "narrow": 1e9 + rng.random(301),
        "extreme": np.array([-1e300, -1e-300, 0.0, 1e-300, 1e300]),
        "single": np.array([3.5]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return small_table(spark, records, "name string, value double").repartition(5)


@pytest.mark.parametrize("rescan", [False, True])
def test_exact_quantiles_match_numpy(rows, groups, rescan):
    result = ranking.exact_quantiles(
        rows, ["name"], "value", QUANTILE_LEVELS, rescan=rescan
    ).collect()
    assert {row.name for row in result} == set(groups)
    for name, count, *quantiles in result:
        assert count == len(groups[name])
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(QUANTILE_LEVELS.values())), 1e-12
        )


def test_exact_quantiles_treat_weights_as_row_counts(spark):
    df = small_table(spark, [(1, 3), (2, 0), (5, 1), (9, 2)], "value int, n int")
    assert ranking.exact_quantiles(df, [], "value", {"m": 0.5}, "n").first() == (6, 3.0)
    assert ranking.exact_quantiles(df.limit(0), [], "value", {"m": 0.5}).first() == (
        0,
        None,
    )


def test_running_totals_count_smaller_values(rows, groups):
    ranked_df = ranking.running_totals(
        rows.dropna(subset="value"), ["name"], ["value"], {"n": "1"}
    )
    for row in ranked_df.collect():
        values = groups[row.name]
        expected = (
            (values < row.value).sum(),
            (values == row.value).sum(),
            len(values),
        )
        assert (row.n_before, row.n, row.n_total) == expected


def test_approximate_quantiles_are_within_rank_error(rows, groups):
    for row in ranking.approximate_quantiles(
        rows, ["name"], "value", QUANTILE_LEVELS, 0.005
    ).collect():
        values = groups[row.name]
        for name, level in QUANTILE_LEVELS.items():
            assert (values < row[name]).mean() <= level + 0.005
            assert (values <= row[name]).mean() >= level - 0.005


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    key = "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 7 = 0 THEN NULL WHEN id % 5 = 0 THEN 9 ELSE id END"
    facts = spark.range(0, 900, 1, 6).selectExpr("id", f"{key} AS key")
    lookup = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS label")
    salted = joins.join_lookup(facts, lookup, ["key"], how)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    pd.testing.assert_frame_equal(
        salted.orderBy("id").toPandas(),
        facts.join(lookup, "key", how).orderBy("id").toPandas(),
    )


def test_large_table_that_compresses_well_is_not_broadcast(spark, tmp_path):
    spark.range(40).selectExpr("id", "repeat('x', 1000000) AS text").write.parquet(
        f"{tmp_path}/t"
    )
    df = spark.read.parquet(f"{tmp_path}/t")
    assert not joins.fits_broadcast(df)
    assert joins.fits_broadcast(df.select("id"))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
