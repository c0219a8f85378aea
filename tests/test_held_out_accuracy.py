"""Tests for the accuracy of tree-model queries on the holdout set."""

from __future__ import annotations

import json
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from ridgepole.queries import explanation, scoring, training
from ridgepole.queries.preparation_sql import HOLDOUT_SPLIT
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def prices(medium_dir) -> pd.Series:
    sql = f"FROM house_sales JOIN ({HOLDOUT_SPLIT}) USING (order_id) WHERE split_name = 'test'"
    return (
        run_sql(sql, medium_dir)
        .to_pandas()
        .set_index("order_id")
        .sale_price.sort_index()
    )


def join_prices(predictions_df, prices: pd.Series) -> pd.DataFrame:
    result = predictions_df.toPandas().set_index("order_id").sort_index()
    assert result.actual_price.equals(prices) and result.notna().all(axis=None)
    return result


def log_r2(predicted: pd.Series, actual: pd.Series) -> float:
    return 1 - np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2) / np.log1p(
        actual
    ).var(ddof=0)


def relative_width(lower: pd.Series, upper: pd.Series, actual: pd.Series) -> float:
    return np.log(upper / lower).mean() / np.ptp(np.log(actual).quantile([0.05, 0.95]))


def test_random_forest(spark, medium_dir, prices):
    result = join_prices(training.fit_random_forest(spark, medium_dir), prices)
    assert log_r2(result.predicted_price, prices) >= 0.84


def test_boosted_trees(spark, medium_dir, prices):
    result = join_prices(training.fit_boosted_trees(spark, medium_dir), prices)
    assert log_r2(result.predicted_price, prices) >= 0.87


@pytest.mark.parametrize(
    "query", [training.fit_boosted_trees, training.fit_random_forest]
)
def test_holdout_prices_do_not_leak_into_training(spark, awkward_dir, tmp_path, query):
    shutil.copy(f"{awkward_dir}/column_catalog.parquet", tmp_path)
    repriced_sql = f"""SELECT s.* REPLACE (if(split_name = 'test', 1, sale_price) AS sale_price)
        FROM house_sales s LEFT JOIN ({HOLDOUT_SPLIT}) USING (order_id) ORDER BY -order_id"""
    pq.write_table(run_sql(repriced_sql, awkward_dir), tmp_path / "house_sales.parquet")
    before, after = (
        query(spark, path).drop("actual_price") for path in (awkward_dir, tmp_path)
    )
    assert sorted(before.collect()) == sorted(after.collect())


def test_quantile_boosters(spark, medium_dir, prices):
    result = join_prices(training.fit_quantile_boosters(spark, medium_dir), prices)
    assert 0.84 <= prices.between(result.price_lower, result.price_upper).mean() <= 0.95
    assert relative_width(result.price_lower, result.price_upper, prices) <= 0.5
    assert (result.price_upper / result.price_lower).std() > 0.05
    assert log_r2(result.predicted_price, prices) >= 0.85


def test_price_distribution(spark, medium_dir, prices):
    result = join_prices(training.fit_price_distribution(spark, medium_dir), prices)
    assert (np.diff(result.loc[:, "q05":"q95"]) >= 0).all()
    assert 0.85 <= prices.between(result.q05, result.q95).mean() <= 0.98
    assert 0.42 <= prices.between(result.q25, result.q75).mean() <= 0.68
    assert relative_width(result.q05, result.q95, prices) <= 0.55
    assert min(log_r2(result.q50, prices), log_r2(result.mean_price, prices)) >= 0.82


def test_trained_booster_attributions_sum_to_prediction(spark, medium_dir, prices):
    result = explanation.explain_trained_booster(spark, medium_dir).toPandas()
    by_sale = result.groupby("order_id")
    assert result.notna().all(axis=None) and by_sale.size().nunique() == 1
    total = by_sale.base_value.first() + by_sale.attribution.sum()
    assert_allclose(total, by_sale.log_prediction.first(), atol=1e-9)
    assert log_r2(np.expm1(total), prices) >= 0.87


def test_end_to_end_run_beats_untuned_booster_with_calibrated_intervals(
    spark, medium_dir, prices
):
    result = join_prices(
        training.run_end_to_end(spark, medium_dir).where("split_name = 'test'"), prices
    )
    untuned = join_prices(
        training.fit_boosted_trees(spark, medium_dir), prices
    ).predicted_price
    assert set(result.model_name) == {"booster"}
    assert log_r2(result.predicted_price, prices) >= max(0.84, log_r2(untuned, prices))
    assert 0.82 <= prices.between(result.price_lower, result.price_upper).mean() <= 0.95


def test_distribution_variants(spark, medium_dir):
    metrics_df = training.train_distribution_model(spark, medium_dir)
    result = metrics_df.toPandas().set_index("target_scale")
    assert (result.r2 >= 0.8).all() and result.coverage_pct.between(85, 98).all()
    assert set(result.rmse_delta) == {result.rmse["raw"] - result.rmse["log"]}
    assert list(result.index[result.is_winner]) == [result.rmse.idxmin()]


def test_pretrained_model_returns_increasing_quantiles_for_every_listing(
    spark, awkward_dir
):
    result = scoring.score_with_pretrained_model(spark, awkward_dir).toPandas()
    assert len(result) == len(pd.read_parquet(f"{awkward_dir}/listings.parquet"))
    assert (np.diff(result.loc[:, "q05":"q95"], prepend=0) > 0).all()
