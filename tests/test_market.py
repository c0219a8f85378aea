"""Tests comparing the price index with hand-computed values and a regression on year indicators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ridgepole.housing.columns import DEFAULT_CATALOG
from ridgepole.plans import market
from ridgepole.queries.common_sql import NUMERIC_FEATURES
from ridgepole.queries.exploration import price_index_by_year
from ridgepole.queries.preparation_sql import BUILD_FEATURE_TABLE
from tests.comparing import run_sql
from tests.samples import houses


def sale(year: int | None, area: int, price: int | None) -> dict:
    return {"yr_sold": year, "gr_liv_area": area, "sale_price": price}


def test_price_index_falls_while_larger_houses_raise_the_median(spark):
    # price + 1 doubles with the area and is 10% lower in 2009. The age features are collinear with
    # the sale year here, so they must not absorb any of that drop from the year effects.
    sales_df = houses(
        spark,
        *[sale(2006, 1_000, 99_999)] * 2,
        sale(2006, 2_000, 199_999),
        sale(2009, 1_000, 89_999),
        sale(2009, 2_000, 179_999),
        sale(None, 1_000, 5),
        sale(2007, 1_000, 0),
        sale(2008, 1_000, None),
    )
    assert market.price_index(sales_df, DEFAULT_CATALOG).collect() == [
        (2006, 3, 99_999, 100, None),
        (2009, 2, 134_999, pytest.approx(90), pytest.approx(-10)),
    ]


def test_price_index_matches_regression_on_year_indicators(spark, awkward_dir):
    features = (
        run_sql(BUILD_FEATURE_TABLE, awkward_dir).to_pandas().set_index("order_id")
    )
    raw = pd.read_parquet(f"{awkward_dir}/house_sales.parquet").set_index("order_id")
    features = features.loc[raw.index[(raw.sale_price > 0) & raw.yr_sold.notna()]]
    numeric_features = (
        features[list(NUMERIC_FEATURES)].drop(columns="yr_sold").fillna(0)
    )
    variables = numeric_features.join(features.indicators.str.get_dummies()).astype(
        float
    )
    variables["target"] = np.log1p(features.sale_price)
    year_indicators = pd.get_dummies(features.yr_sold).to_numpy(float)
    year_means = np.linalg.lstsq(year_indicators, variables)[0]
    demeaned = variables.to_numpy() - year_indicators @ year_means
    weights = np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1], rcond=1e-12)[0]
    year_effects = year_means[:, -1] - year_means[:, :-1] @ weights

    result = price_index_by_year(spark, awkward_dir).toPandas().sort_values("yr_sold")
    price_stats = (
        features.groupby("yr_sold").sale_price.agg(["size", "median"]).reset_index()
    )
    assert_allclose(result[["yr_sold", "sale_count", "median_price"]], price_stats)
    assert_allclose(
        result.price_index, 100 * np.exp(year_effects - year_effects[0]), rtol=1e-6
    )
    assert_allclose(result.change_pct, 100 * result.price_index.pct_change())


def test_price_index_is_empty_without_priced_sales(spark):
    assert market.price_index(
        houses(spark, sale(2006, 900, None)), DEFAULT_CATALOG
    ).isEmpty()


def test_price_index_raises_on_too_many_years(spark, monkeypatch):
    monkeypatch.setattr(market, "MAX_YEARS", 1)
    with pytest.raises(ValueError, match="sale years"):
        market.price_index(houses(spark, {}, {"yr_sold": 2010}), DEFAULT_CATALOG)
