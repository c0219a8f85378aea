"""Tests for the two-model study's output rows, accuracy and saved reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from ridgepole.queries import training
from ridgepole.queries.preparation_sql import HOLDOUT_SPLIT
from ridgepole.sources.bundles import load_bundle
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


@pytest.fixture(scope="module")
def prices(spark, medium_dir, folder) -> pd.DataFrame:
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(training, "scratch_path", lambda *_: str(folder))
        result_df = training.run_two_model_study(spark, medium_dir)
    assert {dtype for _, dtype in result_df.drop("segment", "model_name").dtypes} == {
        "bigint"
    }
    return result_df.toPandas()


def test_every_sale_and_probe_has_one_row(prices, medium_dir):
    sales = prices[prices.probe_no.isna()]
    probes = prices[prices.probe_no.notna()]
    raw = pd.read_parquet(f"{medium_dir}/house_sales.parquet")
    split = run_sql(HOLDOUT_SPLIT, medium_dir).to_pandas()
    expected = dict.fromkeys(raw.order_id, "unpriced") | dict(
        zip(split.order_id, split.split_name)
    )
    assert dict(zip(sales.order_id, sales.segment)) == expected

    base_ids = pd.read_parquet(f"{medium_dir}/probe_bases.parquet").order_id
    assert probes.order_id.value_counts().to_dict() == dict.fromkeys(base_ids, 50)
    assert set(probes.segment) == {"spread", "outlier", "pair"}
    assert not prices.duplicated(["order_id", "probe_no"]).any()


def test_bounds_and_gaps_are_consistent(prices):
    assert set(prices.model_name) == {"booster"}
    assert (prices.lower_a <= prices.upper_a).all()
    assert prices.price_b.between(prices.lower_b, prices.upper_b).all()
    assert (prices.gap == prices.price_a - prices.price_b).all()


@pytest.mark.parametrize(
    ("side", "least_r2", "coverage"),
    [("a", 0.84, (0.82, 0.95)), ("b", 0.8, (0.85, 0.98))],
)
def test_both_models_are_accurate_on_holdout_set(prices, side, least_r2, coverage):
    test = prices[prices.segment == "test"]
    actual = np.log1p(test.actual_price)
    predicted = np.log1p(test[f"price_{side}"])
    assert 1 - np.square(actual - predicted).mean() / actual.var(ddof=0) >= least_r2
    actual_coverage = test.actual_price.between(
        test[f"lower_{side}"], test[f"upper_{side}"]
    ).mean()
    assert coverage[0] <= actual_coverage <= coverage[1]
    mean_price_by_probe = prices.groupby("probe_no")[f"price_{side}"].mean()
    assert mean_price_by_probe[4029] > mean_price_by_probe[4000]


def test_reports_match_saved_bundles(spark, prices, folder):
    holdout_metrics = pd.read_parquet(folder / "reports" / "held_out").set_index(
        "metric"
    )
    for side, model in (("a", "winner"), ("b", "second")):
        metadata = load_bundle(spark, f"{folder}/models/{model}/bundle").metadata
        assert (
            holdout_metrics[f"value_{side}"].to_dict().items()
            <= metadata["test_metrics"].items()
        )
        assert (
            holdout_metrics[f"value_{side}"]["test_rows"]
            == (prices.segment == "test").sum()
        )
    assert len(pd.read_parquet(folder / "reports" / "sales" / "head_to_head")) == 3
    agreement = pd.read_parquet(folder / "reports" / "probes" / "agreement")
    assert set(agreement.set_id) == set(prices.order_id[prices.probe_no.notna()])
