"""Tests for cleaning, encoding, scaling and validation."""

from __future__ import annotations

import pandas as pd
import pytest

from ridgepole.housing.columns import DEFAULT_CATALOG
from ridgepole.housing.rules import CLEANING_RULES, build_feature_rules
from ridgepole.operators import encoding
from ridgepole.operators.cleaning import CleaningRules, Imputer
from ridgepole.operators.encoding import Encoder
from ridgepole.operators.scaling import fit_scales, standardize
from ridgepole.queries.exploration import approx_neighborhood_quartiles
from ridgepole.queries.preparation import approx_median_imputation
from ridgepole.runtime import small_table
from tests.samples import houses

RULES = build_feature_rules(DEFAULT_CATALOG.grades)


def encode_features(encoder: Encoder, df) -> list[dict]:
    features_by_id = {}
    for order_id, _, feature, value in encoder.feature_values(df, "order_id").collect():
        features_by_id.setdefault(order_id, {})[feature] = value
    return [features_by_id[order_id] for order_id in sorted(features_by_id)]


def test_nulls_are_imputed_by_group_then_by_column(spark):
    rows = [
        (1, "a", 1, "y", None),
        (2, "a", 2, "x", None),
        (3, "a", None, "y", None),
        (4, "b", None, "x", None),
        (5, None, 9, None, None),
        (6, None, None, None, None),
    ]
    df = small_table(
        spark, rows, "id int, area string, width int, wiring string, blank int"
    )
    rules = CleaningRules(
        protected=["id"], group_medians={"width": "area"}, modes=["wiring"]
    )
    cleaned = Imputer.fit(df, rules).clean(df).orderBy("id").toArrow().to_pydict()
    assert cleaned["width"] == [1, 2, 1.5, 1.75, 9, 1.75]
    assert cleaned["wiring"][4:] == ["x", "x"]
    assert cleaned["blank"] == [None] * 6


def test_numeric_codes_are_cast_to_string_without_precision_loss(spark):
    big_int = 2**60 + 1
    df = houses(
        spark, {"mo_sold": 1, "ms_subclass": big_int}, {"mo_sold": 2}, {"mo_sold": None}
    )
    cleaned = Imputer.fit(df, CLEANING_RULES).clean(df).orderBy("order_id").collect()
    assert [row.mo_sold for row in cleaned] == ["1", "2", "1"]
    assert cleaned[0].ms_subclass == str(big_int)


def test_encodes_features_with_and_without_nulls(spark):
    nulls = dict.fromkeys(
        ["condition_1", "functional", "central_air", "bsmt_qual", "year_built"]
    )
    df = houses(
        spark, {"half_bath": 1}, nulls | {"kitchen_qual": "gd"}, {"year_built": 2010}
    )
    complete, with_nulls, built_after_sale = encode_features(
        Encoder(RULES, list(RULES.numbers)), df
    )
    assert (
        complete.items()
        >= {
            "exter_qual": 3,
            "bsmt_exposure": 1,
            "paved_drive": 2,
            "central_air": 1,
            "total_sf": 1900,
            "total_baths": 1.5,
            "house_age": 34,
            "remodelled": 0,
            "has_deductions": 0,
        }.items()
    )
    assert (
        with_nulls.items()
        >= {
            "near_negative": 0,
            "has_deductions": 1,
            "central_air": 0,
            "bsmt_qual": 0,
            "kitchen_qual": None,
            "house_age": None,
            "remodelled": 1,
        }.items()
    )
    assert built_after_sale["house_age"] == -1


def test_vocabulary_is_frozen_in_code_point_order(spark):
    levels = ["Norbeck", "NAsh", "NWold", "norbeck", None]
    encoder = Encoder.fit(
        houses(spark, *({"neighborhood": level} for level in levels)), RULES
    )
    assert encoder.indicators == [
        f"neighborhood_{n}" for n in ("NWold", "Norbeck", "norbeck")
    ]
    batch = houses(
        spark, *({"neighborhood": level} for level in ("Norbeck", "New", "NAsh", None))
    )
    one_hot = [
        [row[name] for name in encoder.indicators]
        for row in encode_features(encoder, batch)
    ]
    assert one_hot == [[0, 1, 0], [0, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_encoder_aligns_to_model_features_and_fills_missing_ones(spark):
    feature_names = [
        "garage_type_None",
        "retired",
        "lot_area",
        "sale_price",
        "foundation_Slab",
    ]
    encoder = Encoder(RULES, feature_names, fills={"lot_area": 7.5})
    df = houses(spark, {}).drop("lot_area", "foundation")
    assert encode_features(encoder, df) == [dict(zip(feature_names, [1, 0, 7.5, 0, 0]))]
    inputs = encoder.encode(df).toArrow()["inputs"].combine_chunks()
    assert encoder.layout.expand(inputs).tolist() == [[1, 0, 7.5, 0, 0]]


def test_scaling_handles_constant_and_all_null_columns(spark):
    rows = [(1, 0.1, None), (3, 0.1, None), (7, 1.1, 5)]
    df = small_table(spark, rows, "a int, b double, c int")
    scaled_df = standardize(df, fit_scales(df.where("a < 7"), df.columns)).orderBy("a")
    assert scaled_df.collect() == [(-1, 0, None), (1, 0, None), (5, 1, None)]


def test_vocabulary_raises_on_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 3)
    df = houses(spark, *({"neighborhood": name} for name in "abc"))
    with pytest.raises(ValueError, match="at most 3 levels"):
        encoding.vocabulary(df, build_feature_rules(DEFAULT_CATALOG.grades))


def assert_near_rank(values: pd.Series, estimate: float, level: float) -> None:
    assert (values < estimate).mean() <= level + 0.005
    assert (values <= estimate).mean() >= level - 0.005


def test_approximate_median_imputation_is_within_rank_error(spark, awkward_dir):
    imputed = (
        approx_median_imputation(spark, awkward_dir).toPandas().set_index("order_id")
    )
    sales = pd.read_parquet(f"{awkward_dir}/house_sales.parquet").set_index("order_id")
    observed = sales.dropna(subset="lot_frontage")
    assert len(imputed) == len(sales) and imputed.lot_frontage.notna().all()
    unchanged = imputed.query("fill_rule == 'known'")
    assert unchanged.lot_frontage.to_dict() == observed.lot_frontage.to_dict()
    for neighborhood, group in imputed.query("fill_rule == 'group_median'").groupby(
        "neighborhood"
    ):
        (fill_value,) = set(group.lot_frontage)
        assert_near_rank(
            observed.lot_frontage[observed.neighborhood == neighborhood],
            fill_value,
            0.5,
        )
    (fill_value,) = set(imputed.query("fill_rule == 'median'").lot_frontage)
    assert_near_rank(
        imputed.query("fill_rule != 'median'").lot_frontage, fill_value, 0.5
    )


def test_approximate_quartiles_are_within_rank_error(spark, medium_dir):
    sales = pd.read_parquet(f"{medium_dir}/house_sales.parquet").dropna(
        subset="sale_price"
    )
    result = approx_neighborhood_quartiles(spark, medium_dir).collect()
    assert len(result) == sales.neighborhood.nunique()
    for neighborhood, count, min_price, *quartiles, max_price in result:
        prices = sales.sale_price[sales.neighborhood == neighborhood]
        assert (count, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for estimate, level in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_near_rank(prices, estimate, level)
