"""Cleaning and feature engineering rules for raw housing data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from ridgepole.functions.formulas import (
    changed_flag,
    ordinal_encode,
    measure,
    membership_flag,
    not_default_flag,
    total,
    weighted_sum,
    truncate_to_whole_number,
    years_since,
)
from ridgepole.housing.columns import IDS, LABEL
from ridgepole.operators.cleaning import CleaningRules
from ridgepole.operators.encoding import FeatureRules

# Columns that are nearly constant or mostly null.
_UNINFORMATIVE_COLUMNS = (
    "street",
    "alley",
    "utilities",
    "condition_2",
    "roof_matl",
    "low_qual_fin_sf",
    "three_ssn_porch",
    "pool_area",
    "pool_qc",
    "misc_feature",
    "misc_val",
)

# Columns that are null when the house has no veneer, basement, fireplace, garage or fence.
_FILL_NONE_COLUMNS = (
    "mas_vnr_type",
    "bsmt_qual",
    "bsmt_cond",
    "bsmt_exposure",
    "bsmtfin_type_1",
    "bsmtfin_type_2",
    "fireplace_qu",
    "garage_type",
    "garage_finish",
    "garage_qual",
    "garage_cond",
    "fence",
)
_FILL_ZERO_COLUMNS = (
    "mas_vnr_area",
    "bsmtfin_sf_1",
    "bsmtfin_sf_2",
    "bsmt_unf_sf",
    "total_bsmt_sf",
    "bsmt_full_bath",
    "bsmt_half_bath",
    "garage_yr_blt",
    "garage_area",
    "garage_cars",
)

CLEANING_RULES = CleaningRules(
    protected=(*IDS, LABEL),
    dropped=_UNINFORMATIVE_COLUMNS,
    absent=dict.fromkeys(_FILL_NONE_COLUMNS, "None")
    | dict.fromkeys(_FILL_ZERO_COLUMNS, 0.0),
    group_medians={"lot_frontage": "neighborhood"},
    modes=("electrical",),
    codes=("ms_subclass", "mo_sold", "yr_sold"),
)

# Nominal columns to one-hot encode.
CATEGORICAL_COLUMNS = (
    "ms_zoning",
    "neighborhood",
    "bldg_type",
    "house_style",
    "foundation",
    "exterior_1st",
    "garage_type",
    "sale_condition",
    "lot_config",
)

# Proximity conditions that lower prices (busy roads, railways) or raise them (parks, greenbelts).
_NUISANCE_CONDITIONS = ("Artery", "Feedr", "RRNn", "RRAn", "RRNe", "RRAe")
_AMENITY_CONDITIONS = ("PosN", "PosA")


def build_feature_rules(grades: Mapping[str, Sequence[str]]) -> FeatureRules:
    """Build the rules for 30 numeric and nine categorical features. Unused columns are dropped."""

    def encode_grade(column: str):
        return ordinal_encode(column, grades[column])

    numeric_features = {
        "lot_area": measure("lot_area"),
        "overall_qual": measure("overall_qual"),
        "mas_vnr_area": measure("mas_vnr_area"),
        "exter_qual": encode_grade("exter_qual"),
        "bsmt_qual": encode_grade("bsmt_qual"),
        "bsmt_exposure": encode_grade("bsmt_exposure"),
        "bsmtfin_type_1": encode_grade("bsmtfin_type_1"),
        "total_bsmt_sf": measure("total_bsmt_sf"),
        "heating_qc": encode_grade("heating_qc"),
        "central_air": membership_flag("central_air", "Y"),
        "gr_liv_area": measure("gr_liv_area"),
        "bedroom_abvgr": measure("bedroom_abvgr"),
        "kitchen_abvgr": measure("kitchen_abvgr"),
        "kitchen_qual": encode_grade("kitchen_qual"),
        "totrms_abvgrd": measure("totrms_abvgrd"),
        "fireplaces": measure("fireplaces"),
        "garage_finish": encode_grade("garage_finish"),
        "garage_area": measure("garage_area"),
        "paved_drive": encode_grade("paved_drive"),
        "yr_sold": truncate_to_whole_number("yr_sold"),
        "total_sf": total("total_bsmt_sf", "first_flr_sf", "second_flr_sf"),
        "bsmt_fin_sf": total("bsmtfin_sf_1", "bsmtfin_sf_2"),
        "total_baths": weighted_sum(
            {
                "full_bath": 1,
                "bsmt_full_bath": 1,
                "half_bath": 0.5,
                "bsmt_half_bath": 0.5,
            }
        ),
        "total_porch_sf": total(
            "wood_deck_sf", "open_porch_sf", "enclosed_porch", "screen_porch"
        ),
        "house_age": years_since("year_built", "yr_sold"),
        "remod_age": years_since("year_remod_add", "yr_sold"),
        "remodelled": changed_flag("year_remod_add", "year_built"),
        "near_negative": membership_flag("condition_1", *_NUISANCE_CONDITIONS),
        "near_positive": membership_flag("condition_1", *_AMENITY_CONDITIONS),
        "has_deductions": not_default_flag("functional", "Typ"),
    }
    return FeatureRules(
        numeric_features, CATEGORICAL_COLUMNS, CLEANING_RULES.absent, grades
    )
