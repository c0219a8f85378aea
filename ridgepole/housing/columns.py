"""Schema of the 82 housing columns: names, CSV headers, data types and ordinal grade scales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

KEY = "order_id"
IDS = ("order_id", "pid")
LABEL = "sale_price"

# (column name, CSV header, data type), in schema order.
_COLUMNS = (
    ("order_id", "Order", "bigint"),
    ("pid", "PID", "bigint"),
    ("ms_subclass", "MS SubClass", "bigint"),
    ("ms_zoning", "MS Zoning", "string"),
    ("lot_frontage", "Lot Frontage", "bigint"),
    ("lot_area", "Lot Area", "bigint"),
    ("street", "Street", "string"),
    ("alley", "Alley", "string"),
    ("lot_shape", "Lot Shape", "string"),
    ("land_contour", "Land Contour", "string"),
    ("utilities", "Utilities", "string"),
    ("lot_config", "Lot Config", "string"),
    ("land_slope", "Land Slope", "string"),
    ("neighborhood", "Neighborhood", "string"),
    ("condition_1", "Condition 1", "string"),
    ("condition_2", "Condition 2", "string"),
    ("bldg_type", "Bldg Type", "string"),
    ("house_style", "House Style", "string"),
    ("overall_qual", "Overall Qual", "bigint"),
    ("overall_cond", "Overall Cond", "bigint"),
    ("year_built", "Year Built", "bigint"),
    ("year_remod_add", "Year Remod/Add", "bigint"),
    ("roof_style", "Roof Style", "string"),
    ("roof_matl", "Roof Matl", "string"),
    ("exterior_1st", "Exterior 1st", "string"),
    ("exterior_2nd", "Exterior 2nd", "string"),
    ("mas_vnr_type", "Mas Vnr Type", "string"),
    ("mas_vnr_area", "Mas Vnr Area", "bigint"),
    ("exter_qual", "Exter Qual", "string"),
    ("exter_cond", "Exter Cond", "string"),
    ("foundation", "Foundation", "string"),
    ("bsmt_qual", "Bsmt Qual", "string"),
    ("bsmt_cond", "Bsmt Cond", "string"),
    ("bsmt_exposure", "Bsmt Exposure", "string"),
    ("bsmtfin_type_1", "BsmtFin Type 1", "string"),
    ("bsmtfin_sf_1", "BsmtFin SF 1", "bigint"),
    ("bsmtfin_type_2", "BsmtFin Type 2", "string"),
    ("bsmtfin_sf_2", "BsmtFin SF 2", "bigint"),
    ("bsmt_unf_sf", "Bsmt Unf SF", "bigint"),
    ("total_bsmt_sf", "Total Bsmt SF", "bigint"),
    ("heating", "Heating", "string"),
    ("heating_qc", "Heating QC", "string"),
    ("central_air", "Central Air", "string"),
    ("electrical", "Electrical", "string"),
    ("first_flr_sf", "1st Flr SF", "bigint"),
    ("second_flr_sf", "2nd Flr SF", "bigint"),
    ("low_qual_fin_sf", "Low Qual Fin SF", "bigint"),
    ("gr_liv_area", "Gr Liv Area", "bigint"),
    ("bsmt_full_bath", "Bsmt Full Bath", "bigint"),
    ("bsmt_half_bath", "Bsmt Half Bath", "bigint"),
    ("full_bath", "Full Bath", "bigint"),
    ("half_bath", "Half Bath", "bigint"),
    ("bedroom_abvgr", "Bedroom AbvGr", "bigint"),
    ("kitchen_abvgr", "Kitchen AbvGr", "bigint"),
    ("kitchen_qual", "Kitchen Qual", "string"),
    ("totrms_abvgrd", "TotRms AbvGrd", "bigint"),
    ("functional", "Functional", "string"),
    ("fireplaces", "Fireplaces", "bigint"),
    ("fireplace_qu", "Fireplace Qu", "string"),
    ("garage_type", "Garage Type", "string"),
    ("garage_yr_blt", "Garage Yr Blt", "bigint"),
    ("garage_finish", "Garage Finish", "string"),
    ("garage_cars", "Garage Cars", "bigint"),
    ("garage_area", "Garage Area", "bigint"),
    ("garage_qual", "Garage Qual", "string"),
    ("garage_cond", "Garage Cond", "string"),
    ("paved_drive", "Paved Drive", "string"),
    ("wood_deck_sf", "Wood Deck SF", "bigint"),
    ("open_porch_sf", "Open Porch SF", "bigint"),
    ("enclosed_porch", "Enclosed Porch", "bigint"),
    ("three_ssn_porch", "3Ssn Porch", "bigint"),
    ("screen_porch", "Screen Porch", "bigint"),
    ("pool_area", "Pool Area", "bigint"),
    ("pool_qc", "Pool QC", "string"),
    ("fence", "Fence", "string"),
    ("misc_feature", "Misc Feature", "string"),
    ("misc_val", "Misc Val", "bigint"),
    ("mo_sold", "Mo Sold", "bigint"),
    ("yr_sold", "Yr Sold", "bigint"),
    ("sale_type", "Sale Type", "string"),
    ("sale_condition", "Sale Condition", "string"),
    ("sale_price", "SalePrice", "bigint"),
)

HOUSE_TYPES = {name: data_type for name, _, data_type in _COLUMNS}
HOUSE_COLUMNS = tuple(HOUSE_TYPES)
NUMERIC_COLUMNS = tuple(name for name in HOUSE_COLUMNS if HOUSE_TYPES[name] == "bigint")
TEXT_COLUMNS = tuple(name for name in HOUSE_COLUMNS if HOUSE_TYPES[name] == "string")
HOUSE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in HOUSE_TYPES.items()
)

# The assessors' grade scales, lowest grade first.
_QUALITY = ("None", "Po", "Fa", "TA", "Gd", "Ex")
_GRADES = {
    "exter_qual": _QUALITY,
    "bsmt_qual": _QUALITY,
    "bsmt_exposure": ("None", "No", "Mn", "Av", "Gd"),
    "bsmtfin_type_1": ("None", "Unf", "LwQ", "Rec", "BLQ", "ALQ", "GLQ"),
    "heating_qc": _QUALITY,
    "kitchen_qual": _QUALITY,
    "garage_finish": ("None", "Unf", "RFn", "Fin"),
    "paved_drive": ("N", "P", "Y"),
}


@dataclass(frozen=True)
class ColumnCatalog:
    """Column metadata: CSV headers in schema order and grade scales for ordinal columns."""

    headers: Mapping[str, str]
    grades: Mapping[str, Sequence[str]]


DEFAULT_CATALOG = ColumnCatalog({name: header for name, header, _ in _COLUMNS}, _GRADES)
