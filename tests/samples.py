"""Test data builders. All data is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ridgepole.housing.columns import (
    HOUSE_COLUMNS,
    HOUSE_SCHEMA,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from ridgepole.models.layout import FeatureLayout
from ridgepole.runtime import small_table

EDGE_CASE_STRINGS = (
    "",
    " ",
    "NA",
    "None",
    "null",
    "TA ",
    "it's",
    'say "hi"',
    "back\\slash\\",
    "a,b",
    "${env:HOME}",
    "`tick`",
    "two\nlines",
    "cr\r\nlf\r",
    "\t",
    "#x",
    "\u00c9",
    "E\u0301",
    "\uff5e",
    "\U0001f3e0",
)

DEFAULT_HOUSE = (
    dict.fromkeys(TEXT_COLUMNS)
    | dict.fromkeys(NUMERIC_COLUMNS, 0)
    | {
        "order_id": 1,
        "ms_subclass": 20,
        "lot_frontage": 70,
        "lot_area": 9000,
        "overall_qual": 5,
        "neighborhood": "Midfield",
        "condition_1": "Norm",
        "year_built": 1975,
        "year_remod_add": 1975,
        "exter_qual": "TA",
        "bsmt_qual": "TA",
        "bsmt_exposure": "No",
        "bsmtfin_type_1": "Unf",
        "total_bsmt_sf": 800,
        "heating_qc": "TA",
        "central_air": "Y",
        "first_flr_sf": 1100,
        "gr_liv_area": 1100,
        "full_bath": 1,
        "kitchen_qual": "TA",
        "functional": "Typ",
        "garage_finish": "Unf",
        "garage_cars": 1,
        "paved_drive": "Y",
        "mo_sold": 6,
        "yr_sold": 2009,
        "sale_price": 150_000,
    }
)

TOY_LAYOUT = FeatureLayout(7, (0, 1, 2), ((3, 4, 5, 6),))


def houses(spark, *overrides: dict):
    """Build one ``DEFAULT_HOUSE`` row per dict of overrides, with order IDs starting at 1."""
    rows = (
        DEFAULT_HOUSE | {"order_id": i} | override
        for i, override in enumerate(overrides, 1)
    )
    return small_table(
        spark, ([row[c] for c in HOUSE_COLUMNS] for row in rows), HOUSE_SCHEMA
    )


def make_toy_examples(num_rows: int, seed: int = 0) -> pa.Table:
    """Build ``TOY_LAYOUT`` rows with a non-linear target, heteroscedastic noise and some nulls."""
    rng = np.random.default_rng(seed)
    features = rng.integers([0, -5, 0, 0], [40, 6, 2, 5], (num_rows, 4)).astype(float)
    features[rng.random(num_rows) < 0.05, 1] = np.nan
    x = np.nan_to_num(features).T
    target = (
        np.sin(x[0] / 6)
        + 0.2 * np.abs(x[1])
        + (x[3] == 2)
        + rng.normal(0, 0.1 + 0.3 * x[2])
    )
    return pa.table(
        {
            "key": np.arange(num_rows),
            "inputs": pa.array(
                features.tolist(), pa.list_(pa.float64()), from_pandas=True
            ),
            "fold": (np.arange(num_rows) % 3).astype(np.int32),
            "target": target,
        }
    )


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the housing tables from ``source_dir`` to ``target_dir``, injecting edge cases."""
    injectors = {
        "house_sales": _inject_sale_edge_cases,
        "probe_bases": _inject_house_edge_cases,
        "listings": _inject_listing_edge_cases,
        "listing_files": _add_uploads,
        "scores_a": _inject_score_edge_cases,
        "scores_b": _inject_score_edge_cases,
        "probe_scores": _add_probe_sets,
    }
    for name in (
        *injectors,
        "column_catalog",
        "scenario_overrides",
        "model_bundles",
        "model_trees",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in injectors:
            rows = injectors[name](table.to_pylist(), random.Random(name))
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _inject_house_edge_cases(rows: list[dict], draw: random.Random) -> list[dict]:
    for row in rows:
        for column in HOUSE_COLUMNS[1:]:
            if draw.random() < 0.02:
                row[column] = None
            elif draw.random() < 0.01:
                row[column] = draw.choice(
                    EDGE_CASE_STRINGS if column in TEXT_COLUMNS else (0, -7)
                )
    return rows


def _inject_sale_edge_cases(rows: list[dict], draw: random.Random) -> list[dict]:
    for row in rows[::3]:
        row["neighborhood"] = "Quillmere"
    constant_columns = {"kitchen_abvgr": 1, "overall_cond": None, "utilities": None}
    return [row | constant_columns for row in _inject_house_edge_cases(rows, draw)]


def _inject_listing_edge_cases(rows: list[dict], draw: random.Random) -> list[dict]:
    rows = _inject_house_edge_cases(
        list({row["submission_id"]: row for row in rows[:90]}.values()), draw
    )
    for row in rows[::3]:
        row |= {
            "order_id": 5,
            "submitted_at": rows[40]["submitted_at"],
            "sale_price": 98_765,
        }
    for row in rows[1::20]:
        row |= {"order_id": None, "sale_price": 123_456}
    rows += [rows[2]] * 40 + rows[::7]
    draw.shuffle(rows)
    return rows


def _add_uploads(rows: list[dict], _: random.Random) -> list[dict]:
    uploads = [
        ["Order"],
        ["Unknown", "1", "", '""'],
        [
            '\ufeff"Lot Area",Misc Feature,"Odd, ""name""",SalePrice',
            '007,"a ""b"", c\\",x,-0.0',
            '"12.0",",",,"NA"',
            "9223372036854775807, padded ,1.5,9223372036854775807",
            "-9223372036854775808,None,,-9223372036854775808",
            *(
                f"{invalid},x,x,1"
                for invalid in (2**63, "1.00", "+1", " 1", "1e3", "\u0661")
            ),
            ",,,",
            ",,",
            "1,2,3,4,5",
            '1,"' + 'long "" remark, ' * 5_000 + '",x,2',
        ],
    ]
    return rows + [
        rows[0] | {"file_id": -file_no, "line_no": line_no, "line_text": text}
        for file_no, lines in enumerate(uploads, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def _inject_score_edge_cases(rows: list[dict], draw: random.Random) -> list[dict]:
    start = rows[0]["scored_at"].replace(
        month=2, day=1, hour=0, minute=0, second=0, microsecond=0
    )
    for row in rows[::3]:
        row["order_id"] = 7
        row["scored_at"] = start + timedelta(hours=12 * draw.randrange(40))
    for row in rows[::5]:
        row["estimate"] = draw.choice((-0.5, 100_000.5, 100_001.5, 250_000.0))
    for row in rows:
        if draw.random() < 0.2:
            row[draw.choice(("pid", "bound_low", "bound_high", "actual_price"))] = None
    return rows + rows[::9]


def _add_probe_sets(rows: list[dict], draw: random.Random) -> list[dict]:
    return rows + [
        {
            "set_id": -size,
            "model_name": model,
            "probe_no": 4000 + i,
            "estimate": (
                100_000
                if (size, model) == (13, "a")
                else 10_000 * draw.randrange(9, 12)
            ),
            "bound_width": draw.choice((None, 5, 7)),
        }
        for size in (1, 2, 7, 12, 13, 20, 21, 300)
        for model in "ab"
        for i in range(size)
    ]
