"""Tests of queries on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import shutil
from datetime import datetime
from math import log1p

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgepole.housing.columns import NUMERIC_COLUMNS, DEFAULT_CATALOG, TEXT_COLUMNS
from ridgepole.queries import comparison, exploration, ingest, scenarios, scoring
from ridgepole.sources.tables import SCHEMAS

HEADERS = list(DEFAULT_CATALOG.headers.values())


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a query runner that takes tables as lists of records. Omitted columns are null."""
    shutil.copy(f"{small_dir}/column_catalog.parquet", tmp_path)

    def run_query(query, **tables: list[dict]) -> list[tuple]:
        for name, records in tables.items():
            if name in SCHEMAS:
                schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            else:
                schema = pq.read_schema(f"{small_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        rows = query(spark, str(tmp_path)).collect()
        rounded = (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )
        return sorted(
            rounded, key=lambda row: [(value is None, value) for value in row]
        )

    return run_query


def make_records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def uploads(*files: list[str]) -> list[dict]:
    lines = (
        (i, f"{i}.csv", *line)
        for i, file in enumerate(files)
        for line in enumerate(file, 1)
    )
    return make_records("file_id file_name line_no line_text", *lines)


def test_box_plots(run):
    prices = {5: [-50, -10, 20, 25, 30, 35, 40, 70, 71], 6: [0, 100, 100, 100]}
    prices |= {None: [1], 7: [None]}
    sales = make_records(
        "overall_qual sale_price", *((q, p) for q in prices for p in prices[q])
    )
    assert run(exploration.price_box_by_quality, house_sales=sales) == [
        (5, 9, 20, 30, 40, -10, 70, 1, 1),
        (6, 4, 75, 100, 100, 75, 100, 1, 0),
    ]


def test_null_profile_rounds_to_even_and_breaks_ties_by_position(run):
    base = dict.fromkeys(TEXT_COLUMNS, "NA") | dict.fromkeys(NUMERIC_COLUMNS, 0)
    sales = (
        [base | {"fence": None}] * 3
        + [base | {"street": None, "pid": None}]
        + [base] * 12
    )
    assert run(exploration.null_profile, house_sales=sales) == [
        ("fence", 1, 3, 18.8, 3),
        ("pid", 2, 1, 6.2, 3),
        ("street", 3, 1, 6.2, 3),
    ]


def test_low_variance_flags_at_95_percent_and_breaks_ties_lexically_nulls_first(run):
    rows = [
        ("Pave" if i else "pave", min(i, 2), (None, "x")[i % 2], 9 + i % 2)
        for i in range(20)
    ]
    actual = run(
        exploration.screen_low_variance_columns,
        house_sales=make_records("street pool_area fence lot_area", *rows),
    )
    assert len(actual) == 79
    assert [row for row in actual if row[4]] == [
        ("fence", None, 10, 0.5, 1, False),
        ("lot_area", "10", 10, 0.5, 2, False),
        ("pool_area", "2", 18, 0.9, 3, False),
        ("street", "Pave", 19, 0.95, 2, True),
    ]


def test_redundant_column_pairs(run):
    sales = make_records(
        "pid garage_cars garage_area lot_area pool_area exterior_1st exterior_2nd",
        (1, 1, 50, 1, 7, "A", "A"),
        (2, 2, 40, 5, 7, "B", "B"),
        (3, 3, 30, 1, 7, "A", "A"),
        (4, 4, 10, 5, 7, "A", "A"),
        (5, 5, 20, 1, 7, "A", "a"),
        (6, None, 999, None, 7, "A", None),
    )
    assert run(exploration.find_redundant_columns, house_sales=sales) == [
        ("exterior_1st", "exterior_2nd", "equal_share", 5, 0.8),
        ("garage_cars", "garage_area", "correlation", 5, -0.9),
    ]


def test_level_impacts_treat_null_as_a_level(run):
    sales = make_records(
        "fence sale_price", ("A", 10), ("A", 40), ("A ", 60), (None, 100), ("B", 0)
    )
    actual = run(exploration.level_price_impact, house_sales=sales)
    assert [row[1:] for row in actual if row[0] == "fence"] == [
        ("A", 2, 0.5, 25, 0.5),
        ("A ", 1, 0.25, 60, 1.2),
        (None, 1, 0.25, 100, 2),
    ]


def test_equal_prices_share_a_decile(run):
    scores = make_records(
        "actual_price estimate bound_low bound_high",
        (100, 110.0, 100.0, 120.0),
        (100, 70.0, 90.0, 50.0),
        (200, 200.0, None, 1.0),
        (400, 300.0, 500.0, 400.0),
        (0, 1.0, 0.0, 2.0),
    )
    assert run(
        comparison.error_by_price_decile, scores_a=scores, scores_b=scores[2:3]
    ) == [
        ("a", 1, 2, 100, 100, -10, 20, 20, 30, 50),
        ("a", 6, 1, 200, 200, 0, 0, 0, None, None),
        ("a", 8, 1, 400, 400, -100, 100, 25, 100, 100),
        ("b", 1, 1, 200, 200, 0, 0, 0, None, None),
    ]


def test_inferred_field_types(run):
    mixed_type_lines = [
        '\ufeffa,"b,c",d,e',
        "-007,1,1,NA",
        "",
        "x,x",
        f'{2**70},"2.50", 2,',
    ]
    lines = uploads(mixed_type_lines, ["only"])
    assert run(ingest.infer_file_schemas, listing_files=lines) == [
        (0, 1, "a", "integer", 2, 0),
        (0, 2, "b,c", "decimal", 2, 0),
        (0, 3, "d", "text", 2, 0),
        (0, 4, "e", "empty", 0, 2),
        (1, 1, "only", "empty", 0, 0),
    ]


def test_header_checks(run):
    misspelt = [header.replace("Fence", "fence") for header in HEADERS]
    headers = (HEADERS, ["Note", *reversed(HEADERS[2:-1])], misspelt)
    lines = uploads(*([",".join(names)] for names in headers))
    assert run(ingest.check_file_headers, listing_files=lines) == [
        (0, "0.csv", 82, "", "", True, True, True),
        (1, "1.csv", 80, "Order|PID|SalePrice", "Note", False, False, True),
        (2, "2.csv", 82, "Fence", "fence", False, True, False),
    ]


def test_probes_are_segmented_by_rank_among_matched_probes(run):
    # Set 1 has 15 matched probes because model b is missing probe 3. Set 2 has three.
    a = [(1, "a", n, 100 * n, 5) for n in range(16)] + [
        (2, "a", n, 7, 5) for n in range(3)
    ]
    b = [(1, "b", n, n * n, None) for n in range(16) if n != 3]
    b += [(2, "b", n, -n, 10_000) for n in range(3)]
    scores = make_records("set_id model_name probe_no estimate bound_width", *a, *b)

    labels = [
        row[:4] for row in run(comparison.label_probe_segments, probe_scores=scores)
    ]
    assert labels[2:4] == [(1, 2, 3, "outlier"), (1, 4, 4, "pair")]
    assert [segment for *_, segment in labels] == ["outlier"] * 3 + ["pair"] * 15
    assert run(comparison.probe_outlier_gaps) == [
        (1, 0, 1, 0, 0, 0),
        (1, 1, 2, 100, 1, 99),
        (1, 2, 3, 200, 4, 196),
    ]
    effects = run(comparison.probe_pair_effects)
    assert [row[4] for row in effects] == [9, 13, 17, 21, 25, 29, -1]
    assert effects[5] == (1, 5, "+1 Overall Quality", 100, 29, True)
    assert effects[6] == (2, 0, "+ Fireplace", 0, -1, False)
    assert run(comparison.probe_mean_effects)[0] == (0, "+ Fireplace", 2, 50, 4, 50)
    assert run(comparison.probe_agreement_density) == [
        ("price", "outlier", 0, 0, 3),
        ("price", "pair", 0, -1, 2),
        ("price", "pair", 0, 0, 13),
        ("width", "pair", 0, 1, 3),
    ]


@pytest.fixture
def stumps() -> dict[str, list[dict]]:
    """Return two models that split only on fireplace presence, and listings with 0, 0 and 2 fireplaces."""
    leaves = {
        ("booster", "point"): [(log1p(100), []), (log1p(150), [])],
        ("booster", "lower"): [(log1p(90), []), (log1p(170), [])],
        ("booster", "upper"): [(log1p(120), []), (log1p(130), [])],
        ("forest", "distribution"): [
            (0.0, [70.0, 80.0, 95.0]),
            (0.0, [60.0, 75.0, 200.0]),
        ],
    }
    nodes = [
        (*model, 0, 0, 1, 2, "fireplaces", 0.5, True, 2, 0.0, []) for model in leaves
    ]
    nodes += [
        (*model, 0, node_no, -1, -1, "", 0.0, True, 1, *leaf)
        for model in leaves
        for node_no, leaf in enumerate(leaves[model], 1)
    ]
    features = ["fireplaces", "ms_zoning_RL", "ms_zoning_RM", "garage_type_None"]
    fitted_params = (
        features,
        ["ms_zoning_A"],
        [{"house_column": "fireplaces", "fill_value": 1.0}],
    )
    listings = [(1, 7, 0, "RL"), (1, 7, 0, "RL"), (2, 7, 0, "rl"), (3, 8, 2, "A")]
    return {
        "model_trees": make_records(
            "bundle submodel tree_no node_no left_no right_no feature threshold nulls_left cover "
            "leaf_value leaf_prices",
            *nodes,
        ),
        "model_bundles": make_records(
            "bundle target_transform interval_kind features baselines fills",
            ("booster", "log1p", "quantile_models", *fitted_params),
            ("forest", "none", "distribution", *fitted_params),
        ),
        "listings": [
            listing | {"submitted_at": datetime(2011, 1, 1)}
            for listing in make_records(
                "submission_id batch_id fireplaces ms_zoning", *listings
            )
        ],
        "scenario_overrides": make_records(
            "override_id scenario kind scenario_no arm house_column new_value",
            (1, "Huge lot", "outlier", 0, 0, "lot_area", "90000"),
            (2, "Unknown", "outlier", 1, 0, "fireplaces", "NA"),
            (3, "Add", "pair", 0, 1, "fireplaces", "1"),
            (4, "Remove", "pair", 1, 0, "fireplaces", "3"),
            (5, "Remove", "pair", 1, 1, "fireplaces", "0"),
        ),
    }


def test_batch_alignment(run, stumps):
    assert run(scoring.batch_alignment_report, **stumps) == [
        (7, 2, 1, 1, "ms_zoning_rl", 1),
        (8, 1, 2, 0, "", 0),
    ]


def test_stress_scenarios_impute_null_overrides(run, stumps):
    no_fireplace = (100, 80, 20, 30, 25)
    with_fireplace = (150, 75, 75, 40, 140)
    assert run(scenarios.stress_test_models, **stumps) == [
        (1, "Huge lot", *no_fireplace),
        (1, "Unknown", *with_fireplace),
        (2, "Huge lot", *no_fireplace),
        (2, "Unknown", *with_fireplace),
        (3, "Huge lot", *with_fireplace),
        (3, "Unknown", *with_fireplace),
    ]


def test_feature_worth(run, stumps):
    assert run(scenarios.feature_worth, **stumps) == [
        ("booster", "Add", 3, round(100 / 3, 9), 50, 2, 0),
        ("booster", "Remove", 3, -50, -50, 0, 3),
        ("forest", "Add", 3, round(-10 / 3, 9), -5, 0, 2),
        ("forest", "Remove", 3, 5, 5, 3, 0),
    ]
