"""Tests for the auxiliary tables that jobs write and the number of sales table scans they need."""

from __future__ import annotations

import pandas as pd
import pytest

from ridgepole import runtime
from ridgepole.plans.exploration import run_exploration, run_profile
from ridgepole.plans.ingest import run_csv_export
from ridgepole.queries import exploration_sql
from ridgepole.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.event_log import logged_events, count_full_scans

NUM_SALES = 1_000


@pytest.fixture
def sales_path(awkward_dir, monkeypatch) -> str:
    """Return the sales path, with the initial repartition disabled as it is for large tables."""
    monkeypatch.setattr(runtime, "_LARGE_BYTES_PER_CORE", 0)
    return f"{awkward_dir}/house_sales.parquet"


def assert_tables_match_sql(
    spark, output_dir, data_dir: str, statements: dict[str, str]
) -> None:
    for name, statement in statements.items():
        output_df = read_table(spark, f"{output_dir}/{name}")
        assert_same_rows(output_df.toArrow(), run_sql(statement, data_dir))


def test_exploration_writes_every_report_in_seven_scans(
    spark, awkward_dir, sales_path, tmp_path
):
    with logged_events(spark, tmp_path / "log") as events:
        run_exploration(spark, sales_path, f"{tmp_path}/out")
    assert count_full_scans(events, NUM_SALES) == 7
    sql_names = {
        path.name: path.name.upper() for path in (tmp_path / "out").iterdir()
    } | {
        "columns": "EXPLORE_HOUSE_SALES",
        "preview": "PREVIEW_HOUSE_SALES",
        "price_outliers": "PRICE_OUTLIER_SALES",
    }
    assert len(sql_names) == 12
    statements = {
        table: getattr(exploration_sql, name) for table, name in sql_names.items()
    }
    assert_tables_match_sql(spark, tmp_path / "out", awkward_dir, statements)


def test_profiles_csv_with_arbitrary_schema(spark, tmp_path):
    (tmp_path / "table.csv").write_text("Size,Paid,Note\n1,10.5,x\n3,20.5,NA\nNA,2,y\n")
    profile_df = run_profile(spark, f"{tmp_path}/table.csv", f"{tmp_path}/out", "Paid")
    assert sorted(profile_df.collect()) == [
        ("Note", 3, "text", 3, 1, None, None, None, None),
        ("Paid", 2, "numeric", 3, 0, 2, 20.5, 11, None),
        ("Size", 1, "numeric", 3, 1, 1, 3, 2, 1),
    ]
