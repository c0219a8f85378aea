"""Tests for physical plan properties that determine how queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from ridgepole import runtime
from ridgepole.queries import comparison, exploration, preparation, scenarios
from ridgepole.runtime import (
    run_concurrently,
    materialize,
    scratch_path,
    scratch_scope,
    session_defaults,
    spread,
)
from ridgepole.sources import files
from tests.event_log import logged_events


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(preparation.holdout_split(spark, small_dir))
    assert "GreaterThan(sale_price,0)" in plan
    assert "ReadSchema: struct<order_id:bigint,sale_price:bigint>" in plan
    plan = plan_of(exploration.approx_neighborhood_quartiles(spark, small_dir))
    assert "ReadSchema: struct<neighborhood:string,sale_price:bigint>" in plan


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session that treats tables as large: no initial repartition or auto-broadcast."""
    monkeypatch.setattr(runtime, "_SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(runtime, "_LARGE_BYTES_PER_CORE", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def find_step_plan(session, tmp_dir, query, data_dir: str, substring: str) -> str:
    """Run the query and return the first logged physical plan that contains the substring."""
    with logged_events(session, tmp_dir / "log") as events:
        query(session, data_dir)
    plans = (event.get("physicalPlanDescription", "") for event in events)
    return next(plan for plan in plans if substring in plan)


def test_scenarios_shuffle_only_the_submissions(as_if_large, small_dir, plan_of):
    plan = plan_of(scenarios.stress_test_models(as_if_large, small_dir))
    assert steps(plan, r"(\w+Join|CartesianProduct)") == 0
    assert (steps(plan, "ArrowEvalPython"), steps(plan, "Exchange")) == (1, 1)


def test_counterfactual_rows_are_aggregated_before_the_shuffle(
    as_if_large, small_dir, tmp_path
):
    plan = find_step_plan(
        as_if_large, tmp_path, scenarios.feature_worth, small_dir, "effect#"
    )
    assert steps(plan, "Exchange") == 2 and "hashpartitioning(bundle#" in plan


def test_density_grids_use_one_join(as_if_large, small_dir, tmp_path):
    query = comparison.predicted_vs_actual_density
    plan = find_step_plan(as_if_large, tmp_path, query, small_dir, "scores_a")
    assert (steps(plan, r"\w+Join"), steps(plan, "Scan")) == (1, 2)


def test_typical_probe_sets_are_numbered_with_one_window(
    as_if_large, small_dir, plan_of
):
    plan = plan_of(comparison.label_probe_segments(as_if_large, small_dir))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)


def test_probe_set_window_limit_is_applied_before_the_shuffle(
    spark, small_dir, plan_of
):
    assert "row_number(), 20, Partial" in plan_of(
        comparison.probe_outlier_gaps(spark, small_dir)
    )


def test_large_table_is_not_repartitioned_for_parallelism(spark):
    large_df = spark.range(10**12)
    assert spread(large_df) is large_df


def test_session_defaults_preserve_existing_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("test.chosen", "theirs")
    with session_defaults(session, {"test.chosen": "ours", "test.open": "ours"}):
        with session_defaults(session, {"test.open": "ours"}):
            assert session.conf.get("test.chosen") == "theirs"
        assert session.conf.get("test.open") == "ours"
    assert session.conf.get("test.open", None) is None
    assert session.conf.get("test.chosen") == "theirs"


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert scratch_path(session, "rows").startswith(f"{tmp_path}/")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1))
    with scratch_scope(spark) as run_outside_scope:
        (inner_df,) = run_concurrently(spark, [lambda: materialize(spark.range(2))])
        outer_df = run_outside_scope(materialize, inner_df.union(existing_df))
    exists = [
        files.exists(spark, df.inputFiles()[0])
        for df in (existing_df, inner_df, outer_df)
    ]
    assert exists == [True, False, True] and outer_df.count() == 3
