"""Queries that generate what-if scenarios and measure the saved models' sensitivity to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import aggregate, literal, project, stack
from ridgepole.functions.statistics import whole
from ridgepole.housing.columns import HOUSE_COLUMNS, IDS, KEY, LABEL
from ridgepole.housing.probes import rule_price_sql, scenario_variants, sweep_variants
from ridgepole.operators.scenarios import (
    Variant,
    apply_variants,
    expand_variants,
    summarize_effects,
)
from ridgepole.operators.scoring import score_with_bundles, make_scorer, publish
from ridgepole.operators.submissions import deduplicate_submissions
from ridgepole.plans.probing import run_probes
from ridgepole.queries.common import load_listings, load_sales, collapse_other_columns
from ridgepole.runtime import scratch_path, spread
from ridgepole.sources.bundles import load_bundles
from ridgepole.sources.tables import load_table, table_path

_MODELS = ("booster", "forest")
# Pricing rule inputs that the sweep does not modify.
_UNSWEPT_RULE_INPUTS = ("condition_1", "central_air", "functional", "pool_area")


def build_probe_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the probe job, keeping swept columns and pricing rule inputs as separate columns."""
    input_paths = (
        table_path(data_dir, name) for name in ("probe_bases", "scenario_overrides")
    )
    probes_df = run_probes(spark, *input_paths, scratch_path(spark, "probes"))
    display_columns = {
        "pid",
        *sweep_variants()[0].changes,
        *_UNSWEPT_RULE_INPUTS,
        LABEL,
    }
    metadata_columns = [
        column for column in probes_df.columns if column not in HOUSE_COLUMNS
    ]
    return collapse_other_columns(
        probes_df,
        [*metadata_columns, *(c for c in HOUSE_COLUMNS if c in display_columns)],
        hidden=[KEY],
    )


def rule_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based price of every sale, a baseline that needs no trained model."""
    return project(load_sales(spark, data_dir), KEY, rule_price=rule_price_sql())


def tier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 30 variants of each base house, from budget to luxury."""
    variants = sweep_variants()
    bases_df = project(load_table(spark, data_dir, "probe_bases"), "*", base_id=KEY)
    sweep_columns = [
        column for column in HOUSE_COLUMNS if column in variants[0].changes
    ]
    return collapse_other_columns(
        expand_variants(bases_df, variants),
        ["base_id", "step_no", *sweep_columns],
        [*IDS, LABEL],
    )


def tier_sweep_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions, interval widths and gaps to the rule price by model and sweep step."""
    bundles = list(load_bundles(spark, data_dir, _MODELS).values())
    variants_df = expand_variants(
        spread(load_table(spark, data_dir, "probe_bases")), sweep_variants()
    )
    rule_priced_df = project(variants_df, "*", rule=rule_price_sql())
    predictions_df = score_with_bundles(rule_priced_df, bundles, "step_no", "rule")
    return aggregate(
        publish(predictions_df, "bundle", "step_no", "rule"),
        "bundle",
        "step_no",
        houses="count(*)",
        mean_price="avg(predicted_price)",
        min_price="min(predicted_price)",
        max_price="max(predicted_price)",
        mean_width="avg(interval_width)",
        rule_houses="count(rule)",
        mean_rule_gap="avg(predicted_price - rule)",
    )


def stress_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions and interval widths per submission and outlier scenario."""
    listings_df, outlier_variants, score = _scenario_inputs(spark, data_dir, "outlier")
    price_exprs = {f"{model}_price": whole(f"{model}_estimate") for model in _MODELS}
    return project(
        score(expand_variants(listings_df, outlier_variants)),
        "submission_id",
        "scenario",
        **price_exprs,
        gap=" - ".join(price_exprs.values()),
        **{
            f"{m}_width": whole(f"abs({m}_bound_high - {m}_bound_low)") for m in _MODELS
        },
    )


def feature_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price effect of six changes per model, using baseline/treatment listing pairs."""
    listings_df, paired_variants, score = _scenario_inputs(spark, data_dir, "pair")
    baseline_df = expand_variants(listings_df, paired_variants[::2])
    baseline_exprs = {
        f"{model}_before": whole(f"{model}_estimate") for model in _MODELS
    }
    # Apply the treatment directly to each scored baseline row to avoid joining the pairs.
    treatment_df = apply_variants(
        project(score(baseline_df), *baseline_df.columns, **baseline_exprs),
        paired_variants[1::2],
    )
    effect_exprs = (
        (literal(m), f"{whole(f'{m}_estimate')} - {m}_before") for m in _MODELS
    )
    effects_df = score(treatment_df).selectExpr(
        "scenario", stack(("bundle", "effect"), effect_exprs)
    )
    return summarize_effects(effects_df, ["bundle", "scenario"])


def _scenario_inputs(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[DataFrame, list[Variant], Callable[[DataFrame], DataFrame]]:
    """Return deduplicated submissions, the variants for ``kind`` and a scorer for both models."""
    bundles = load_bundles(spark, data_dir, _MODELS)
    variants = scenario_variants(load_table(spark, data_dir, "scenario_overrides"))[
        kind
    ]
    override_columns = (column for variant in variants for column in variant.changes)
    required_columns = dict.fromkeys(
        [*bundles[_MODELS[0]].encoder.rules.sources, *override_columns]
    )
    score = make_scorer(
        spark,
        required_columns,
        {f"{name}_": bundle for name, bundle in bundles.items()},
    )
    return (
        deduplicate_submissions(load_listings(spark, data_dir), required_columns),
        variants,
        score,
    )
