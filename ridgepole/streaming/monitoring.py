"""Streaming model monitoring: error metrics, prediction differences and unseen categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import aggregate, array, project
from ridgepole.functions.statistics import coverage_pct, error_metrics
from ridgepole.operators.accuracy import by_model
from ridgepole.operators.encoding import unpivot_categoricals
from ridgepole.sources import files
from ridgepole.sources.bundles import load_bundle
from ridgepole.sources.tables import SCHEMAS
from ridgepole.sources.versions import read_upserted, upsert
from ridgepole.streaming.streams import (
    AVAILABLE_NOW,
    StreamOptions,
    append_stream,
    deduplicate_stream,
    read_stream,
    run_stream,
)


def stream_accuracy(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    output_folder: str,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame | None:
    """Upsert two models' errors and coverage into ``daily``; late rows update their event date."""
    scores_df = project(
        deduplicate_stream(by_model(_score_streams(spark, path_a, path_b, pace))),
        "*",
        scored_on="date(scored_at)",
        price="if(actual_price > 0, actual_price, NULL)",
    )
    metrics = error_metrics("estimate", "price")
    keys = ("model_name", "scored_on")
    daily_df = aggregate(
        scores_df,
        *keys,
        row_count="count(*)",
        priced_rows="count(price)",
        **{name: metrics[name] for name in ("rmse", "mae", "mape")},
        coverage_pct=coverage_pct("price", "bound_low", "bound_high"),
    )
    return _upsert_daily_metrics(daily_df, keys, output_folder, pace)


def stream_gaps(
    spark: SparkSession,
    path_a: str,
    path_b: str,
    output_folder: str,
    pace: StreamOptions = AVAILABLE_NOW,
    salts: int = 4,
) -> DataFrame:
    """Join two models' scores for the same house within 24 hours and append the pairs to ``gaps``.

    The join key includes a two-day time bucket, so only scores close in time are compared; each row
    of stream b is replicated to two buckets. Within a bucket, b is salted across ``salts`` tasks and
    a is replicated to every salt. The number of salts cannot change after the stream's first run.
    """
    streams = _score_streams(spark, path_a, path_b, pace)
    if not files.exists(spark, salts_path := f"{output_folder}/salts.json"):
        files.write_json(spark, salts_path, salts)
    if (initial_salts := files.read_json(spark, salts_path)) != salts:
        raise ValueError(
            f"The stream in {output_folder} was started with {initial_salts} salts"
        )

    def prepare_join_side(model: str, salt_expr: str, *hour_offsets: int) -> DataFrame:
        timestamps = (f"scored_at + INTERVAL {offset} HOURS" for offset in hour_offsets)
        time_buckets = array(
            f"floor(unix_date(date({timestamp})) / 2)" for timestamp in timestamps
        )
        return project(
            deduplicate_stream(streams[model]), "*", salt=salt_expr
        ).selectExpr(
            "order_id",
            "salt",
            f"scored_at AS at_{model}",
            f"estimate AS estimate_{model}",
            f"explode({time_buckets}) AS period",
        )

    replicated_df = prepare_join_side("a", f"explode(sequence(0, {salts - 1}))", 0)
    salted_df = prepare_join_side("b", f"pmod(hash(*), {salts})", -24, 24)
    joined_df = replicated_df.join(salted_df, ["order_id", "period", "salt"])
    gaps_df = project(
        joined_df.filter("abs(at_b - at_a) <= INTERVAL 24 HOURS"),
        "order_id",
        "estimate_a",
        "estimate_b",
        gap="estimate_a - estimate_b",
        lag_seconds="double(cast(at_b - at_a AS decimal(18, 6)))",
    )
    return append_stream(gaps_df, output_folder, "gaps", pace)


def stream_unseen(
    spark: SparkSession,
    listings_path: str,
    bundle_folder: str,
    output_folder: str,
    bundle_name: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame | None:
    """Upsert into ``daily`` the counts of unseen listing categories, which a model silently ignores."""
    encoder = load_bundle(spark, bundle_folder, bundle_name).encoder
    listings_df = read_stream(spark, listings_path, SCHEMAS["listings"], pace)
    dated_df = project(listings_df, "*", submitted_on="date(submitted_at)")
    categories_df = unpivot_categoricals(
        dated_df, encoder.rules, "submission_id", "submitted_on"
    )
    unseen_df = categories_df.filter(encoder.is_unseen_sql("name"))
    keys = ("submitted_on", "house_column", "level_text")
    daily_df = aggregate(
        deduplicate_stream(unseen_df, ["submission_id", "house_column"]),
        *keys,
        submissions="count(*)",
        first_submission_id="min(submission_id)",
    )
    return _upsert_daily_metrics(daily_df, keys, output_folder, pace)


def _score_streams(
    spark: SparkSession, path_a: str, path_b: str, pace: StreamOptions
) -> dict:
    paths = {"a": path_a, "b": path_b}
    return {
        model: read_stream(spark, path, SCHEMAS[f"scores_{model}"], pace)
        for model, path in paths.items()
    }


def _upsert_daily_metrics(
    metrics_df: DataFrame, keys: Sequence[str], output_folder: str, pace: StreamOptions
) -> DataFrame | None:
    """Upsert the groups that each micro-batch changed into ``daily``, and return that table."""
    spark = metrics_df.sparkSession
    table_path = f"{output_folder}/daily"

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert(
            project(updates_df, "*", batch_no=f"{batch_id}L"),
            table_path,
            keys,
            ["batch_no"],
        )

    writer = metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(spark, writer, output_folder, pace)
    current_df = read_upserted(spark, table_path, keys, ["batch_no"])
    return None if current_df is None else current_df.drop("batch_no")
