"""Streaming price predictions for incoming listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import project
from ridgepole.housing.columns import KEY
from ridgepole.operators.ranking import latest_per_key
from ridgepole.operators.scoring import estimate, make_scorer, publish
from ridgepole.operators.submissions import SUBMISSION_ORDER
from ridgepole.sources.bundles import load_bundle
from ridgepole.sources.tables import SCHEMAS, write_table
from ridgepole.sources.versions import read_upserted, upsert
from ridgepole.streaming.streams import (
    AVAILABLE_NOW,
    StreamOptions,
    append_stream,
    deduplicate_stream,
    read_stream,
    run_stream,
)


def stream_scores(
    spark: SparkSession,
    listings_path: str,
    bundle_folder: str,
    output_folder: str,
    bundle_name: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate submissions by ID and append their predicted prices to ``predictions``."""
    bundle = load_bundle(spark, bundle_folder, bundle_name)
    listings_df = project(
        read_stream(spark, listings_path, SCHEMAS["listings"], pace),
        "submission_id",
        KEY,
        *bundle.encoder.rules.sources,
        submitted_on="date(submitted_at)",
    )
    estimates_df = estimate(deduplicate_stream(listings_df, ["submission_id"]), bundle)
    predictions_df = publish(estimates_df, "submission_id", KEY, "submitted_on")
    return append_stream(predictions_df, output_folder, "predictions", pace)


def stream_valuations(
    spark: SparkSession,
    listings_path: str,
    bundle_folder: str,
    output_folder: str,
    bundle_name: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame | None:
    """Upsert the predicted price of each house's latest submission into ``valuations``.

    Rows with a null order_id go to ``quarantine``. The query is stateless: each stored row includes
    its submission ordering columns, so late and duplicate rows are resolved at read time.
    """
    bundle = load_bundle(spark, bundle_folder, bundle_name)
    stream_df = read_stream(spark, listings_path, SCHEMAS["listings"], pace)
    table_path = f"{output_folder}/valuations"
    scorer = make_scorer(spark, stream_df.columns, {"": bundle})

    def upsert_batch(listings_df: DataFrame, batch_id: int) -> None:
        null_key_df = listings_df.filter(f"{KEY} IS NULL")
        write_table(null_key_df, f"{output_folder}/quarantine/batch_no={batch_id}")
        latest_df = latest_per_key(
            listings_df.filter(f"{KEY} IS NOT NULL"), [KEY], SUBMISSION_ORDER
        )
        valuations_df = publish(
            scorer(latest_df), KEY, *SUBMISSION_ORDER, "pid", "neighborhood"
        )
        upsert(valuations_df, table_path, [KEY], SUBMISSION_ORDER)

    run_stream(
        spark, stream_df.writeStream.foreachBatch(upsert_batch), output_folder, pace
    )
    return read_upserted(spark, table_path, [KEY], SUBMISSION_ORDER)
