"""Operators for listing submissions: deduplication, revision ordering and sale upserts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ridgepole.functions.sql import project
from ridgepole.housing.columns import HOUSE_COLUMNS, KEY, LABEL
from ridgepole.operators.joins import join_lookup
from ridgepole.operators.ranking import latest_per_key
from ridgepole.runtime import materialize, repartition_if_small

# A later submission of a house replaces an earlier one.
SUBMISSION_ORDER = ("submitted_at", "submission_id")


def deduplicate_submissions(
    listings_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return one row per ``submission_id``, with only the requested columns.

    Redelivered rows are exact duplicates, so ``distinct`` suffices and drops most before shuffling.
    """
    return repartition_if_small(
        project(listings_df, "submission_id", *columns).distinct(), "submission_id"
    )


def to_merged_schema(sales_df: DataFrame) -> DataFrame:
    """Convert sales to the merged table's schema, with initial values for the merge metadata."""
    return project(
        sales_df,
        *HOUSE_COLUMNS,
        merge_action="'kept'",
        submission_id="bigint(NULL)",
        submitted_at="cast(NULL AS timestamp_ntz)",
    )


def build_sale_upserts(target_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Build the rows to upsert into a merged table from each house's latest sold listing.

    The target tracks each row's source submission and is only updated by a later one, so the
    merge is idempotent and independent of batch order.
    """
    sold_df = listings_df.filter(f"{KEY} IS NOT NULL AND {LABEL} > 0")
    sold_df = materialize(latest_per_key(sold_df, [KEY], SUBMISSION_ORDER))
    version = f"struct({', '.join(SUBMISSION_ORDER)})"
    existing_df = project(
        target_df, KEY, stored_order=version, stored_action="merge_action"
    )
    existing_df = join_lookup(existing_df, sold_df.select(KEY), [KEY], "left_semi")
    is_newer = f"stored_order.submission_id IS NULL OR {version} > stored_order"
    action = "if(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"
    upserts_df = project(
        sold_df.join(existing_df, KEY, "left").filter(is_newer),
        "*",
        merge_action=action,
    )
    return project(upserts_df, *target_df.columns)
