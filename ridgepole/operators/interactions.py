"""Pairwise feature interactions, such as quality affecting price more in larger houses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgepole.functions.sql import aggregate, literal, over, project
from ridgepole.models.bundle import Bundle
from ridgepole.models.shapley import PairExplainer
from ridgepole.models.trees import Trees
from ridgepole.operators.scoring import broadcast_model
from ridgepole.runtime import small_table

_SUMS = "a int, b int, houses bigint, total double, total_size double"
# Interaction values that a task holds in memory at once (64 MB), regardless of the pair count.
_CELLS_PER_SLICE = 2**23


def rank_interactions(encoded_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Rank feature pairs that share a tree path by mean absolute interaction over all rows.

    Requires the bundle's ``inputs`` column. Interactions are exact and on the scale of the
    training target. ``feature_a`` comes first in the model's feature order, which also breaks ties
    after rounding to nine decimals. The result is empty for a linear model or empty input.
    """
    means = aggregate(
        _sum_interactions_per_task(encoded_df, bundle),
        "a",
        "b",
        size="sum(total_size) / sum(houses)",
        mean="sum(total) / sum(houses)",
        houses="sum(houses)",
    )
    feature_names = literal(bundle.encoder.features)
    return project(
        means,
        feature_a=f"{feature_names}[a]",
        feature_b=f"{feature_names}[b]",
        interaction_rank=f"row_number() {over([], 'round(size, 9) DESC, a, b')}",
        mean_abs_interaction="size",
        mean_interaction="mean",
        houses="houses",
    )


def _sum_interactions_per_task(encoded_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Pre-aggregate to one row per task and pair, so task shuffle size depends only on the model."""
    spark = encoded_df.sparkSession
    layout = bundle.encoder.layout
    model = bundle.mean_model
    if not isinstance(model, Trees) or not (explainer := PairExplainer(model)).pairs:
        return small_table(spark, [], _SUMS)
    compute_interactions = broadcast_model(spark, explainer.interactions)
    a, b = np.array(explainer.pairs, np.int32).T
    step = max(1, _CELLS_PER_SLICE // len(a))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts, (total, abs_total) = np.zeros(len(a), np.int64), np.zeros(
            (2, len(a))
        )
        for batch in batches:
            for start in range(0, len(batch), step):
                values = compute_interactions(
                    layout.expand(batch["inputs"].slice(start, step))
                )
                row_counts += len(values)
                total += values.sum(axis=0)
                abs_total += np.abs(values, out=values).sum(axis=0)
        if row_counts.any():
            sums = {"houses": row_counts, "total": total, "total_size": abs_total}
            yield pa.record_batch({"a": a, "b": b} | sums)

    return encoded_df.select("inputs").mapInArrow(aggregate_partition, _SUMS)
