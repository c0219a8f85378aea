"""Random forests, fitted with MLlib and converted to the library's own tree format."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.functions.sql import aggregate, project, quote
from ridgepole.models.layout import FeatureLayout
from ridgepole.models.trees import MAX_NODES, Trees
from ridgepole.operators.scoring import prediction_column, predict_each
from ridgepole.operators.splitting import SEED
from ridgepole.runtime import (
    WIDE_ROW_SETTINGS,
    run_concurrently,
    scratch_scope,
    session_defaults,
    shared_folder,
    temporary_path,
)

DEEPEST_TREE = 30
# Each task shuffles statistics for every active node, so grow a few partitions before adding more.
_FEW_TASKS = 8
_ROWS_PER_TASK = (10_000, 200_000)
# Beyond this depth, caching each row's node ID is faster than traversing the tree at every level.
_SHALLOW_DEPTH = 10
_CONCURRENT_FITS = 8
_TASKS_PER_CORE = 4
_SAVED_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, "
    "leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``max_depth=None`` uses MLlib's maximum depth. ``feature_share`` is "sqrt" or a fraction.
    Each split considers at most ``max_bins`` thresholds per feature.
    """

    tree_count: int = 20
    max_depth: int | None = 8
    min_leaf_rows: int = 4
    feature_share: str = "0.3"
    max_bins: int = 32
    seed: int = SEED

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return DEEPEST_TREE if self.max_depth is None else self.max_depth


@dataclass(frozen=True)
class VectorRows:
    """Cached training data (``fold``, ``label``, MLlib ``features``) and row counts per fold."""

    vectors: DataFrame
    layout: FeatureLayout
    folds: dict[int, int]

    def labelled_by(self, target: str) -> VectorRows:
        """Return the same cached rows with another retained target column as ``label``."""
        return replace(
            self, vectors=project(self.vectors, "fold", "features", label=quote(target))
        )

    def run_fits(self, fits: Iterable[Callable]) -> list:
        """Run fits on these rows with just enough concurrency to keep the cores busy.

        MLlib caches its own copy of the rows for each fit and scans it once per level. Too many
        copies spill to disk and have to be deserialised on every scan.
        """
        spark = self.vectors.sparkSession
        target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        concurrency = min(
            math.ceil(target_tasks / _task_count(self.folds)), _CONCURRENT_FITS
        )
        return run_concurrently(spark, fits, concurrency)


@contextmanager
def vector_rows(
    rows: DataFrame, layout: FeatureLayout, target: str, *kept: str
) -> Iterator[VectorRows]:
    """Cache rows with ``key``, ``inputs``, ``fold`` and target columns in MLlib's vector format.

    MLlib bootstraps by row position. Partitioning and sort order depend only on the keys and the
    row count, so the forest is reproducible across input orders and clusters.
    """
    shared_folder(rows.sparkSession)
    folds = dict(sorted(aggregate(rows, "fold", rows="count(*)").collect()))
    if not folds:
        raise ValueError("There are no training rows")
    labelled_df = project(rows, "key", "fold", "inputs", *kept, label=quote(target))
    partitioned_df = labelled_df.repartition(
        _task_count(folds), "key"
    ).sortWithinPartitions("key")
    numeric_sql = (
        f"transform(slice(inputs, 1, {len(layout.numbers)}), x -> coalesce(x, 0D))"
    )
    dense_sql = f"concat({numeric_sql}, {layout.indicators_sql('inputs', len(layout.numbers), 'double')})"
    dense_df = partitioned_df.withColumn("dense", array_to_vector(F.expr(dense_sql)))
    annotated_df = dense_df.withMetadata(
        "dense", {"ml_attr": {"num_attrs": len(layout.slot_order)}}
    )
    # VectorAssembler emits sparse vectors when they are smaller, e.g. with many one-hot features.
    assembler = VectorAssembler(inputCols=["dense"], outputCol="features")
    vectors_df = assembler.transform(annotated_df).select(
        "fold", "label", "features", *map(quote, kept)
    )
    try:
        with session_defaults(rows.sparkSession, WIDE_ROW_SETTINGS):
            vectors_df.persist().count()
        yield VectorRows(vectors_df, layout, folds)
    finally:
        vectors_df.unpersist()


def fit_forest(rows: VectorRows, settings: ForestSettings) -> Trees:
    """Fit a forest on all folds with exactly these settings. Raise if it exceeds ``MAX_NODES``."""
    return _truncate_forest(
        _read_nodes(_regressor(settings).fit(rows.vectors), rows), settings
    )


def cross_validate_forests(
    rows: VectorRows, candidates: Sequence[ForestSettings]
) -> list[float]:
    """Return each candidate's mean validation RMSE across folds.

    Candidates that differ only in tree count or depth share one fit per fold. Each is scored by
    truncating the shared forest to its own settings.
    """
    spark = rows.vectors.sparkSession
    groups = defaultdict(list)
    for settings in dict.fromkeys(candidates):
        groups[replace(settings, tree_count=0, max_depth=0)].append(settings)

    def evaluate_group(
        group: list[ForestSettings], fold: int
    ) -> dict[ForestSettings, float]:
        tree_count, depth = map(max, zip(*((s.tree_count, s.depth) for s in group)))
        regressor = _regressor(
            replace(group[0], tree_count=tree_count, max_depth=depth)
        )
        nodes = _read_nodes(regressor.fit(rows.vectors.filter(f"fold != {fold}")), rows)
        return {
            settings: compute_fold_rmse(_truncate_forest(nodes, settings), fold)
            for settings in group
        }

    def compute_fold_rmse(trees: Trees, fold: int) -> float:
        layout = FeatureLayout(rows.layout.width, tuple(rows.layout.slot_order))
        predictions = prediction_column(spark, layout, partial(predict_each, [trees]))
        validation_df = rows.vectors.filter(f"fold = {fold}")
        validation_df = validation_df.withColumn("inputs", vector_to_array("features"))
        validation_df = validation_df.withColumn("output", predictions[0])
        return (
            aggregate(validation_df, rmse="sqrt(avg(pow(output - label, 2)))")
            .first()
            .rmse
        )

    fits = [
        partial(evaluate_group, group, k)
        for group in groups.values()
        for k in rows.folds
    ]
    results = rows.run_fits(fits)
    return [
        float(np.mean([errors[s] for errors in results if s in errors]))
        for s in candidates
    ]


def _task_count(folds: dict[int, int]) -> int:
    max_tasks, min_tasks = (
        math.ceil(sum(folds.values()) / size) for size in _ROWS_PER_TASK
    )
    return max(min_tasks, min(max_tasks, _FEW_TASKS))


def _regressor(settings: ForestSettings) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=settings.tree_count,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=settings.feature_share,
        maxBins=settings.max_bins,
        cacheNodeIds=settings.depth > _SHALLOW_DEPTH,
        seed=settings.seed,
    )


def _read_nodes(
    model: RandomForestRegressionModel, rows: VectorRows
) -> dict[str, np.ndarray]:
    """Read the nodes from the saved MLlib model, the only place where PySpark exposes them."""
    if (node_count := model.totalNumNodes) > MAX_NODES:
        raise ValueError(
            f"The forest has {node_count:,} nodes and a model may have {MAX_NODES:,}; "
            "ask for fewer or shallower trees, or for larger leaves"
        )
    spark = rows.vectors.sparkSession
    with scratch_scope(spark):
        model.save(path := temporary_path(spark, "forest"))
        nodes = project(
            spark.read.schema(_SAVED_NODES)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*"),
            tree_no="treeID",
            node_no="id",
            left_no="leftChild",
            right_no="rightChild",
            feature="split.featureIndex",
            threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            cover="bigint(impurityStats[0])",
            value="prediction",
        ).toArrow()
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    columns["feature"] = np.array([*rows.layout.slot_order, -1])[columns["feature"]]
    # MLlib routes values equal to the threshold left, and nulls were imputed as 0 for training.
    columns["threshold"] = np.nextafter(columns["threshold"], np.inf)
    return columns | {"nulls_left": columns["threshold"] > 0}


def _truncate_forest(nodes: dict[str, np.ndarray], settings: ForestSettings) -> Trees:
    """Truncate a fitted forest to the tree count and depth in ``settings``."""
    level = np.flatnonzero(nodes["node_no"] == 0)[: settings.tree_count]
    node_indices, is_split = [level], np.zeros(len(nodes["node_no"]), bool)
    for _ in range(settings.depth):
        level = level[nodes["left_no"][level] >= 0]
        is_split[level], roots = True, level - nodes["node_no"][level]
        level = np.concatenate(
            [roots + nodes[side][level] for side in ("left_no", "right_no")]
        )
        node_indices.append(level)
    pruned = {
        name: np.where(is_split, nodes[name], -1)
        for name in ("left_no", "right_no", "feature")
    }
    pruned["value"] = np.where(is_split, 0.0, nodes["value"] / settings.tree_count)
    node_indices = np.concatenate(node_indices)
    return Trees.from_nodes(
        **{name: column[node_indices] for name, column in (nodes | pruned).items()}
    )
