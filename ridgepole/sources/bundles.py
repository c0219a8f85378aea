"""Save and load model bundles as two Parquet tables: ``model_bundles`` and ``model_trees``.

The tables hold one row per bundle and one per tree node, so a saved model can be inspected with
SQL and loaded without executing stored code. A folder may hold several bundles. Each save writes
both tables to a new version, so the previous bundle is served until the new one is committed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgepole.functions.sql import is_in
from ridgepole.housing.columns import ColumnCatalog
from ridgepole.housing.rules import build_feature_rules
from ridgepole.models.bundle import Bundle
from ridgepole.models.linear import LinearModel
from ridgepole.models.trees import MAX_NODES, Trees
from ridgepole.operators.encoding import Encoder
from ridgepole.runtime import collect_at_most, run_concurrently, small_table
from ridgepole.sources import files
from ridgepole.sources.tables import (
    read_catalog,
    read_optional,
    table_path,
    write_table,
)
from ridgepole.sources.versions import live_versions, new_version

MAX_BUNDLES = 100

_NODES = (
    "node_id bigint, bundle string, submodel string, tree_no int, node_no int, left_no int, "
    "right_no int, feature string, threshold double, nulls_left boolean, cover bigint, "
    "leaf_value double, leaf_prices array<double>"
)
# ``details`` is JSON with grade scales, training metadata and linear weights.
# The column may be missing from tables produced by other writers.
_BUNDLES = (
    "bundle string, target_transform string, interval_kind string, features array<string>, "
    "baselines array<string>, fills array<struct<house_column: string, fill_value: double>>, "
    "details string"
)


def save_bundle(spark: SparkSession, bundle: Bundle, folder: str) -> None:
    """Save a bundle as a new version, replacing any existing bundles in the folder."""
    encoder = bundle.encoder
    linear = {
        name: {
            field: np.asarray(value).tolist() for field, value in vars(model).items()
        }
        for name, model in bundle.submodels.items()
        if isinstance(model, LinearModel)
    }
    details = {
        "grades": dict(encoder.rules.grades),
        "metadata": bundle.metadata,
        "linear": linear,
    }
    description = (
        bundle.name,
        bundle.target_transform,
        bundle.interval_kind,
        list(encoder.features),
        list(encoder.baselines),
        list(encoder.fills.items()),
        json.dumps(details),
    )
    bundle_df = small_table(spark, [description], _BUNDLES)
    with new_version(spark, folder) as version_dir:
        write_table(
            node_table(spark, bundle).coalesce(1),
            table_path(version_dir, "model_trees"),
        )
        write_table(bundle_df, table_path(version_dir, "model_bundles"))


def load_bundle(spark: SparkSession, folder: str, name: str | None = None) -> Bundle:
    """Load a bundle by name, or the folder's only bundle if no name is given."""
    bundles = load_bundles(spark, folder, [name] if name else None)
    if len(bundles) != 1:
        raise ValueError(f"Name one of the bundles in {folder}: {', '.join(bundles)}")
    return next(iter(bundles.values()))


def load_bundles(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, Bundle]:
    """Load the named bundles, or all by default. Raise if any is missing or incomplete."""
    version_dir = max(live_versions(spark, folder), default=folder)
    bundles_df = read_optional(
        spark, table_path(version_dir, "model_bundles"), _BUNDLES
    )
    nodes_df = read_optional(spark, table_path(version_dir, "model_trees"), _NODES)
    if bundles_df is None:
        raise FileNotFoundError(f"No model bundle in {folder}; train a model first")
    if nodes_df is None:
        raise ValueError(f"The bundle in {folder} is incomplete: it has no tree table")

    name_filter = is_in("bundle", names) if names else "true"
    catalog_path = table_path(folder, "column_catalog")
    has_catalog = files.exists(spark, catalog_path)
    bundle_rows, node_rows, catalog = run_concurrently(
        spark,
        [
            lambda: collect_at_most(
                bundles_df.where(name_filter), MAX_BUNDLES, "bundles"
            ),
            nodes_df.where(name_filter).limit(MAX_NODES + 1).toArrow,
            lambda: read_catalog(spark, catalog_path if has_catalog else None),
        ],
    )
    if len(node_rows) > MAX_NODES:
        raise ValueError(f"Expected at most {MAX_NODES:,} tree nodes in {folder}")
    bundles = {
        row.bundle: _assemble_bundle(row, node_rows, catalog) for row in bundle_rows
    }
    if not bundles or set(names or ()) - set(bundles):
        raise FileNotFoundError(
            f"No model bundle {' or '.join(names or ())} in {folder}"
        )
    return {name: bundles[name] for name in names or sorted(bundles)}


def node_table(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Return one row per tree node in a bundle, with its split, cover and leaf values."""
    schema = StructType.fromDDL(_NODES)
    tables = [to_arrow_schema(schema).empty_table()]
    feature_names = np.array([*bundle.encoder.features, ""], object)
    for submodel, trees in bundle.submodels.items():
        if not isinstance(trees, Trees):
            continue
        node_ids = np.arange(len(trees.feature))
        tree_no = trees.roots.searchsorted(node_ids, "right") - 1
        root_ids = trees.roots[tree_no]
        is_leaf = trees.feature < 0
        samples = (
            np.empty((len(node_ids), 0)) if trees.samples is None else trees.samples
        )
        valid_mask = ~np.isnan(samples)
        offsets = np.append(0, valid_mask.sum(axis=1).cumsum())
        columns = {
            "node_id": node_ids + sum(map(len, tables)),
            "bundle": pa.repeat(bundle.name, len(node_ids)),
            "submodel": pa.repeat(submodel, len(node_ids)),
            "tree_no": tree_no,
            "node_no": node_ids - root_ids,
            "left_no": np.where(is_leaf, -1, trees.left - root_ids),
            "right_no": np.where(is_leaf, -1, trees.right - root_ids),
            "feature": feature_names[trees.feature],
            "threshold": trees.threshold,
            "nulls_left": trees.nulls_left,
            "cover": trees.cover,
            "leaf_value": trees.value,
            "leaf_prices": pa.ListArray.from_arrays(offsets, samples[valid_mask]),
        }
        tables.append(pa.table(columns).cast(tables[0].schema))
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks(), schema)


def _assemble_bundle(
    description: Row, nodes: pa.Table, catalog: ColumnCatalog
) -> Bundle:
    nodes = nodes.filter(pc.field("bundle") == description.bundle)
    details = json.loads(description.details or "{}")
    encoder = Encoder(
        build_feature_rules(details.get("grades", catalog.grades)),
        description.features,
        description.baselines,
        dict(description.fills),
    )
    submodels = {
        name: LinearModel(
            np.array(model["weights"]), np.array(model["means"]), model["base_value"]
        )
        for name, model in details.get("linear", {}).items()
    }
    for name in nodes["submodel"].unique().to_pylist():
        submodels[name] = _trees(
            nodes.filter(pc.field("submodel") == name), encoder.features
        )
    return Bundle(
        description.bundle,
        description.target_transform,
        description.interval_kind,
        encoder,
        submodels,
        details.get("metadata", {}),
    )


def _trees(nodes: pa.Table, features: Sequence[str]) -> Trees:
    fields = (
        "tree_no",
        "node_no",
        "left_no",
        "right_no",
        "threshold",
        "nulls_left",
        "cover",
    )
    columns = {name: nodes[name].to_numpy() for name in fields}
    feature_ids = (
        pc.index_in(nodes["feature"], pa.array(features)).fill_null(-1).to_numpy()
    )
    if ((feature_ids < 0) != (columns["left_no"] < 0)).any():
        raise ValueError("A tree splits on a feature that its bundle does not list")

    sizes = pc.list_value_length(nodes["leaf_prices"]).to_numpy()
    samples = np.full((len(nodes), sizes.max()), np.nan)
    samples[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(
        nodes["leaf_prices"]
    )
    if sizes.any():
        columns["samples"] = samples
    return Trees.from_nodes(
        **columns, feature=feature_ids, value=nodes["leaf_value"].to_numpy()
    )
