"""Cluster near-duplicate documents using an exact Jaccard self-join on parity sketches.

Identical shingle sets are deduplicated first. The distinct sets are then bucketed, with one bucket
per shared sketch cell (see ``parity_sketches``). Candidate pairs from a bucket are filtered by the
Hamming bound and then verified against their texts. Three steps find the exact connected
components without enumerating every pair in a large cluster of near duplicates:

1. Compare every member with its bucket's pivot (smallest node), which connects most components.
2. Prune members of large buckets that have too many unique shingles to reach the threshold.
   Such buckets come from a line or passage that many unrelated documents share.
3. Compare only members that are still in different components, in tiles of bounded size. Each
   tries its nearest neighbor first, and further neighbors only if they remain disconnected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import map_records, map_batches, store, stored_steps
from ridgepole.llm.components import connected_components
from ridgepole.llm.documents import filter_kept_documents, row_key, select_texts
from ridgepole.llm.parity_sketches import (
    SimilarityCriterion,
    bit_sketch,
    fold_sketches,
    hamming_distance,
)

_SETS = "doc_id long, row_key binary, size long, digest binary, sketch binary, keys array<long>"
_CLOSE_PAIRS = "a long, b long, open_key long"
_PARTNER_GROWTH = 16
_BLOCK_WORDS = 2**19


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 256,
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of word shingles, with ASCII letters lowercased. A
    document shorter than ``shingle_words`` has one shingle containing all its words. One with no
    words or null text has an empty set and matches nothing. ``tile_rows`` controls the size of
    each unit of work and does not affect the result.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id),
    ``component_size``, ``kept`` (true for one row per component, which has that id) and
    ``row_key``. Rows with duplicate ids are treated as separate documents; null ids sort last.
    """
    similarity = SimilarityCriterion.of(shingle_words, threshold)
    with stored_steps(docs.sparkSession) as store_result:
        shingle_sets, buckets, candidates = _bucket_documents(docs, similarity)
        non_pivots = buckets.filter("node != pivot")
        # Materialize, or filtering and verification can run in one task, which then needs two workers.
        pivot_pairs = store(
            _filter_by_hamming_bound(
                non_pivots.select("pivot", "node"), candidates, similarity
            )
        )
        roots = connected_components(
            _verified(pivot_pairs, candidates, similarity).select("a", "b")
        )

        members = store(
            _prune_large_buckets(
                non_pivots.filter("members > 2"), candidates, similarity, tile_rows
            )
        )
        for iteration in count():
            tiles = _build_tiles(members, roots, candidates, tile_rows)
            search = partial(_search_tiles, similarity, _PARTNER_GROWTH**iteration)
            pairs = store(map_records(tiles, search, _CLOSE_PAIRS))
            edges = store(
                _verified(pairs.select("a", "b").distinct(), candidates, similarity)
            )
            if not edges.isEmpty():
                roots = connected_components(roots.union(edges.select("a", "b")))
            pending_keys = pairs.selectExpr("open_key AS key").dropna()
            if pending_keys.isEmpty():
                return store_result(_build_dedup_results(shingle_sets, roots))
            members = store(members.join(store(pending_keys.distinct()), "key"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, **settings))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join and return every matching pair of distinct shingle sets.

    Each set is identified by the smallest ``doc_id`` that has it. The first DataFrame contains
    ``set_id``, ``other_id`` and their ``jaccard`` similarity. The second contains each row's
    ``doc_id``, ``set_id`` and ``n_links``, the number of other rows it matches. Shingling, edge
    cases and settings are as in ``find_near_duplicates``, but here the cost is quadratic in the
    number of near duplicates of a text.
    """
    similarity = SimilarityCriterion.of(shingle_words, threshold)
    with stored_steps(docs.sparkSession) as store_result:
        shingle_sets, buckets, candidates = _bucket_documents(docs, similarity)
        members = store(
            _prune_large_buckets(buckets, candidates, similarity, tile_rows)
        )
        empty_roots = shingle_sets.selectExpr("node", "node AS root").limit(0)
        tiles = _build_tiles(members, empty_roots, candidates, tile_rows)
        pairs = map_records(
            tiles, partial(_search_tiles, similarity, None), _CLOSE_PAIRS
        )
        edges = _verified(pairs.select("a", "b").distinct(), candidates, similarity)
        distinct_sets = store(
            _group_identical_sets(shingle_sets).withColumn(
                "set_id", F.col("first.doc_id")
            )
        )
        edges = store(_join_pair_columns(edges, distinct_sets, "set_id", "rows"))

        endpoints = edges.selectExpr("stack(2, a, b_rows, b, a_rows) AS (node, rows)")
        neighbor_counts = endpoints.groupBy("node").agg(F.sum("rows").alias("near"))
        match_counts = shingle_sets.join(
            store(distinct_sets.join(neighbor_counts, "node", "left")), "digest", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(set_id, doc_id) AS set_id",
            "coalesce(rows - 1, 0) + coalesce(near, 0) AS n_links",
        )
        sorted_ids = "array_sort(array(a_set_id, b_set_id))"
        set_pairs = edges.selectExpr(
            f"{sorted_ids}[0] AS set_id", f"{sorted_ids}[1] AS other_id", "jaccard"
        )
        return store_result(set_pairs), store_result(match_counts)


def _bucket_documents(
    docs: DataFrame, similarity: SimilarityCriterion
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's sketched shingle set with a unique ``node`` id, the buckets and candidates."""
    texts = select_texts(docs, row_key())
    shingle_sets = map_batches(texts, partial(_compute_sketches, similarity), _SETS)
    shingle_sets = store(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )
    buckets = store(_build_buckets(shingle_sets))
    return shingle_sets, buckets, store(_get_candidates(shingle_sets, buckets, texts))


def _compute_sketches(
    similarity: SimilarityCriterion, ids: pa.Array, texts: pa.Array, row_keys: pa.Array
) -> list:
    sketch_rows = (
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            bit_sketch(shingles),
            similarity.join_keys(shingles),
        )
        for shingles in similarity.shingle_sets(texts)
    )
    return [ids, row_keys, *zip(*sketch_rows)]


def _build_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Bucket distinct sets by shared join key, adding each bucket's size and pivot (smallest node)."""
    representatives = shingle_sets.groupBy("digest").agg(F.min("node").alias("node"))
    keys = shingle_sets.join(representatives, "node", "left_semi").select(
        F.explode("keys").alias("key"), "node"
    )
    # Range partitioning on the node as well spreads a skewed key over as many tasks as it needs.
    sorted_keys = keys.repartitionByRange("key", "node").sortWithinPartitions("key")
    shared_keys = store(
        map_batches(sorted_keys, _drop_singleton_keys, "key long, node long")
    )
    bucket_stats = shared_keys.groupBy("key").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    return shared_keys.join(store(bucket_stats.filter("members > 1")), "key")


def _drop_singleton_keys(keys: pa.Array, nodes: pa.Array) -> list:
    """Keep a sorted batch's repeated keys, plus its first and last, which may recur in other batches."""
    equals_previous = np.concatenate(([True], np.diff(keys.to_numpy()) == 0, [True]))
    return [
        column.filter(equals_previous[:-1] | equals_previous[1:])
        for column in (keys, nodes)
    ]


def _get_candidates(
    shingle_sets: DataFrame, buckets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the size, sketch and text of each node that belongs to a bucket."""
    bucketed_sets = shingle_sets.join(buckets.select("node").distinct(), "node")
    candidates = bucketed_sets.select("row_key", "node", "size", "sketch").join(
        texts.drop("doc_id"), "row_key"
    )
    return candidates.dropDuplicates(["row_key"]).drop("row_key")


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    """Append ``columns`` for node ``a`` and then node ``b`` of each pair, prefixed by side."""
    pair_columns = pairs.columns
    for side in "ab":
        prefixed_columns = [
            F.col(column).alias(f"{side}_{column}") for column in columns
        ]
        pairs = pairs.join(
            candidates.select(F.col("node").alias(side), *prefixed_columns), side
        )
    return pairs.select(
        *pair_columns, *(f"{side}_{column}" for side in "ab" for column in columns)
    )


def _filter_by_hamming_bound(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityCriterion
) -> DataFrame:
    """Return the distinct pairs whose sketches are within the Hamming bound for a match."""

    def filter_pairs(records: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, a_size, a_sketch, b_size, b_sketch in records:
            if hamming_distance(
                *fold_sketches([a_sketch, b_sketch])
            ) <= similarity.max_difference(a_size, b_size):
                yield a, b

    sketch_pairs = _join_pair_columns(
        pairs.toDF("a", "b").distinct(), candidates, "size", "sketch"
    )
    return map_records(sketch_pairs, filter_pairs, "a long, b long")


def _verified(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityCriterion
) -> DataFrame:
    """Compute each pair's exact ``jaccard`` similarity and keep those that meet the threshold."""

    def verify(a: pa.Array, b: pa.Array, *texts: pa.Array) -> list:
        scores = pa.array(
            map(similarity.link, *map(similarity.shingle_sets, texts)), pa.float64()
        )
        return [column.filter(scores.is_valid()) for column in (a, b, scores)]

    return map_batches(
        _join_pair_columns(pairs, candidates, "text"),
        verify,
        "a long, b long, jaccard double",
    )


def _prune_large_buckets(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityCriterion,
    tile_rows: int,
) -> DataFrame:
    """Remove members of large buckets that cannot match any other member of the bucket.

    To match, a set must share at least the threshold fraction of its shingles with the other set.
    """

    def explode_shingles(nodes: pa.Array, texts: pa.Array) -> list:
        shingle_sets = list(similarity.shingle_sets(texts))
        return [
            np.repeat(nodes, list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        ]

    in_large_bucket = F.col("members") > tile_rows
    large_bucket_nodes = candidates.join(
        members.filter(in_large_bucket).select("node").distinct(), "node"
    )
    shingles = map_batches(
        large_bucket_nodes.select("node", "text"),
        explode_shingles,
        "node long, shingle long",
    )
    shingles = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingles.filter("n = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    unmatchable = unique_counts.join(candidates, "node").filter(
        f"(size - private) * {denominator} < size * {numerator}"
    )
    should_prune = in_large_bucket & (F.col("node") == F.col("loner"))
    return members.join(
        unmatchable.selectExpr("node AS loner"), should_prune, "left_anti"
    )


def _build_tiles(
    members: DataFrame, roots: DataFrame, candidates: DataFrame, tile_rows: int
) -> DataFrame:
    """Partition buckets that span multiple components into sorted tiles, one per pair of chunks.

    Members of a bucket's largest component need not be compared with each other. They are placed
    in separate chunks, which are only paired with chunks of the remaining members.
    """
    member_roots = members.join(roots, "node", "left")
    member_roots = member_roots.selectExpr(
        "key", "node", "coalesce(root, node) AS root"
    )
    component_sizes = member_roots.groupBy("key", "root").count()
    bucket_stats = component_sizes.groupBy("key").agg(
        F.sum("count").alias("total"), F.max(F.struct("count", "root")).alias("largest")
    )
    is_small = f"total <= {tile_rows}"
    layouts = bucket_stats.filter("total > largest.count").selectExpr(
        "key",
        f"if({is_small}, NULL, largest.root) AS inside_root",
        f"if({is_small}, 0, ceil(largest.count / {tile_rows})) AS inside",
        f"ceil((total - largest.count) / {tile_rows}) AS outside",
    )
    node_hash = "xxhash64(node)"
    chunk_expr = f"if(root <=> inside_root, outside + pmod({node_hash}, inside), pmod({node_hash}, outside))"
    chunked = member_roots.join(store(layouts), "key").withColumn(
        "chunk", F.expr(chunk_expr)
    )
    paired_chunk = F.explode(
        F.expr("sequence(0, outside - 1 + if(chunk < outside, inside, 0))")
    )
    tiles = (
        chunked.join(candidates.drop("text"), "node")
        .withColumn("met", paired_chunk)
        .selectExpr(
            "key",
            "least(chunk, met) AS low",
            "greatest(chunk, met) AS high",
            "chunk",
            "node",
            "root",
            "size",
            "sketch",
        )
    )
    partition_columns = ["key", "low", "high"]
    return tiles.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "node"
    )


def _search_tiles(
    similarity: SimilarityCriterion, partners: int | None, records: Iterator
) -> Iterator:
    """Pair each tile member with up to ``partners`` nearest neighbors from other components.

    Only neighbors within the Hamming bound qualify. If more qualify than the limit allows, the
    bucket key is emitted too, so the next iteration searches that bucket with a higher limit,
    skipping the pairs that this iteration's edges have connected.
    """
    for (key, low, high), rows in groupby(records, lambda record: record[:3]):
        *columns, sketches = list(zip(*rows))[3:]
        (chunks, nodes, roots, sizes), bits = map(np.array, columns), fold_sketches(
            sketches
        )
        all_left = np.flatnonzero(chunks == low)
        right = np.flatnonzero(chunks == high)
        block_rows = max(1, _BLOCK_WORDS // bits.size)
        for start in range(0, len(all_left), block_rows):
            left = all_left[start : start + block_rows, None]
            max_diff = similarity.max_difference(sizes[left], sizes[right])
            lower_bound = np.maximum(
                hamming_distance(bits[left], bits[right]),
                abs(sizes[left] - sizes[right]),
            )
            is_new_pair = (roots[left] != roots[right]) & (
                (left > right) | (low < high)
            )
            is_candidate = is_new_pair & (lower_bound <= max_diff)
            for i in np.flatnonzero(is_candidate.any(axis=1)):
                neighbors = right[is_candidate[i]][
                    np.argsort(
                        (lower_bound[i] - max_diff[i])[is_candidate[i]], kind="stable"
                    )
                ]
                pending_key = (
                    key if len(neighbors[:partners]) < len(neighbors) else None
                )
                for neighbor_node in nodes[neighbors[:partners]].tolist():
                    yield *sorted((int(nodes[left[i, 0]]), neighbor_node)), pending_key


def _group_identical_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set's representative ``node``, first row and row count."""
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("is_null"), "doc_id", "row_key", "node")
    )
    return (
        shingle_sets.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            first_row.alias("first"),
            F.count("*").alias("rows"),
        )
    )


def _build_dedup_results(shingle_sets: DataFrame, roots: DataFrame) -> DataFrame:
    distinct_sets = _group_identical_sets(shingle_sets).join(roots, "node", "left")
    distinct_sets = store(distinct_sets.withColumn("root", F.coalesce("root", "node")))
    components = distinct_sets.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    labels = distinct_sets.select("digest", "root").join(
        store(components.filter("rows > 1")), "root"
    )
    return shingle_sets.join(labels, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(rows, 1) AS component_size",
        "coalesce(first.node, node) = node AS kept",
        "row_key",
    )
