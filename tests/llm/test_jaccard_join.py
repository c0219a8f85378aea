"""Tests for parity sketches, connected components, and the Jaccard join against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.llm import jaccard_join
from ridgepole.llm.components import connected_components
from ridgepole.llm.jaccard_join import find_similar_pairs, find_near_duplicates
from ridgepole.llm.parity_sketches import (
    SimilarityCriterion,
    bit_sketch,
    fold_sketches,
    hamming_distance,
)
from ridgepole.runtime import small_table
from tests.llm.samples import (
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "kept")


def reference_components(nodes, edges) -> list[set]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return list({id(members): members for members in components.values()}.values())


def shingle_sets_and_edges(
    rows: list[tuple], width: int, threshold_pct: int
) -> tuple[list, list]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        num_shingles = max(len(words) - width + 1, bool(words))
        shingle_sets.append({tuple(words[i : i + width]) for i in range(num_shingles)})
    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force(rows: list[tuple], width: int, threshold_pct: int) -> Counter:
    (shingle_sets, edges), results = (
        shingle_sets_and_edges(rows, width, threshold_pct),
        Counter(),
    )
    for members in reference_components(range(len(rows)), edges):
        canonical = min(members, key=lambda i: (rows[i][0] is None, rows[i][0]))
        for i in members:
            results[
                rows[i][0],
                len(shingle_sets[i]),
                rows[canonical][0],
                len(members),
                i == canonical,
            ] += 1
    return results


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300), *[st.integers(0, 40)] * 2, st.integers(3, 10), st.integers(0)
)
def test_sketches_bound_set_difference_and_similar_sets_share_join_key(
    overlap, only_a, only_b, threshold_tenths, seed
):
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + only_a + only_b, dtype=np.uint64
    )
    a = np.sort(hashes[: overlap + only_a])
    b = np.sort(hashes[only_a:])
    criterion = SimilarityCriterion.of(3, threshold_tenths / 10)
    assert (
        hamming_distance(*fold_sketches([bit_sketch(a), bit_sketch(b)]))
        <= only_a + only_b
    )
    assert bool(criterion.link(a, b)) == (
        10 * overlap >= threshold_tenths * len(hashes)
    )
    if criterion.link(a, b):
        assert set(criterion.join_keys(a)) & set(criterion.join_keys(b))


def test_connected_components_of_long_paths_and_hubs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    shuffled_nodes = random.Random(1).sample(range(1_000, 1_400), 400)
    edges = [(i, i + 1) for i in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9_999, i) for i in range(2_000, 2_500)] + [
        (5_000, 5_000),
        (-1, -2),
        (-2, -1),
    ]
    result_df = connected_components(small_table(session, edges, "a long, b long"))
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(members))
        for members in components
        for node in members - {min(members)}
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def related_texts() -> list[str]:
    """Generate near and exact duplicates, a shared passage, sliding windows and texts across size bands."""
    texts = [
        replace_words(generate_text("hot", 130), 1 + i % 4, i) for i in range(60)
    ] + [generate_text("hot", 130)] * 9
    texts += [generate_text("hot", 130).upper(), "One  TWO", "é", "É"]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(i, 3 + i)}" for i in range(50)
    ]
    texts += [
        " ".join(generate_text("drift", 900).split()[3 * i :][:70]) for i in range(40)
    ]
    texts += [
        " ".join(generate_text("sizes", 400).split()[:size])
        for size in range(1, 300, 7)
    ]
    return texts


@pytest.mark.parametrize(("width", "percent", "tile_rows"), [(3, 90, 256), (5, 80, 6)])
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, width, percent, tile_rows
):
    monkeypatch.setattr(jaccard_join, "_PARTNER_GROWTH", 2 if tile_rows < 10 else 16)
    texts = related_texts()
    doc_ids = random.Random(0).sample(range(len(texts)), len(texts))
    rows = edge_case_rows() + list(zip(doc_ids, texts))
    result_df = find_near_duplicates(
        documents(spark, rows), width, percent / 100, tile_rows
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force(rows, width, percent)


def test_near_duplicate_tile_initially_emits_one_candidate_per_row():
    criterion = SimilarityCriterion.of(5, 0.8)
    shingle_sets = criterion.shingle_sets(
        pa.array([replace_words(generate_text("hot", 200), 1, i) for i in range(100)])
    )
    tile = [
        (7, 0, 0, 0, node, node, len(s), bit_sketch(s))
        for node, s in enumerate(shingle_sets)
    ]
    pairs = list(jaccard_join._search_tiles(criterion, 1, iter(tile)))
    assert len(pairs) == 99 and {pending_key for *_, pending_key in pairs} == {7, None}
    assert len(reference_components(range(100), [pair[:2] for pair in pairs])) == 1


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = list(enumerate([*related_texts(), None, ""]))
    shingle_sets, edges = shingle_sets_and_edges(rows, 5, 80)
    set_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected = {
        (
            *sorted((set_ids[i], set_ids[j])),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in edges
        if shingle_sets[i] != shingle_sets[j]
    }
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), tile_rows=6)
    assert to_multiset(pairs_df, "set_id", "other_id", "jaccard") == Counter(expected)
    degrees = Counter(node for edge in edges for node in edge)
    assert sorted(members_df.collect()) == [
        (i, set_ids[i], degrees[i]) for i, _ in rows
    ]


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
