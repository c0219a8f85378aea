"""Tests for exact deduplication, comparing the extendible hash index with brute-force grouping."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridgepole.llm.exact_dedup import (
    KEY_BITS,
    HashDirectory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
ROWS = edge_case_rows() + [
    (
        i,
        generate_text("hot" if i % 3 == 0 else i % 100, 30).replace(
            " ", " \n"[: i % 5], 1
        ),
    )
    for i in range(450)
]


def brute_force(rows: list[tuple]) -> Counter:
    groups, results = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups["".join(split_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, group in groups.items():
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(sorted(group)):
            results[doc_id, min(group)[-1], len(group), rank == 0, digest] += 1
    return results


@pytest.mark.parametrize("key_bits", [KEY_BITS, 2])
def test_matches_brute_force_with_bucket_splits_overflow_pages_and_key_collisions(
    spark, key_bits
):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), bucket_bytes=40_000, key_bits=key_bits
    )
    assert to_multiset(result_df, *COLUMNS) == brute_force(ROWS)


def test_splits_only_buckets_over_capacity():
    directory = HashDirectory.grow(np.array([9, 30, 2, 2, 1, 1, 1, 1]), capacity=10)
    assert directory.depth == 3
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory.loads.tolist() == [9, 30, 4, 4, 4, 4, 4, 4]
    assert HashDirectory.grow(np.ones(8, int), capacity=8).depth == 0


def test_persisted_index_deduplicates_next_batch(spark, tmp_path):
    first_batch = [(i, generate_text(i, 30)) for i in range(100, 140)]
    find_exact_duplicates(
        documents(spark, first_batch), f"{tmp_path}/first", bucket_bytes=4_000
    )
    directory = json.loads((tmp_path / "first" / "directory.json").read_text())
    entries = spark.read.parquet(f"{tmp_path}/first/buckets").collect()
    assert len(entries) == 40 and directory["depth"] > 1
    for entry in entries:
        assert (
            directory["buckets"][entry.key >> (KEY_BITS - directory["depth"])]
            == entry.bucket
        )

    next_batch_df = documents(spark, [(1, generate_text(105, 30) + "   "), (2, "new")])
    result_df = find_exact_duplicates(next_batch_df, earlier_index=f"{tmp_path}/first")
    assert set(to_multiset(result_df, *COLUMNS[:4])) == {
        (1, 105, 2, False),
        (2, 2, 1, True),
    }


def test_drop_duplicates_preserves_schema_and_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [(2, "a b"), (2, "a b"), (1, "ab"), (None, "c"), (3, None), (4, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text", "row_key") == Counter(
        [(2, "a b", "extra"), (None, "c", "extra"), (3, None, "extra")]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
