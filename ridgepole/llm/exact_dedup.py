"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket. Buckets
over capacity are split, and the directory doubles when a local depth exceeds the global depth.
One task owns each bucket's key range: it resolves hash collisions by chaining and comparing bytes,
then writes the bucket's file. To limit skew, duplicates are combined map-side, and a bucket that
splitting cannot shrink is pre-aggregated in overflow pages, so no task sees all copies of a text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import (
    counts_to_offsets,
    map_records,
    map_batches,
    store,
    stored_steps,
)
from ridgepole.llm.documents import filter_kept_documents, row_key, select_texts
from ridgepole.llm.words import WHITESPACE
from ridgepole.runtime import temporary_path
from ridgepole.sources import files

KEY_BITS = 63
# The directory is broadcast, so cap it at about a million slots. Past that, buckets grow instead.
MAX_DEPTH = 20

_TEXT_SCHEMA = (
    "key long, content binary, digest string, n_rows long, n_chars long, doc_id long"
)
_ENTRY_SCHEMA = f"{_TEXT_SCHEMA}, row_key binary, entry_id long, bucket int"


class _IndexEntry(NamedTuple):
    """A normalised text with its row count and its top-ranked row."""

    key: int
    content: bytes
    digest: str
    n_rows: int
    n_chars: int
    doc_id: int | None
    row_key: bytes
    entry_id: int | None
    bucket: int

    def rank(self) -> tuple:
        return self.entry_id is not None, *_dedup_sort_key(
            self.n_chars, self.doc_id, self.row_key
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    earlier_index: str | None = None,
    bucket_bytes: int = 16 * 2**20,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of the
    normalised text, and ``row_key``. Exactly one row per group is kept, even among identical
    rows: the one with the most code points, then the smallest id, with null ids last. Null, empty
    and blank texts form one group.

    The index is saved to ``index_path``, if given. For incremental deduplication, pass it as
    ``earlier_index`` with the next batch: its rows count towards group sizes, and previously kept
    rows take precedence over new ones.
    """
    spark = docs.sparkSession
    with stored_steps(spark) as store_result:
        schema = f"{_TEXT_SCHEMA}, row_key binary, members array<struct<doc_id: long, row_key: binary>>"
        merged = map_batches(
            select_texts(docs, row_key()), partial(_entries, key_bits), schema, 2**23
        )
        new_entries = store(
            merged.withColumn("entry_id", F.monotonically_increasing_id())
        )
        entries = new_entries.drop("members")
        if earlier_index:
            existing_entries = spark.read.schema(_ENTRY_SCHEMA).parquet(
                f"{earlier_index}/buckets"
            )
            entries = entries.unionByName(
                existing_entries.drop("entry_id", "bucket"), True
            )
        index = _write_index(
            entries, index_path or temporary_path(spark, "index"), bucket_bytes
        )

        groups = index.selectExpr(
            "digest",
            "doc_id AS keep_id",
            "n_rows AS group_size",
            "entry_id AS best_entry",
        )
        joined = new_entries.select("digest", "entry_id", "members").join(
            groups, "digest"
        )
        decisions = joined.select(
            "*", F.posexplode("members").alias("place", "member")
        ).selectExpr(
            "member.doc_id",
            "keep_id",
            "group_size",
            "entry_id <=> best_entry AND place = 0 AS kept",
            "digest AS text_sha256",
            "member.row_key",
        )
        return store_result(decisions)


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, **options))


@dataclass(frozen=True)
class HashDirectory:
    """A directory of ``2 ** depth`` slots, each with its bucket's local depth and size in bytes."""

    depth: int
    local_depths: np.ndarray
    loads: np.ndarray

    @classmethod
    def grow(cls, load_histogram: np.ndarray, capacity: float) -> HashDirectory:
        """Split buckets until each fits within ``capacity`` or covers a single histogram bin."""
        max_depth = len(load_histogram).bit_length() - 1
        cumulative = counts_to_offsets(load_histogram)
        depth, local_depths = 0, np.zeros(1, np.int64)
        while True:
            prefix = np.arange(2**depth) >> (depth - local_depths)
            loads = (
                cumulative[(prefix + 1) << (max_depth - local_depths)]
                - cumulative[prefix << (max_depth - local_depths)]
            )
            needs_split = (loads > capacity) & (local_depths < max_depth)
            if not needs_split.any():
                return cls(depth, local_depths, loads)
            local_depths = local_depths + needs_split
            if local_depths.max() > depth:
                depth = depth + 1
                local_depths = np.repeat(local_depths, 2)

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each directory slot, assigned in key order."""
        is_first = np.arange(2**self.depth) % 2 ** (self.depth - self.local_depths) == 0
        return (np.cumsum(is_first) - 1).astype(np.int32)


def _write_index(entries: DataFrame, path: str, bucket_bytes: int) -> DataFrame:
    """Write one entry per distinct text, partitioned by bucket, along with the hash directory."""
    spark = entries.sparkSession
    load = F.sum(F.col("n_chars") + 128).alias("load")
    total_load = entries.agg(load).first().load or 0
    max_depth = min(MAX_DEPTH, math.ceil(math.log2(total_load / bucket_bytes + 1)) + 2)
    histogram = (
        entries.groupBy(_directory_index(max_depth).alias("cell")).agg(load).toArrow()
    )
    loads = np.zeros(2**max_depth, np.int64)
    loads[histogram["cell"].to_numpy()] = histogram["load"].to_numpy()
    capacity = max(bucket_bytes, 2 * total_load / len(loads))
    directory = HashDirectory.grow(loads, capacity)

    buckets = directory.buckets
    page_counts = np.ceil(directory.loads / capacity).astype(np.int64)
    bucket_lookup = pa.table(
        {"cell": np.arange(len(buckets)), "bucket": buckets, "pages": page_counts}
    )
    bucketed = entries.withColumn("cell", _directory_index(directory.depth))
    bucketed = bucketed.join(F.broadcast(spark.createDataFrame(bucket_lookup)), "cell")
    merge_input = bucketed.filter("pages = 1").select(*_IndexEntry._fields)
    if page_counts.max() > 1:
        salt = F.pmod(F.xxhash64("entry_id"), F.col("pages"))
        merge_input = merge_input.union(
            _merge_entries(bucketed.filter("pages > 1").repartition("bucket", salt))
        )
    index = _merge_entries(merge_input.repartitionById(int(buckets[-1]) + 1, "bucket"))
    index.write.partitionBy("bucket").parquet(f"{path}/buckets", compression="zstd")
    layout = {"depth": directory.depth, "buckets": buckets.tolist()}
    files.write_json(spark, f"{path}/directory.json", layout)
    return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/buckets")


def _directory_index(depth: int) -> Column:
    return F.shiftright("key", KEY_BITS - depth)


def _dedup_sort_key(n_chars: int, doc_id: int | None, key: bytes) -> tuple:
    return -n_chars, doc_id is None, doc_id, key


def _entries(key_bits: int, ids: pa.Array, texts: pa.Array, row_keys: pa.Array) -> list:
    """Build one entry per distinct normalised text in a batch, with its rows in rank order."""
    rows = zip(pc.utf8_length(texts).to_pylist(), ids.to_pylist(), row_keys.to_pylist())
    groups = {}
    for text, row in zip(texts.cast(pa.large_binary()).to_pylist(), rows):
        groups.setdefault(text.translate(None, WHITESPACE), []).append(row)
    entries = []
    for content, group in groups.items():
        group.sort(key=lambda row: _dedup_sort_key(*row))
        key = (
            xxhash.xxh3_64_intdigest(content)
            >> (64 - key_bits)
            << (KEY_BITS - key_bits)
        )
        digest = hashlib.sha256(content).hexdigest()
        entries.append(
            (key, content, digest, len(group), *group[0], [row[1:] for row in group])
        )
    return list(zip(*entries))


def _merge_entries(entries: DataFrame) -> DataFrame:
    sorted_entries = entries.select(*_IndexEntry._fields).sortWithinPartitions("key")
    return map_records(sorted_entries, _merge_chains, _ENTRY_SCHEMA)


def _merge_chains(records: Iterator[tuple]) -> Iterator[_IndexEntry]:
    """Merge duplicates in key-sorted entries, keeping one collision chain in memory at a time."""
    for _, colliding in groupby(
        map(_IndexEntry._make, records), lambda entry: entry.key
    ):
        chain: list[_IndexEntry] = []
        for entry in colliding:
            for position, existing in enumerate(chain):
                if existing.content == entry.content:
                    best = min(existing, entry, key=_IndexEntry.rank)
                    chain[position] = best._replace(
                        n_rows=existing.n_rows + entry.n_rows
                    )
                    break
            else:
                chain.append(entry)
        yield from chain
