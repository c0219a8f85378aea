"""Best-two-fit bin packing of tokenized documents into training sequences.

Implements Friesen and Langston (1991). Pieces of equal length are interchangeable, so bins are
planned for the whole corpus from its length histogram, whose size depends only on the capacity.
Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgepole.functions.sql import literal
from ridgepole.llm.batches import counts_to_offsets, map_partitions, store
from ridgepole.llm.byte_bpe import get_worker_tokenizer
from ridgepole.llm.chunks import (
    CHUNK_SLICE_BYTES,
    broadcast_vocabulary,
    vocabulary_path,
)
from ridgepole.llm.documents import select_texts
from ridgepole.runtime import collect_at_most, small_table

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "place_length long, first_rank long, places long, first_bin long, per_bin long, at long"
_MAX_SHARD_ROWS = 20_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian 32-bit integers). Only a document's first piece can be partial.
    Null or empty text yields one piece with just the EOS token. Rows are not deduplicated.
    """
    path = tokenizer_path or vocabulary_path("byte_bpe_50k.json")
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenizer = get_worker_tokenizer(vocabulary_bc.value)
        for batch in batches:
            ids, offsets = tokenizer.encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - counts_to_offsets(piece_counts)[row_idx]
            )
            end = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            piece_bytes = [
                piece_ids.tobytes()
                for piece_ids in np.split(ids, np.cumsum(end - start)[:-1])
            ]
            yield [
                batch["doc_id"].take(row_idx),
                piece_idx,
                start,
                end - start,
                piece_bytes,
            ]

    return map_partitions(
        select_texts(docs), tokenize_and_split, _PIECE_SCHEMA, CHUNK_SLICE_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and a contiguous ``offset`` within it.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length are
    broken by a hash of the id, so with unique ids the result is independent of input partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64(
        F.coalesce("doc_id", F.monotonically_increasing_id()), "piece"
    )
    hashed_df = store(
        pieces.select("length", piece_hash.alias("lot"), F.struct("*").alias("whole"))
    )
    length_counts_df = hashed_df.groupBy("length").count()
    histogram = dict(
        collect_at_most(length_counts_df, capacity, "different piece lengths")
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")

    placements_df = small_table(
        pieces.sparkSession,
        _iter_placements(plan_bins(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )
    join_condition = (
        "length = place_length AND rank - first_rank BETWEEN 0 AND places - 1"
    )
    return (
        _rank_within_length(hashed_df, histogram)
        .join(F.broadcast(placements_df), F.expr(join_condition))
        .selectExpr(
            "whole.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "at + (rank - first_rank) % per_bin * length AS `offset`",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list its ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.`offset` AS offsets",
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it."""
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    while remaining_counts.any():
        pattern = _fill_bin(remaining_counts.copy(), capacity)
        n_bins = min(
            int(remaining_counts[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining_counts[length] -= n_bins * count
        yield pattern, n_bins


def _fill_bin(remaining_counts: np.ndarray, free_space: int) -> Counter:
    """Greedily add the longest pieces that fit, then swap the smallest for a tighter pair."""
    pattern = Counter()
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        smallest = int(candidate_lengths[-1])
        pattern[smallest] = min(int(remaining_counts[smallest]), free_space // smallest)
        remaining_counts[smallest] -= pattern[smallest]
        free_space -= pattern[smallest] * smallest
    # Skip the swap for a single-piece bin: that piece would need its own bin later anyway.
    if free_space and pattern.total() > 1:
        pair = _find_best_fit_pair(remaining_counts, smallest + free_space)
        if sum(pair) > smallest:
            return pattern - Counter([smallest]) + Counter(pair)
    return pattern


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the best-fitting pair of lengths. Ties favour balanced pairs to save short pieces."""
    lengths = np.repeat(
        np.arange(free_space), np.minimum(remaining_counts[:free_space], 2)
    )
    complement_idx = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_idx = np.flatnonzero(complement_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return ()
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[complement_idx[shorter_idx]])
    ]
    return int(lengths[complement_idx[best_idx]]), int(lengths[best_idx])


def _iter_placements(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield one row per pattern and length, mapping a range of ranks to bins and offsets."""
    next_rank, first_bin = Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], n_bins * count, first_bin, count, offset
            next_rank[length] += n_bins * count
            offset += length * count
        first_bin += n_bins


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, sharding the window to avoid partition skew."""
    counts = (
        histogram.get(length, 1) for length in range(max(histogram, default=0) + 1)
    )
    shard_counts = literal(
        max(math.isqrt(count), count // _MAX_SHARD_ROWS) for count in counts
    )
    pieces = pieces.withColumn("shard", F.expr(f"pmod(lot, {shard_counts}[length])"))
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets_df = (
        pieces.groupBy("length", "shard").count().withColumn("before", shard_offset)
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("lot")) - 1
    )
    return pieces.join(offsets_df, ["length", "shard"]).withColumn(
        "rank", F.col("before") + rank_in_shard
    )
