"""Substring deduplication: remove passages that also occur in an earlier document.

A long window can only be a duplicate if every shorter window inside it is. Each long window is
therefore represented by its anchor (minimizer), the short window inside it with the smallest hash.
Identical windows select identical anchors and adjacent windows usually share one, so a small set
of anchors covers all windows with no false negatives. At each level, only anchors found in multiple
documents are doubled in length, until no candidates remain or the anchors span full windows.

Each level is two aggregations, so even a hot key, such as a passage in a third of all documents,
is combined map-side and its occurrences are never collected. The texts are shuffled once, and all
levels reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import (
    counts_to_offsets,
    to_list_array,
    map_batches,
    run_sums,
)
from ridgepole.llm.documents import select_texts
from ridgepole.llm.words import (
    Words,
    covered_spans,
    mix64,
    salt_hashes_by_text,
    span_mask,
    from_flat_bytes,
    window_hashes,
    window_starts,
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, anchor_words: int = 13
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are compared on the original input by their 128-bit fingerprints. ``anchor_words``, the
    anchor length at the first level, only affects performance. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` spans of word positions, and ``kept_text``: the remaining words,
    joined by a newline where the input had one between them and by a space otherwise.

    Duplicates within a document, or across rows with the same id, are kept. Rows with a null id
    have no words removed and do not cause removals in other rows.
    """
    if min(window_words, anchor_words) < 1:
        raise ValueError("Windows and anchors need at least one word")
    lengths = [min(anchor_words, window_words)]
    while lengths[-1] < window_words:
        lengths.append(min(2 * lengths[-1], window_words))

    # Rows with a null id ignore the joined columns; their join key only serves to avoid skew.
    texts_df = select_texts(docs).withColumn(
        "home", F.coalesce("doc_id", F.xxhash64("text"))
    )
    for length in lengths:
        schema = "doc_id long, name long, check long"
        fingerprints_df = map_batches(
            texts_df.drop("home"), partial(_compute_fingerprints, lengths), schema
        )
        id_ranges_df = fingerprints_df.groupBy("name", "check").agg(
            F.min("doc_id").alias("home"), F.max("doc_id").alias("last")
        )
        # Prune windows whose anchor is unique to one document. At the last level, prune each
        # window in the first document that contains it, so that occurrence is kept.
        pruned_df = (
            id_ranges_df
            if length == window_words
            else id_ranges_df.filter("home = last")
        )
        pruned_by_doc_df = pruned_df.groupBy("home").agg(
            F.collect_list("name").alias(f"cleared_{length}")
        )
        texts_df = texts_df.join(pruned_by_doc_df, "home", "left")
    return map_batches(
        texts_df.drop("home"), partial(_remove_duplicate_spans, lengths), _RESULT_SCHEMA
    )


class _CandidateWindows:
    """The windows in a batch of texts that no level has pruned yet, with their anchors."""

    def __init__(
        self,
        lengths: Sequence[int],
        ids: pa.Array,
        words: Words,
        cleared: Sequence[pa.Array],
    ) -> None:
        self._first = lengths[0]
        self._window = lengths[-1]
        self._short_hashes = window_hashes(words.hashes, self._first)
        self.starts, self.texts = window_starts(words.bounds, self._window)
        n_anchor_positions = self._window - self._first + 1
        self.anchors = _sliding_argmin(self._short_hashes, n_anchor_positions)[
            self.starts
        ]
        self.length = self._first
        if ids.null_count:
            self._keep(ids.is_valid().to_numpy(False)[self.texts])
        for pruned_fingerprints in cleared:
            self._clear(pruned_fingerprints)
            self._double()

    def distinct(self) -> np.ndarray:
        """Return the indices of candidates whose anchor differs from the previous candidate's."""
        return np.flatnonzero(np.diff(self.anchors, prepend=-1))

    def fingerprints(self, candidates: np.ndarray, seed: int = 0) -> np.ndarray:
        """Hash each candidate's anchor by combining the hashes of the short windows covering it."""
        anchors = self.anchors[candidates]
        last_offset = self.length - self._first
        hashes = np.full(len(anchors), seed, np.uint64)
        for offset in (*range(0, last_offset, self._first), last_offset):
            hashes = mix64(hashes + self._short_hashes[anchors + offset])
        return hashes.view(np.int64)

    def _clear(self, pruned_fingerprints: pa.ListArray) -> None:
        counts = pruned_fingerprints.value_lengths().fill_null(0).to_numpy()
        pruned_hashes = salt_hashes_by_text(
            pruned_fingerprints.flatten().to_numpy(),
            np.repeat(np.arange(len(pruned_fingerprints)), counts),
        )
        run_starts = self.distinct()
        anchor_hashes = salt_hashes_by_text(
            self.fingerprints(run_starts), self.texts[run_starts]
        )
        keep_mask = ~pc.is_in(anchor_hashes, pa.array(pruned_hashes)).to_numpy(False)
        self._keep(np.repeat(keep_mask, np.diff(run_starts, append=len(self.anchors))))

    def _double(self) -> None:
        """Extend each anchor to the right, or to the left if it would overrun its window."""
        length = min(2 * self.length, self._window)
        left_extended = np.maximum(self.anchors + self.length - length, self.starts)
        can_extend_right = self.anchors + length <= self.starts + self._window
        self.anchors, self.length = (
            np.where(can_extend_right, self.anchors, left_extended),
            length,
        )

    def _keep(self, mask: np.ndarray) -> None:
        self.starts, self.texts = self.starts[mask], self.texts[mask]
        self.anchors = self.anchors[mask]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return (packed & 0xFFFFFFFF).view(np.int64)


def _compute_fingerprints(
    lengths: Sequence[int], ids: pa.Array, texts: pa.Array, *cleared
) -> list:
    candidates = _CandidateWindows(lengths, ids, Words(texts), cleared)
    run_starts = candidates.distinct()
    # Before the last level a hash collision only delays pruning, so 64 bits are enough.
    is_last_level = candidates.length == lengths[-1]
    check_hashes = (
        candidates.fingerprints(run_starts, seed=1)
        if is_last_level
        else np.zeros(len(run_starts), np.int64)
    )
    return [
        ids.take(candidates.texts[run_starts]),
        candidates.fingerprints(run_starts),
        check_hashes,
    ]


def _remove_duplicate_spans(
    lengths: Sequence[int], ids: pa.Array, texts: pa.Array, *cleared
) -> list:
    words = Words(texts)
    starts, ends = covered_spans(
        _CandidateWindows(lengths, ids, words, cleared).starts, lengths[-1]
    )
    span_bounds = np.searchsorted(starts, words.bounds)
    text_offsets = np.repeat(words.bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    kept_indices = np.flatnonzero(~span_mask(starts, ends, len(words.starts)))
    n_removed = run_sums(ends - starts, span_bounds)
    return [
        ids,
        words.counts,
        n_removed,
        to_list_array(spans, span_bounds),
        _join_kept_words(words, kept_indices),
    ]


def _join_kept_words(words: Words, kept_indices: np.ndarray) -> pa.Array:
    """Rebuild each text from its remaining words, separated by a single space or newline."""
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices]
    data = words.data.copy()
    word_before_newline = np.searchsorted(starts, np.flatnonzero(data == ord("\n"))) - 1
    data[ends] = ord(" ")
    data[ends[word_before_newline[word_before_newline >= 0]]] = ord("\n")
    bounds = np.searchsorted(kept_indices, words.bounds)
    slice_ends = ends + 1
    slice_ends[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    return from_flat_bytes(
        data[span_mask(starts, slice_ends, len(data))],
        counts_to_offsets(slice_ends - starts)[bounds],
    )
