"""Vectorized splitting and hashing of words and word windows (n-grams) for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# The characters that separate words.
WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The whitespace-delimited words in a batch of texts, indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains the words from ``bounds[t]`` to
    ``bounds[t + 1]``, and its bytes, with a newline appended, start at ``byte_bounds[t]``.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False) -> None:
        data, bounds = to_flat_bytes(texts)
        self.data = np.insert(data, bounds[1:], ord("\n"))
        self.byte_bounds = bounds + np.arange(len(bounds))
        if lower_ascii:
            self.data += (self.data - ord("A") < 26) * np.uint8(32)
        edges = np.flatnonzero(np.diff(is_whitespace(self.data), prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(hashes + lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            mask = _LOW_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = mix64(
                hashes[pending] + (uint64_view[self.starts[pending] + offset] & mask)
            )
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``WHITESPACE``."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash of every ``width`` consecutive words, indexed by start position."""
    rolling_hashes, current_width = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolling_hashes = (
            rolling_hashes[:-current_width]
            * np.uint64(pow(_HASH_MULTIPLIER, current_width, 2**64))
            + rolling_hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(_HASH_MULTIPLIER)
                + hashes[current_width:]
            )
            current_width += 1
    return mix64(rolling_hashes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and text index of every window contained in a single text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    shifts = bounds[:-1] - (np.cumsum(counts) - counts)
    starts = np.arange(counts.sum()) + np.repeat(shifts, counts)
    return starts, np.repeat(np.arange(len(counts)), counts)


def salt_hashes_by_text(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes.view(np.uint64) + texts.astype(np.uint64) * np.uint64(
        _HASH_MULTIPLIER
    )


def covered_spans(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows and return the span starts and ends. ``starts`` must be sorted."""
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) >= width)
    return starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + width


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the given sorted, disjoint spans."""
    edges = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
