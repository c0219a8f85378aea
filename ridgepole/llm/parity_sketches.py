"""Shingle sets and their parity sketches.

A parity sketch XORs each shingle into a cell selected by its hash. Shared shingles cancel when two
sketches are compared, so their Hamming distance (the number of differing cells) is a lower bound
on the size of the sets' symmetric difference. 64-bit cells are selective enough to use as join
keys. 1-bit cells give a compact sketch with a tight bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ridgepole.llm.words import Words, window_hashes

_BITS_PER_SHINGLE = 4
_CELL_STRIDE = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class SimilarityCriterion:
    """Two texts match if the Jaccard similarity of their word shingles meets the threshold."""

    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> SimilarityCriterion:
        """Create a criterion with a rational threshold, so pairs exactly at the threshold match."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )
        return cls(shingle_words, Fraction(threshold).limit_denominator(10**6))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. Too-short texts form one shingle."""
        words = Words(texts, lower_ascii=True)
        shingle_hashes = window_hashes(words.hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                yield window_hashes(words.hashes[start:end], max(end - start, 1))
            else:
                hashes = np.sort(shingle_hashes[start : end - self.shingle_words + 1])
                yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def max_difference(self, size: int | np.ndarray, other_size: int | np.ndarray):
        """Return the largest symmetric difference at which sets of these sizes still match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def link(self, shingles: np.ndarray, other_shingles: np.ndarray) -> float | None:
        """Return the Jaccard similarity of two non-empty sets, or None if below the threshold."""
        difference = len(np.setxor1d(shingles, other_shingles, assume_unique=True))
        if difference > self.max_difference(len(shingles), len(other_shingles)):
            return None
        total = len(shingles) + len(other_shingles)
        return (total - difference) / (total + difference)

    def join_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return join keys derived from sketch cells. Any matching set shares at least one key.

        Set sizes are bucketed into power-of-two bands. A set is sketched for its own band and for
        any higher band that could contain a match. The keys act as a prefix filter: sketches that
        differ in at most d cells agree in one of the first d + 1 under any common order. Cells are
        ordered by descending shingle count, because unrelated sets collide on nearly empty cells.
        """
        size = len(shingles)
        if not size:
            return np.empty(0, np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = size * denominator // numerator
        prefix_xor = np.concatenate(
            ([np.uint64(0)], np.bitwise_xor.accumulate(shingles))
        )
        keys = []
        for band in range(size.bit_length(), max_match_size.bit_length() + 1):
            band_max = 2**band - 1
            n_cells = (self.max_difference(band_max, band_max) + 1) * 5 // 4
            counts = np.bincount(
                ((shingles >> 32) * n_cells >> 32).view(np.int64), minlength=n_cells
            )
            prefix_length = self.max_difference(size, min(band_max, max_match_size)) + 1
            top_cells = np.argsort(-counts, kind="stable")[:prefix_length]
            ends = np.cumsum(counts)[top_cells]
            cell_values = prefix_xor[ends] ^ prefix_xor[ends - counts[top_cells]]
            keys.append(
                cell_values + (top_cells * 64 + band).view(np.uint64) * _CELL_STRIDE
            )
        return np.concatenate(keys).view(np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Build a sketch with 1-bit cells. Its length is a power of two to allow XOR folding."""
    n_bits = max(64, _BITS_PER_SHINGLE << len(shingles).bit_length())
    counts = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def fold_sketches(sketches: Sequence[bytes]) -> np.ndarray:
    """XOR-fold bit sketches to the shortest length and return them as the rows of a matrix."""
    width = min(map(len, sketches)) // 8
    blocks = np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, width)
    block_counts = np.array([len(sketch) // 8 // width for sketch in sketches])
    return np.bitwise_xor.reduceat(blocks, np.cumsum(block_counts) - block_counts)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
