"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998) in sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ridgepole.llm.batches import counts_to_offsets
from ridgepole.llm.words import span_mask

# Exceeds every letter's code point. Unigrams back off to a uniform distribution over this range.
ALPHABET_SIZE = 0x40000

_SPACE = ord(" ")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class CharacterNgrams:
    """Character n-grams of a batch of texts, normalized to lowercase, space-terminated words.

    ``distinct`` has one row of code points per unique n-gram. The row indices for text ``t`` are
    ``numbers[bounds[t]:bounds[t + 1]]``, one per character. A text without letters has no n-grams.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        padded = [
            f"{' ' * order}{unicodedata.normalize('NFC', t)} "
            for t in texts.to_pylist()
        ]
        starts = counts_to_offsets(list(map(len, padded)))[:-1]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        normalized = _build_case_fold_table().take(code_points, mode="clip")
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[starts[:, None] + np.arange(order)] = True
        offsets = counts_to_offsets(
            list(map(np.count_nonzero, np.split(keep_mask, starts[1:])))
        )
        ngrams = sliding_window_view(normalized[keep_mask], order)

        positions = np.flatnonzero(
            span_mask(offsets[:-1] + 1, offsets[1:] - order + 1, len(ngrams))
        )
        self.numbers, hashes = pd.factorize(
            _hash_ngrams(ngrams)[positions], size_hint=2**15
        )
        distinct_positions = np.empty(len(hashes), np.int64)
        distinct_positions[self.numbers] = positions
        self.distinct = ngrams[distinct_positions]
        self.bounds = counts_to_offsets(np.diff(offsets) - order)


@dataclass(frozen=True)
class SortedLookupTable:
    """Numeric values keyed by 64-bit hash and looked up by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if the hash is missing."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order from 1 up."""

    masses: tuple[SortedLookupTable, ...]
    backoffs: tuple[SortedLookupTable, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct highest-order n-grams and their counts."""
        masses, backoffs = [], []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = np.clip(
                n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
            )
            context_hashes, context_indices = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_indices, counts)
            hashes = _hash_ngrams(ngrams)
            sort_indices = np.argsort(hashes)
            mass = (counts - discount) / totals[context_indices]
            masses.append(SortedLookupTable(hashes[sort_indices], mass[sort_indices]))
            backoffs.append(
                SortedLookupTable(
                    context_hashes, discount * np.bincount(context_indices) / totals
                )
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(reversed(masses)), tuple(reversed(backoffs)))


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return, per model, the probability of each n-gram's last character given its context."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -level - 1 :]
        suffix_hashes, suffix_indices = np.unique(
            _hash_ngrams(suffixes), return_inverse=True
        )
        context_hashes, context_indices = np.unique(
            _hash_ngrams(suffixes[:, :-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.backoffs[level].get(context_hashes, 1.0)[
                context_indices
            ]
            model_probs += model.masses[level].get(suffix_hashes, 0.0)[suffix_indices]
    return probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model matrix of bits per character, and each text's normalized length."""
    ngrams = CharacterNgrams(texts, order)
    lengths = np.diff(ngrams.bounds)
    non_empty = np.flatnonzero(lengths)
    total_bits = np.zeros((len(texts), len(models)))
    for model_index, bits in enumerate(
        -np.log2(ngram_probabilities(models, ngrams.distinct))
    ):
        total_bits[non_empty, model_index] = np.add.reduceat(
            bits[ngrams.numbers], ngrams.bounds[non_empty]
        )
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that maps letters to lowercase and everything else to a space."""
    folded = (
        ord(c.lower()[0]) if c.isalpha() else _SPACE
        for c in map(chr, range(ALPHABET_SIZE))
    )
    return np.fromiter(folded, np.uint32, ALPHABET_SIZE)
