"""Chunk-level caching, so that each distinct word is tokenized once rather than per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ridgepole.llm.words import to_flat_bytes, from_flat_bytes
from ridgepole.sources import files

# Larger slices contain more repeated words, so deduplication saves more work.
CHUNK_SLICE_BYTES = 4 * 2**20

_CACHE_BYTES = 40 * 2**20


def vocabulary_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise FileNotFoundError(
            f"Give the path of {name}, or name its folder in TOKENIZER_DIR"
        )
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file from a local path or URI and broadcast its bytes."""
    content = (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
    return spark.sparkContext.broadcast(content)


class ChunkCache:
    """Splits texts into chunks at guaranteed token boundaries and caches each chunk's result.

    ``cuts`` returns the byte offsets to split at, and ``kind`` is the Arrow type of the results.
    A full cache evicts the most recently added half of its chunks, which tend to be the rarer ones.
    """

    def __init__(
        self, cuts: Callable[[np.ndarray], np.ndarray], kind: pa.DataType
    ) -> None:
        self._cuts = cuts
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], kind)

    def lookup(
        self, texts: pa.Array, compute: Callable[[list[str]], Iterable]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and each text's offsets into them.

        Cache misses are passed to ``compute``.
        """
        data, text_offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets], split_points = True, self._cuts(data)
        # Skip splits just before a text's last byte: they may depend on the next text's first byte.
        is_boundary[split_points[~is_boundary[split_points + 1]]] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._chunks)
        while (
            self._chunks[:n_cached].nbytes + self._results[:n_cached].nbytes
            > _CACHE_BYTES
        ):
            n_cached //= 2
        # Dictionary indices follow order of first appearance, so cached chunks keep their indices.
        encoded = pa.concat_arrays(
            [self._chunks[:n_cached], from_flat_bytes(data, chunk_offsets)]
        ).dictionary_encode()
        new_results = pa.array(
            compute(encoded.dictionary[n_cached:].to_pylist()), self._results.type
        )
        self._chunks = encoded.dictionary
        self._results = pa.concat_arrays([self._results[:n_cached], new_results])
        return self._results.take(encoded.indices[n_cached:]), np.searchsorted(
            chunk_offsets, text_offsets
        )
