"""Batch tokenization with a byte-level BPE vocabulary."""

from __future__ import annotations

import os
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridgepole.llm.batches import counts_to_offsets, kept_for_step
from ridgepole.llm.chunks import ChunkCache
from ridgepole.llm.words import to_flat_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that cannot start whitespace: excludes space, ASCII controls and Unicode space lead bytes.
_BEGINS_WORD = np.arange(256) > ord(" ")
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_CHUNKS_PER_CALL = 16


class ByteBpeTokenizer:
    """Tokenizer loaded from a ``tokenizers`` file. Special tokens are encoded as plain text."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_regex_byte_level = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not is_regex_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "Expected a byte-level BPE that neither normalises nor adds spaces"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = ChunkCache(_find_safe_split_points, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        encoded, chunk_offsets = self._cache.lookup(texts, self._encode_chunks)
        data, byte_offsets = to_flat_bytes(encoded)
        return (
            data.view(TOKEN_ID_DTYPE),
            byte_offsets[chunk_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([chunk_batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for chunk_batch in batched(chunks, _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encodings), TOKEN_ID_DTYPE)
        # Tokens cover the input bytes exactly, so token lengths determine the chunk boundaries.
        chunk_offsets = counts_to_offsets([len(chunk.encode()) for chunk in chunks])
        id_byte_offsets = (
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), chunk_offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:end] for start, end in pairwise(id_byte_offsets.tolist())
        ]


def get_worker_tokenizer(tokenizer_json: bytes) -> ByteBpeTokenizer:
    """Return this Python worker's tokenizer, reusing its chunk cache across a step's tasks."""
    return kept_for_step(ByteBpeTokenizer, tokenizer_json)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    These occur before a space that precedes a word, on both sides of a newline that precedes a
    word, and between an ASCII letter and a punctuation character from "!" to "/".
    """
    whitespace_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace_idx = whitespace_idx[_BEGINS_WORD[data[whitespace_idx + 1]]]
    before_punct_idx = np.flatnonzero(data[1:] - ord("!") <= ord("/") - ord("!"))
    letter_idx = before_punct_idx[(data[before_punct_idx] | 32) - ord("a") < 26]
    return np.concatenate(
        (
            whitespace_idx,
            whitespace_idx[data[whitespace_idx] == ord("\n")] + 1,
            letter_idx + 1,
        )
    )
