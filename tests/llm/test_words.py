"""Tests for word splitting and for hashing words and sliding windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.llm.words import Words, window_hashes, window_starts
from tests.llm.samples import EDGE_CASE_TEXTS, split_words

TEXTS = st.lists(st.text("abAZ[é\0 \n\t\x0e\x08\u00a0", max_size=40), max_size=6)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[s:e].tobytes().decode() for s, e in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))

    starts, text_indices = window_starts(words.bounds, width)
    windows = [
        (t, tuple(w[i : i + width]))
        for t, w in enumerate(expected)
        for i in range(len(w))
    ]
    windows = [
        (text_index, window) for text_index, window in windows if len(window) == width
    ]
    assert text_indices.tolist() == [text_index for text_index, _ in windows]
    hashes = window_hashes(words.hashes, width)[starts]
    ngrams = [w for _, w in windows]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_long_word_hash_depends_on_every_byte():
    texts = [
        "x" * pos + "y" + "x" * (size - pos)
        for size in range(50)
        for pos in range(size)
    ]
    assert len(np.unique(Words(pa.array(texts * 2)).hashes)) == len(texts)


def test_lowercases_only_ascii_letters():
    assert decode_words(Words(pa.array(["@AZ[ É İ"]), lower_ascii=True)) == [
        "@az[",
        "É",
        "İ",
    ]


def test_splits_edge_case_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert decode_words(Words(pa.array(texts))) == [
        word for text in texts for word in split_words(text)
    ]
