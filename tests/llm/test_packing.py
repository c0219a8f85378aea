"""Tests for tokenization, document splitting and best-two-fit bin packing."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridgepole.llm import chunks
from ridgepole.llm.byte_bpe import ByteBpeTokenizer
from ridgepole.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_bins,
)
from tests.llm.samples import to_multiset, documents, edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\u00a0\u2003\u3000\u0085aé1'.’\U0001f3e0",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_words(definition):
    return ByteBpeTokenizer(definition)


@example(["\n\n", "a"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_tokenization_matches_full_text_tokenization(ids_of, by_words, texts):
    ids, offsets = by_words.encode(pa.array(texts, pa.string()))
    assert [ids[s:e].tolist() for s, e in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_full_cache_does_not_change_token_ids(ids_of, by_words, monkeypatch):
    monkeypatch.setattr(chunks, "_CACHE_BYTES", 2_000)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert by_words.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_rejects_tokenizer_that_cannot_encode_per_word():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
        )


def test_swapping_smallest_piece_for_pair_reduces_bin_count():
    # Greedy packing alone produces 4 + 4 and 3 + 3 + 3, which needs 700 bins.
    assert list(plan_bins({4: 600, 3: 1_200}, 10)) == [(Counter({4: 1, 3: 2}), 600)]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12) | st.integers(1, 3)))
def test_plan_assigns_every_piece_within_bin_capacity(histogram):
    assigned, half_empty_bins = Counter(), 0
    for pattern, num_bins in plan_bins(histogram, 30):
        assert num_bins > 0 and sum(pattern.elements()) <= 30
        half_empty_bins += num_bins * (sum(pattern.elements()) <= 15)
        assigned.update({length: count * num_bins for length, count in pattern.items()})
    assert assigned == histogram and half_empty_bins <= 1


def test_packed_sequences_preserve_all_document_tokens(spark, ids_of):
    rows = (
        edge_case_rows()
        + [(i, generate_text(i, 1 + i % 41)) for i in range(300)]
        + [(7, " a" * 63)]
    )
    pieces = tokenize_into_pieces(documents(spark, rows), capacity=64).selectExpr(
        "*", "1 rank", "2 `offset`"
    )
    packed = pack_pieces(pieces, 64)
    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.002 * sum(map(len, sequences.values())) / 64 + 1

    expected = Counter()
    for doc_id, text in rows:
        ids = (*ids_of(text), 0)
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        starts = [0, *ends]
        expected.update(
            (doc_id, i, s, ids[s:e]) for i, (s, e) in enumerate(zip(starts, ends))
        )
    assert expected == Counter(
        (
            r.doc_id,
            r.piece,
            r.start,
            tuple(sequences[r.sequence_id][r.offset :][: r.length]),
        )
        for r in packed.collect()
    )


def test_packing_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    pieces = spark.range(900).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    results = [
        pack_pieces(pieces.repartition(num_partitions), 50) for num_partitions in (1, 5)
    ]
    assert to_multiset(results[0], "doc_id", "sequence_id") == to_multiset(
        results[1], "doc_id", "sequence_id"
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("SELECT 1L doc_id, 0 piece, 9L length"), 8)
