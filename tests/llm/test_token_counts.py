"""Tests for Viterbi token counting against two reference unigram tokenizers."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from ridgepole.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    log_probabilities,
    piece_scores,
)
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
# Use only a few small scores so that many segmentations tie.
VOCABULARIES = st.dictionaries(
    st.text("abé", min_size=1, max_size=3),
    st.sampled_from([-1.0, -2.0, -3.0, -30.0]),
    min_size=1,
)


def read_tokenizer_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@settings(max_examples=500, deadline=None, database=None)
@given(VOCABULARIES, st.text("abéc", max_size=14), st.booleans())
def test_counts_match_unigram_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    tokenizer = Unigram(
        [("<unk>", 0.0), *BYTE_PIECES, *scores.items()], 0, byte_fallback
    )
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        tokenizer.tokenize(text)
    )


def test_tie_break_prefers_longer_last_piece():
    assert UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, False).count("abab") == 2


def test_document_counts_match_full_text_tokenization(spark):
    model = SentencePieceProcessor(model_proto=read_tokenizer_model())
    scores = log_probabilities(piece_scores(model))
    pieces = [(piece.replace(" ", "▁"), score) for piece, score in scores.items()]
    tokenizer = Unigram([("<unk>", 0.0), *BYTE_PIECES, *pieces], 0, byte_fallback=True)
    rows = edge_case_rows() + [
        (1, generate_text(1, 200, lang) + "  two\n ▁ x") for lang in SYLLABLES
    ]
    expected = Counter(
        (
            doc_id,
            len(tokenizer.tokenize(model.normalize(text))),
            len(model.encode(text)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    )
    actual = count_tokens(documents(spark, rows), check=True)
    assert to_multiset(actual, "doc_id", "n_tokens", "n_model_tokens") == expected


def test_rank_based_probabilities_approximate_bpe_counts(medium_dir):
    model = SentencePieceProcessor(model_proto=read_tokenizer_model())
    text = " ".join(pd.read_parquet(f"{medium_dir}/documents.parquet").text[:100])
    assert (
        0.97 < UnigramCounter.of(model).count(f" {text}") / len(model.encode(text)) <= 1
    )


def test_per_word_counts_match_sentencepiece_in_unigram_mode():
    # The model type is field 3 of the trainer spec, just before the vocabulary size.
    unigram_proto = read_tokenizer_model().replace(
        b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
    )
    model = SentencePieceProcessor(model_proto=unigram_proto)
    counter = UnigramCounter(piece_scores(model), byte_fallback=True)
    words = generate_text("words", 2_000).split()
    assert [counter.count(f" {word}") for word in words] == list(
        map(len, model.encode(words))
    )


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, explode(array(string(X'61FF'), 'a\ufffd')) AS text"
    )
    assert count_tokens(docs).distinct().count() == 1


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, [])).count() == 0
