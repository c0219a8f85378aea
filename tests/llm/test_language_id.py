"""Tests for Kneser-Ney models against a reference formula, and language identification on unseen text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridgepole.llm import kneser_ney, language_id
from ridgepole.llm.kneser_ney import CharacterNgrams, CharacterModel
from ridgepole.llm.language_id import (
    drop_rejected_languages,
    fit_language_models,
    identify_languages,
)
from ridgepole.llm.queries import document_languages
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)

LABELLED = [
    (i, generate_text(i, 5 + i % 60, lang), lang)
    for i in range(120)
    for lang in SYLLABLES
]


def fit_character_model(text: str, order: int) -> CharacterModel:
    ngrams = CharacterNgrams(pa.array([text]), order)
    return CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.numbers))


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        *LABELLED,
        *edge_case_rows(),
        (1, None, "xx"),
        (2, "123", "yy"),
        *[LABELLED[0]] * 200,
    ]
    return fit_language_models(documents(spark, rows), rows_per_language=100)


def test_cross_entropy_matches_reference():
    def extract_trigrams(text: str) -> list[str]:
        padded = f"  {text.replace('.', '')} "
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    train_text = generate_text(1, 300)
    test_text = "there zq annd"
    expected = [
        reference_probability(Counter(extract_trigrams(train_text)), ngram)
        for ngram in extract_trigrams(test_text)
    ]
    texts = pa.array(["", "1. THERE,\n zq -- annd", "!?"])
    entropies, lengths = kneser_ney.cross_entropies(
        [fit_character_model(train_text, 3)], texts, 3
    )
    assert lengths.tolist() == [0, len(expected), 0]
    assert entropies[1, 0] == pytest.approx(-np.log2(expected).mean())


@pytest.mark.parametrize("context", ["the", "zth", "zzz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.tile([*map(ord, context), 0], (kneser_ney.ALPHABET_SIZE, 1)).astype(
        np.uint32
    )
    ngrams[:, -1] = np.arange(kneser_ney.ALPHABET_SIZE)
    assert kneser_ney.ngram_probabilities(
        [fit_character_model(generate_text(1, 300), 4)], ngrams
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, models):
    assert models.languages == ("de", "en", "fr")
    known_samples = [
        (generate_text(-i, i, lang), lang) for i in range(3, 40) for lang in SYLLABLES
    ]
    unknown_texts = ["жил был кот учёный " * 3, "wyxz jjby bwoy xwjy yybb " * 5]
    docs_df = documents(
        spark, enumerate([text for text, _ in known_samples] + unknown_texts)
    )
    predictions = identify_languages(docs_df, models).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:-2]] == [
        lang for _, lang in known_samples
    ]
    assert [row.rejected for row in predictions] == [False] * len(known_samples) + [
        True,
        True,
    ]


@pytest.mark.parametrize("rate", [0.05, 0.2])
def test_false_rejection_rate_matches_target(spark, rate):
    rows = [
        (i, generate_text(i, 30, lang), lang)
        for i in range(1_000)
        for lang in SYLLABLES
    ]
    models = fit_language_models(documents(spark, rows), false_rejection_rate=rate)
    unseen_texts = pa.array(
        [generate_text(-i, 30, lang) for i in range(1, 1_000) for lang in SYLLABLES]
    )
    assert models.judge(unseen_texts)[-1].mean() == pytest.approx(rate, rel=0.5)


def test_duplicates_and_texts_without_letters_do_not_reduce_sample_size(spark):
    texts = [generate_text(i, 10) for i in range(300)]
    texts += [texts[0]] * 5_000 + list(map(str, range(5_000)))
    docs_df = documents(spark, [(i, text, "en") for i, text in enumerate(texts)])
    assert (
        len(to_multiset(language_id._sample_per_language(docs_df, 100), "text")) == 100
    )


def test_handles_edge_case_rows(spark, models):
    docs_df = documents(spark, edge_case_rows())
    result_df = identify_languages(docs_df, models)
    non_alpha_ids = [
        i for i, text in edge_case_rows() if not any(map(str.isalpha, text or ""))
    ]
    undetermined = to_multiset(
        result_df.where("lang_pred = 'und'"), "doc_id", "score", "rejected"
    )
    assert undetermined == Counter((doc_id, 0.0, True) for doc_id in non_alpha_ids)
    assert result_df.where("score BETWEEN 0 AND 1").count() == len(edge_case_rows())
    accepted_df = drop_rejected_languages(docs_df, models)
    assert accepted_df.dtypes == docs_df.dtypes
    assert to_multiset(accepted_df, "doc_id") == to_multiset(
        result_df.where("NOT rejected"), "doc_id"
    )


def test_untrained_models_reject_only_texts_without_letters(spark):
    models = fit_language_models(documents(spark, []))
    result_df = identify_languages(documents(spark, [(1, "word"), (2, "?")]), models)
    predictions = to_multiset(result_df, "doc_id", "lang_pred", "rejected")
    assert set(predictions) == {(1, "und", False), (2, "und", True)}
    assert identify_languages(documents(spark, []), models).count() == 0


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = document_languages(spark, str(tmp_path)).join(docs_df, "doc_id")
    result_df = result_df.where("held_out").toPandas()
    assert 200 < len(result_df) < 300 and "xx" not in set(result_df.lang_pred)
    assert (
        result_df.lang_pred == result_df.lang
    ).mean() > 0.97 and result_df.rejected.mean() < 0.03
