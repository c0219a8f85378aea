"""Tests for domain posteriors and the sampling rates fitted to token targets."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridgepole import runtime
from ridgepole.llm.domains import fit_domain_classifier
from ridgepole.llm.mixing import OTHER_SOURCES, MixTargets, fit_mix, tempered_weights
from ridgepole.llm.packing import tokenize_into_pieces
from ridgepole.llm.words import Words
from ridgepole.operators import joins
from tests.llm.samples import to_multiset, documents, edge_case_rows, generate_text

LANGUAGES = ["en"] * 7 + ["de"] * 3 + ["fr"]
SOURCES = ["hot", "hot", "hot", "small", None]
ROWS = [
    (
        i,
        generate_text(i, 2 + i % 37, LANGUAGES[i % 11]),
        LANGUAGES[i % 11],
        SOURCES[i % 5],
    )
    for i in range(3_000)
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def classifier(docs):
    labels_df = docs.selectExpr("doc_id", "if(doc_id % 9 = 0, NULL, lang) AS domain")
    return fit_domain_classifier(docs, labels_df, max_labelled_rows=400)


def test_posteriors_classify_unseen_texts_and_fall_back_to_priors(classifier):
    assert classifier.domains == ("de", "en", "fr")
    texts = [generate_text("unseen", 20, lang) for lang in classifier.domains] + [
        "",
        "qqq",
    ]
    posteriors = classifier.posteriors(Words(pa.array(texts)))
    assert (posteriors[:3].diagonal() > 0.99).all()
    assert posteriors[3] == pytest.approx([3 / 11, 7 / 11, 1 / 11], abs=0.06)
    assert posteriors[4] == pytest.approx(posteriors[3])


def test_expected_tokens_meet_both_domain_and_source_targets(docs, classifier):
    domain_weights = {"en": 2, "de": 2, "fr": 1, "absent": 9}
    targets = MixTargets(domain_weights, {"hot": 2, OTHER_SOURCES: 1, "": 1}, 0.9)
    mix = fit_mix(docs, classifier, targets)
    rates = mix.rates.toPandas()
    budget = 0.9 * rates.n_tokens.sum()
    expected_tokens = rates.rate * rates.n_tokens
    domain_tokens = expected_tokens.to_numpy() @ np.stack(rates.posteriors)
    assert domain_tokens / budget == pytest.approx([0.4, 0.4, 0.2], abs=1e-3)
    source_shares = dict(expected_tokens.groupby(rates.source).sum() / budget)
    assert source_shares == pytest.approx(
        {"hot": 0.5, "small": 0.25, "": 0.25}, abs=1e-3
    )
    assert (
        rates.rate.between(0, 4).all() and ((rates.copies - rates.rate).abs() < 1).all()
    )
    assert (rates.copies * rates.n_tokens).sum() == pytest.approx(budget, rel=0.03)

    domain_report = mix.report.where("kind = 'domain'").orderBy("name").toPandas()
    assert list(domain_report.expected) == pytest.approx(domain_tokens)
    copy_counts = Counter(
        {(doc_id,): copies for doc_id, copies in zip(rates.doc_id, rates.copies)}
    )
    assert to_multiset(mix.apply(docs), "doc_id") == copy_counts


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_high_cardinality_sources_meet_targets(
    spark, classifier, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    sizes = {f"s{i}": 4 if i % 2 else 1 for i in range(1_500)}
    sources = enumerate(Counter(sizes).elements())
    docs = documents(
        spark, [(i, generate_text(i, 10), "en", source) for i, source in sources]
    )
    mix = fit_mix(docs, classifier, MixTargets({}, tempered_weights(docs)))
    rates = mix.rates.toPandas()
    tokens_per_weight = rates.n_tokens.sum() / sum(size**0.5 for size in sizes.values())
    target_tokens = {
        source: tokens_per_weight * size**0.5 for source, size in sizes.items()
    }
    expected_tokens = dict((rates.rate * rates.n_tokens).groupby(rates.source).sum())
    assert expected_tokens == pytest.approx(target_tokens, rel=0.01)
    source_report = mix.report.where("kind = 'source'").select("name", "target")
    assert dict(source_report.collect()) == pytest.approx(target_tokens)
    copy_counts = Counter(
        {(doc_id,): copies for doc_id, copies in zip(rates.doc_id, rates.copies)}
    )
    assert to_multiset(mix.apply(docs), "doc_id") == copy_counts


def test_mix_samples_unseen_documents_without_shuffle(
    spark, docs, classifier, monkeypatch
):
    mix = fit_mix(docs, classifier, MixTargets({"en": 1, "de": 1}, {}))
    rows = [
        (-i, generate_text(-i, 20, lang), lang, source) for i, _, lang, source in ROWS
    ]
    unseen_df = runtime.materialize(documents(spark, rows))
    monkeypatch.setattr(runtime, "_LARGE_BYTES_PER_CORE", 0)
    sampled_df = mix.apply(unseen_df)
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    counts = to_multiset(sampled_df, "lang")
    shares = [counts[lang,] / len(rows) for lang in ("en", "de", "fr")]
    assert shares == pytest.approx([0.5, 0.5, 0], abs=0.03)


def test_unreachable_target_uses_max_rate_and_warns(docs, classifier, caplog):
    targets = MixTargets({"en": 1, "fr": 1}, {}, size=0.5, max_rate=1.0)
    rates = fit_mix(docs, classifier, targets).rates.join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    median_rates = rates.toPandas().groupby("lang").rate.median()
    assert (
        median_rates["fr"] == 1
        and median_rates["de"] < 0.01
        and 0.35 < median_rates["en"] < 0.45
    )
    assert "misses a target" in caplog.text


def test_token_counts_match_packing_with_same_tokenizer(docs, classifier):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rates = fit_mix(docs, classifier, MixTargets({}, {}), path).rates
    pieces = tokenize_into_pieces(docs).selectExpr("doc_id", "length - 1 AS n_tokens")
    assert to_multiset(rates, "doc_id", "n_tokens") == to_multiset(
        pieces, "doc_id", "n_tokens"
    )


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    docs = documents(spark, edge_case_rows())
    edge_case_classifier = fit_domain_classifier(
        docs, docs.selectExpr("doc_id", "lang AS domain")
    )
    mix = fit_mix(
        docs,
        edge_case_classifier,
        MixTargets({"en": 1}, tempered_weights(docs), size=2),
    )
    expected = Counter(
        (i, 2 * bool(text and text.strip())) for i, text in edge_case_rows()
    )
    assert to_multiset(mix.rates, "doc_id", "copies") == expected
    assert mix.apply(docs).dtypes == docs.dtypes
    assert mix.apply(docs).count() == sum(copies for _, copies in expected.elements())
    empty_mix = fit_mix(
        documents(spark, []), classifier, MixTargets({"en": 1}, {"a": 1})
    )
    assert empty_mix.rates.isEmpty()


def test_tempered_weights_and_target_validation(docs):
    sqrt_counts = {"hot": 1800**0.5, "small": 600**0.5, "": 600**0.5}
    assert dict(tempered_weights(docs).collect()) == sqrt_counts
    assert dict(tempered_weights(docs, 1).collect()) == {
        "hot": 1_800,
        "small": 600,
        "": 600,
    }
    with pytest.raises(ValueError, match="size"):
        MixTargets({}, {}, size=2, max_rate=1)
