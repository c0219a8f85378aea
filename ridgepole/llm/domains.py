"""A naive Bayes classifier that predicts each document's probabilities over labelled domains."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import map_batches
from ridgepole.llm.documents import select_texts
from ridgepole.llm.words import Words
from ridgepole.runtime import small_table

MAX_DOMAINS = 64

# Each word has two features: its hash and its two-byte suffix, which generalises to unseen words.
_WORD_BUCKETS = 2**16
_NUM_FEATURES = _WORD_BUCKETS + 2**16
_DOCUMENT_COUNT_INDEX = _NUM_FEATURES
_POOLED_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with each domain's log prior and per-feature log-likelihood ratios."""

    domains: tuple[str, ...]
    priors: np.ndarray
    evidence: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Return the domain probabilities for each text. A text without words gets the priors.

        Words are not independent, so the summed log-likelihood ratios are divided by the square
        root of the word count.
        """
        nonempty = np.flatnonzero(words.counts)
        word_features, suffix_features = _hash_features(words)
        scores = np.tile(self.priors, (len(words.counts), 1))
        for domain, weights in enumerate(self.evidence):
            sums = np.add.reduceat(
                weights[word_features] + weights[suffix_features],
                words.bounds[nonempty],
            )
            scores[nonempty, domain] += sums / np.sqrt(words.counts[nonempty])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    docs: DataFrame, labelled: DataFrame, max_labelled_rows: int = 20_000
) -> DomainClassifier:
    """Fit a classifier on ``docs``, using the ``doc_id`` and ``domain`` labels in ``labelled``.

    Samples at most ``max_labelled_rows`` distinct label rows by the hash of ``doc_id``. Labels
    containing a null, or whose document is missing or has no words, are ignored. If none remain,
    the classifier has no domains.
    """
    labels = labelled.selectExpr(
        "bigint(doc_id) AS doc_id", "string(domain) AS domain"
    ).dropna()
    sampled_labels = (
        labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "domain")
        .take(max_labelled_rows)
    )
    domain_names = sorted({label.domain for label in sampled_labels})
    if len(domain_names) > MAX_DOMAINS:
        raise ValueError(f"Expected at most {MAX_DOMAINS} domains")
    encoded_labels = (
        (label.doc_id, domain_names.index(label.domain)) for label in sampled_labels
    )
    encoded_labels = small_table(
        docs.sparkSession, encoded_labels, "doc_id long, domain long"
    )
    examples = (
        select_texts(docs)
        .join(F.broadcast(encoded_labels), "doc_id")
        .select("domain", "text")
    )

    counts = np.zeros((len(domain_names), _NUM_FEATURES + 1))
    sparse_counts = map_batches(
        examples, partial(_count_features, counts.shape[1]), "cell long, n long", 2**22
    )
    sparse_counts = sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    seen_domains = np.flatnonzero(counts[:, _DOCUMENT_COUNT_INDEX])
    doc_counts = counts[seen_domains, _DOCUMENT_COUNT_INDEX]
    counts = counts[seen_domains, :_NUM_FEATURES]

    pooled_probs = (counts.sum(axis=0) + 0.5) / (counts.sum() + 1)
    likelihoods = counts / counts.sum(axis=1, keepdims=True)
    weights = np.log(
        (1 - _POOLED_WEIGHT) * likelihoods / pooled_probs + _POOLED_WEIGHT
    ).astype(np.float32)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return DomainClassifier(
        tuple(domain_names[index] for index in seen_domains), log_priors, weights
    )


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    penultimate_bytes = words.data[np.maximum(words.ends - 2, words.starts)].astype(
        np.int64
    )
    suffix_features = _WORD_BUCKETS + (
        penultimate_bytes << 8 | words.data[words.ends - 1]
    )
    return (words.hashes % _WORD_BUCKETS).view(np.int64), suffix_features


def _count_features(width: int, domains: pa.Array, texts: pa.Array) -> list:
    words = Words(texts)
    row_offsets = domains.to_numpy() * width
    flat_indices = [
        np.repeat(row_offsets, words.counts) + feature
        for feature in _hash_features(words)
    ]
    flat_indices.append(row_offsets[words.counts > 0] + _DOCUMENT_COUNT_INDEX)
    return list(np.unique(np.concatenate(flat_indices), return_counts=True))
