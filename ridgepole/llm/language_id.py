"""Identify languages by selecting the character model with the lowest cross-entropy."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgepole.llm.batches import filter_texts, map_batches, store, stored_steps
from ridgepole.llm.documents import sanitize_text, select_texts, deterministic_uniform
from ridgepole.llm.kneser_ney import CharacterNgrams, CharacterModel, cross_entropies
from ridgepole.runtime import collect_at_most, small_table, spread

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, bits_per_char double, rejected boolean"
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1, 64, 25)
# Below about this many characters, sampling noise affects cross-entropy more than content does.
_SHRINKAGE_CHARS = 40
# Fraction of calibration texts, worst fit first, used to estimate the tail of the distribution.
_TAIL_FRACTION = 0.2


@dataclass(frozen=True)
class LanguageModels:
    """One character model per language, with calibration parameters for scoring and rejection."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    usual_bits: np.ndarray
    max_excess: float = np.inf
    temperature: float = 1.0

    def judge(self, texts: pa.Array) -> list:
        """Return each text's predicted language, score, bits per character and rejection flag."""
        bits, lengths = cross_entropies(self.models, texts, self.order)
        is_empty = lengths == 0
        if not self.models:
            return [
                *([value] * len(texts) for value in (UNDETERMINED, 0.0, None)),
                is_empty,
            ]
        predictions = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        return [
            np.where(
                is_empty, UNDETERMINED, np.array(self.languages, object)[predictions]
            ),
            np.where(
                is_empty, 0.0, _posteriors(bits, lengths, self.temperature).max(axis=1)
            ),
            pa.array(min_bits, mask=is_empty),
            is_empty
            | (
                _excess_bits(min_bits, self.usual_bits[predictions], lengths)
                > self.max_excess
            ),
        ]


def fit_language_models(
    labelled: DataFrame,
    order: int = 4,
    rows_per_language: int = 2_500,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.002,
) -> LanguageModels:
    """Fit language models on rows with a non-null ``lang`` and at least one letter in ``text``.

    To bound model size, at most ``rows_per_language`` distinct texts per language are sampled by
    hash, and only the ``max_ngrams`` most frequent n-grams are kept. Every fifth sampled text is
    held out to calibrate the scores and set a threshold that rejects about
    ``false_rejection_rate`` of such texts. If they show no variance, no threshold is applied.
    """
    with stored_steps(labelled.sparkSession):
        sample = spread(store(_sample_per_language(labelled, rows_per_language)))
        is_holdout = F.col("place") % _CALIBRATION_STRIDE == 0
        training = sample.where(~is_holdout).select("lang", "text")
        counts = map_batches(
            training, partial(_count_ngrams, order), "lang string, gram string, n long"
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        top_ngrams = (
            counts.orderBy(F.desc("n"), "lang", "gram").limit(max_ngrams).toArrow()
        )
        models = {
            language: CharacterModel.estimate(
                rows["gram"].to_numpy(f"<U{order}").view("<u4").reshape(-1, order),
                rows["n"].to_numpy(),
            )
            for language, rows in top_ngrams.to_pandas().groupby("lang")
        }
        fitted = LanguageModels(
            tuple(models), tuple(models.values()), order, np.zeros(len(models))
        )
        return _calibrate(fitted, sample.where(is_holdout), false_rejection_rate)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` per document.

    Predictions use only the text. The score is the predicted language's calibrated probability
    among the trained languages, and ties are broken alphabetically. A text is rejected if even the
    best model fits it much worse than it fits that language's own texts. A text that is null or
    has no letters is labelled "und", scores 0 and is rejected. If there are no trained languages,
    every text is labelled "und" and scores 0.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    return map_batches(
        select_texts(docs),
        lambda ids, texts: [ids, *broadcast_models.value.judge(texts)],
        _RESULT_SCHEMA,
    )


def drop_rejected_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    return filter_texts(
        spread(docs), lambda texts: ~broadcast_models.value.judge(texts)[-1]
    )


def _sample_per_language(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample up to ``rows_per_language`` distinct texts per language, ranked in ``place``."""
    valid_rows = labelled.where("lang IS NOT NULL").select(
        sanitize_text("lang"), sanitize_text("text")
    )
    valid_rows = valid_rows.where(F.col("text").rlike(r"\p{L}"))
    text_counts = valid_rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")))
    text_counts = collect_at_most(text_counts, MAX_LANGUAGES, "languages")
    text_counts = small_table(
        labelled.sparkSession, text_counts, "lang string, size long"
    )
    # Downsample first to bound the number of texts ranked in each language's window.
    sample = valid_rows.join(F.broadcast(text_counts), "lang")
    sample = sample.where(
        deterministic_uniform("text") * F.col("size") < 1.5 * rows_per_language
    )
    sample = sample.select("lang", "text").distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform("text"))
    )
    return sample.withColumn("place", rank).where(F.col("place") <= rows_per_language)


def _count_ngrams(order: int, languages: pa.Array, texts: pa.Array) -> list:
    ngrams = CharacterNgrams(texts, order)
    encoded_langs = languages.dictionary_encode()
    n_langs = len(encoded_langs.dictionary)
    pair_keys = ngrams.numbers * n_langs + np.repeat(
        encoded_langs.indices.to_numpy(), np.diff(ngrams.bounds)
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    ngram_strings = (
        np.ascontiguousarray(ngrams.distinct[pair_keys // n_langs])
        .view(f"<U{order}")
        .ravel()
    )
    return [encoded_langs.dictionary.take(pair_keys % n_langs), ngram_strings, counts]


def _calibrate(
    fitted: LanguageModels, holdout: DataFrame, rejection_rate: float
) -> LanguageModels:
    """Calibrate the baseline cross-entropy, rejection threshold and temperature on held-out texts."""
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(fitted)

    def score_batch(languages: pa.Array, texts: pa.Array) -> list:
        bits, lengths = cross_entropies(
            broadcast_models.value.models, texts, broadcast_models.value.order
        )
        return [
            list(map(broadcast_models.value.languages.index, languages.to_pylist())),
            lengths,
            list(bits),
        ]

    known_lang_rows = holdout.where(F.col("lang").isin(list(fitted.languages))).select(
        "lang", "text"
    )
    scored_rows = map_batches(
        known_lang_rows, score_batch, "truth int, length long, bits array<double>"
    )
    scored_rows = sorted(scored_rows.where("length > 0").collect())
    if not scored_rows:
        return fitted
    labels, lengths, bits = map(np.array, zip(*scored_rows))
    label_indices = np.arange(len(labels)), labels
    baseline_bits = np.full(len(fitted.languages), np.median(bits[label_indices]))
    for language in np.unique(labels):
        baseline_bits[language] = np.median(bits[label_indices][labels == language])
    excess = _excess_bits(bits.min(axis=1), baseline_bits[bits.argmin(axis=1)], lengths)
    threshold = _estimate_rejection_threshold(excess, rejection_rate)
    log_likelihoods = [
        np.log(_posteriors(bits, lengths, t)[label_indices] + 1e-9).sum()
        for t in _TEMPERATURES
    ]
    temperature = _TEMPERATURES[np.argmax(log_likelihoods)]
    return replace(
        fitted, usual_bits=baseline_bits, max_excess=threshold, temperature=temperature
    )


def _estimate_rejection_threshold(excess: np.ndarray, rejection_rate: float) -> float:
    """Estimate the excess-bits threshold exceeded by about ``rejection_rate`` of in-distribution texts.

    A new text exceeds the maximum of n samples with probability 1 / (n + 1). Lower rates fall
    outside the observed range, so they are extrapolated by fitting an exponential tail.
    """
    sorted_excess = np.sort(excess)
    if rejection_rate == 0 or sorted_excess[0] == sorted_excess[-1]:
        return np.inf
    if rejection_rate * (len(sorted_excess) + 1) >= 1:
        return np.quantile(sorted_excess, 1 - rejection_rate, method="higher")
    tail_size = int(np.ceil(_TAIL_FRACTION * len(sorted_excess)))
    tail_start = sorted_excess[-tail_size - 1]
    rate_ratio = (tail_size + 1) / (len(sorted_excess) + 1) / rejection_rate
    # Use a prediction bound, since the tail's scale is itself estimated from a small sample.
    return max(
        sorted_excess[-1],
        tail_start
        + (sorted_excess[-tail_size:] - tail_start).sum()
        * (rate_ratio ** (1 / tail_size) - 1),
    )


def _excess_bits(
    bits: np.ndarray, baseline_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - baseline_bits) * np.sqrt(lengths / (lengths + _SHRINKAGE_CHARS))


def _posteriors(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute language posteriors, scaling evidence by sqrt(length) as characters are correlated."""
    delta_bits = bits - bits.min(axis=1, keepdims=True)
    odds = np.exp2(-delta_bits * np.sqrt(lengths)[:, None] / temperature)
    return odds / odds.sum(axis=1, keepdims=True)
