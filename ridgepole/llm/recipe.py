"""Domain definitions and weights for the standard training data mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.domains import fit_domain_classifier
from ridgepole.llm.mixing import Mix, MixTargets, fit_mix, tempered_weights

LOW_QUALITY = "low_quality"
# Target token shares: high-quality text by language, plus some low-quality text in any language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.17, "fr": 0.17, "es": 0.11}
DOMAIN_WEIGHTS = LANGUAGE_WEIGHTS | {LOW_QUALITY: 0.03}


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive each labelled document's ``domain`` from ``lang``; quality 0 is ``LOW_QUALITY``."""
    quality_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY)
    domain = domain.when(~F.col("lang").isin(*LANGUAGE_WEIGHTS), "other").otherwise(
        F.col("lang")
    )
    return (
        docs.select("doc_id", "lang")
        .join(quality_df, "doc_id")
        .withColumn("domain", domain)
    )


def fit_standard_mix(
    docs: DataFrame, labels: DataFrame, size: float, max_rate: float
) -> Mix:
    """Fit a mix to ``DOMAIN_WEIGHTS``, weighting sources by the square root of document count.

    If no labelled document is in a weighted language, only the source weights apply.
    """
    classifier = fit_domain_classifier(docs, domain_labels(docs, labels))
    weights = DOMAIN_WEIGHTS if LANGUAGE_WEIGHTS.keys() & classifier.domains else {}
    return fit_mix(
        docs, classifier, MixTargets(weights, tempered_weights(docs), size, max_rate)
    )
