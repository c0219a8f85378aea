"""Resample a corpus to target mixture weights, using soft domain assignments.

With sampling rate r, a document of t tokens contributes an expected r * t * p tokens to a domain
with posterior p, and r * t to its source. The rates minimise the squared error between these totals
and the targets, using accelerated projected gradient descent (Beck and Teboulle, 2009) from a
uniform initial rate.

At each step, a document's gradient is the dot product of its memberships with a short vector, plus
a per-source term. These terms are stored in a table with one row per source and joined to the
documents. Tasks replay the step history, so each step is one aggregation over a narrow materialized
table and rates are never shuffled. Sampling replays the same steps map-side, so text is not
shuffled either, provided the per-source terms are small enough to broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridgepole.llm.batches import (
    batch_udf_column,
    to_list_array,
    map_batches,
    map_partitions,
    store,
)
from ridgepole.llm.byte_bpe import get_worker_tokenizer
from ridgepole.llm.chunks import broadcast_vocabulary
from ridgepole.llm.documents import (
    sanitize_text,
    row_key,
    select_texts,
    deterministic_uniform,
)
from ridgepole.llm.domains import DomainClassifier
from ridgepole.llm.words import Words
from ridgepole.operators.joins import join_lookup
from ridgepole.runtime import small_table, spread

log = logging.getLogger(__name__)

# Key for the combined weight of all sources that have no explicit weight.
OTHER_SOURCES = None

_SCORED_SCHEMA = "doc_id long, source string, n_tokens long, posteriors array<double>, row_key binary"
_REPORT_SCHEMA = (
    "kind string, name string, available double, target double, expected double"
)
_RIDGE = 1e-3
_SOURCES_PER_TASK = 100_000


@dataclass(frozen=True)
class MixTargets:
    """Target composition and size of a mix.

    Weights are relative and are normalised over the domains, or sources, present in the corpus.
    A domain or source without a weight has a target of zero. If none has a weight, that dimension
    is unconstrained. A null source is named "". The mix has ``size`` times the corpus's token
    count, and ``max_rate`` caps each document's expected number of copies. Source weights can
    also be a DataFrame of any size with ``source`` and ``weight`` columns.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str | None, float] | DataFrame
    size: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        source_weights = (
            self.source_weights.values()
            if isinstance(self.source_weights, Mapping)
            else ()
        )
        weights = [*self.domain_weights.values(), *source_weights]
        if min(weights, default=0) < 0 or not 0 < self.size <= self.max_rate:
            raise ValueError(
                "Weights cannot be negative, and the size must be in (0, max_rate]"
            )


@dataclass(frozen=True)
class Mix:
    """Fitted per-document sampling ``rates`` and a ``report`` of tokens per domain and source.

    ``with_copies`` adds the sampled copy count to rows with ``doc_id``, ``text`` and ``source``.
    """

    rates: DataFrame
    report: DataFrame
    with_copies: Callable[[DataFrame], DataFrame]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the documents, preserving all columns. Also works on rows unseen in fitting."""
        df = spread(docs).select(
            F.struct("*").alias("document"), "doc_id", "text", "source"
        )
        return self.with_copies(df).selectExpr(
            "inline(array_repeat(document, int(copies)))"
        )


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight each ``source`` by document count ** exponent. Below 1, this upweights small ones."""
    return docs.groupBy(_source_column()).agg(
        F.pow(F.count("*"), exponent).alias("weight")
    )


def fit_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    tokenizer_path: str | None = None,
    seed: int = 42,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mix:
    """Fit a sampling rate for each document. Requires a ``source`` column.

    Counts byte-level BPE tokens if a tokenizer file is given, and otherwise words, which is much
    cheaper. ``rates`` has ``doc_id``, ``source``, ``n_tokens``, ``posteriors`` (in the classifier's
    order), ``row_key``, ``rate`` and ``copies`` (the rate, stochastically rounded using a seeded
    row hash). Documents without tokens get rate 0. The fit converges when every domain and every
    subset of sources is within ``tolerance`` of its target, as a fraction of the mix's total
    tokens. For infeasible targets, logs a warning and returns the closest mix.
    """
    spark = docs.sparkSession
    classifier_bc = spark.sparkContext.broadcast(classifier)
    vocabulary_bc = tokenizer_path and broadcast_vocabulary(spark, tokenizer_path)

    def score_texts(texts: pa.Array) -> dict:
        words = Words(texts)
        tokenizer = vocabulary_bc and get_worker_tokenizer(vocabulary_bc.value)
        token_counts = (
            np.diff(tokenizer.encode(texts)[1]) if tokenizer else words.counts
        )
        probs = classifier_bc.value.posteriors(words)
        posteriors = to_list_array(
            probs.ravel(), np.arange(len(texts) + 1) * probs.shape[1]
        )
        return {"n_tokens": token_counts, "posteriors": posteriors}

    def score_batch(
        ids: pa.Array, texts: pa.Array, sources: pa.Array, keys: pa.Array
    ) -> list:
        return [ids, sources, *score_texts(texts).values(), keys]

    scored_df = store(
        map_batches(
            select_texts(docs, _source_column(), row_key()), score_batch, _SCORED_SCHEMA
        )
    )
    n_features = 1 + len(classifier.domains)
    group_key = _group(targets)
    features_df = scored_df.select(group_key, "n_tokens", "posteriors")
    gram = _sum_over_batches(features_df, _gram_matrix, n_features**2).reshape(
        n_features, -1
    )
    token_budget = targets.size * gram[0, 0]
    target_tokens = token_budget * _target_shares(
        classifier.domains, gram[0, 1:], targets.domain_weights
    )
    state = _DescentState(targets.size, targets.max_rate)
    source_stats = _SourceStats.at_start(features_df, n_features, targets, token_budget)
    state, source_stats, totals = _run_gradient_descent(
        features_df, state, source_stats, gram, target_tokens, tolerance, max_steps
    )

    def compute_rates(texts: pa.Array, terms: pa.Array) -> np.ndarray:
        return state.rates(pa.record_batch(score_texts(texts) | {"terms": terms}))

    def sample_copies(rate: Column, key: Column) -> Column:
        return F.floor(rate + deterministic_uniform(key, F.lit(seed)))

    def with_copies(df: DataFrame) -> DataFrame:
        rate = batch_udf_column(
            spark, compute_rates, "double", sanitize_text("text"), F.col("terms")
        )
        joined_df = source_stats.joined_to(df.select("*", group_key))
        return joined_df.select(
            *df.columns, sample_copies(rate, row_key()).alias("copies")
        )

    rates_df = source_stats.joined_to(scored_df.select("*", group_key)).select(
        *scored_df.columns, "terms"
    )
    rates_df = map_partitions(
        rates_df, state.with_rates, f"{_SCORED_SCHEMA}, rate double"
    )
    report_keys = [("corpus", ""), *(("domain", name) for name in classifier.domains)]
    metrics = zip(
        gram[0], np.where(np.isnan(target_tokens), None, target_tokens), totals
    )
    report_df = small_table(
        spark, (key + row for key, row in zip(report_keys, metrics)), _REPORT_SCHEMA
    )
    return Mix(
        rates_df.withColumn("copies", sample_copies(F.col("rate"), F.col("row_key"))),
        report_df.union(source_stats.report()),
        with_copies,
    )


@dataclass(frozen=True)
class _DescentState:
    """Gradient step history, replayed with the per-source ``terms`` to compute document rates."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def tokens(self, part: pa.RecordBatch) -> np.ndarray:
        """Return expected token counts at the current rates and at the momentum lookahead point."""
        memberships = _memberships(part)
        expected = (
            self._replay(memberships, part["terms"]) * part["n_tokens"].to_numpy()
        )
        return np.vstack([tokens * memberships.T for tokens in expected])

    def rates(self, part: pa.RecordBatch) -> np.ndarray:
        rates, _ = self._replay(_memberships(part), part["terms"])
        return rates * (part["n_tokens"].to_numpy() > 0)

    def with_rates(self, slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [*part.drop_columns("terms").columns, self.rates(part)] for part in slices
        )

    def _replay(self, memberships: np.ndarray, terms: pa.Array) -> np.ndarray:
        source_terms = np.zeros((len(terms), len(self.steps)))
        valid_rows = np.flatnonzero(terms.is_valid())
        source_terms[valid_rows] = (
            terms.flatten().to_numpy().reshape(len(valid_rows), len(self.steps))
        )
        rates = lookahead = np.full(len(memberships), self.start)
        for i, step in enumerate(self.steps):
            new_rates = np.clip(
                lookahead - memberships @ step - source_terms[:, i], 0, self.max_rate
            )
            rates, lookahead = new_rates, new_rates + i / (i + 3) * (new_rates - rates)
        return np.stack((rates, lookahead))


@dataclass(frozen=True)
class _SourceStats:
    """Statistics with one row per source ``group``, plus whether the groups have targets.

    Each row holds the ``available`` tokens (total and per domain), the ``target``, the gradient
    ``terms`` (one per step), and the expected tokens at the current rates (``expected``) and at
    the momentum lookahead point (``ahead``).
    """

    table: DataFrame
    tasks: int
    are_aimed: bool

    @classmethod
    def at_start(
        cls, df: DataFrame, n_features: int, targets: MixTargets, token_budget: float
    ) -> _SourceStats:
        """Aggregate scored rows by group and allocate the token budget across non-empty groups."""
        sums_df = (
            _partial_sums_by_group(df, _weighted_tokens, n_features)
            .groupBy("group")
            .agg(_sum_columns_as_array(n_features, "available"))
        )
        weight = F.expr("if(available[0] > 0, coalesce(weight, 0), 0)")
        stats_df = sums_df.join(
            _build_weight_table(df.sparkSession, targets), "group", "left"
        )
        stats_df = store(stats_df.withColumn("weight", weight))
        n_groups, total_weight, min_weight = stats_df.selectExpr(
            "count(*)", "sum(weight)", "min(weight)"
        ).first()
        if n_groups and min_weight < 0:
            raise ValueError("Weights cannot be negative")
        target = (
            F.col("weight") * float(token_budget / total_weight)
            if total_weight
            else F.lit(None).cast("double")
        )
        initial_tokens = F.col("available")[0] * targets.size
        terms = F.array().cast("array<double>")
        columns = {
            "target": target,
            "terms": terms,
            "expected": initial_tokens,
            "ahead": initial_tokens,
        }
        return cls(
            stats_df.withColumns(columns),
            1 + n_groups // _SOURCES_PER_TASK,
            bool(total_weight),
        )

    def joined_to(self, df: DataFrame) -> DataFrame:
        """Left join ``terms`` on ``group``. Unknown or unconstrained groups get null."""
        if not self.are_aimed:
            return df.withColumn("terms", F.lit(None).cast("array<double>"))
        terms_df = self.table.select("group", "terms").coalesce(self.tasks)
        return join_lookup(df, terms_df, ["group"], "left")

    def overlap(self, n_features: int) -> np.ndarray:
        """Return the part of the membership Gram matrix explained by sources with targets."""

        def sum_outer_products(part: pa.RecordBatch) -> np.ndarray:
            available = part["available"].flatten().to_numpy().reshape(-1, n_features)
            return available.T / ((1 + _RIDGE) * available[:, 0]) @ available

        constrained_df = self.table.filter(
            "target IS NOT NULL AND available[0] > 0"
        ).select("available")
        return _sum_over_batches(
            constrained_df, sum_outer_products, n_features**2
        ).reshape(n_features, -1)

    def figures(self, n_features: int, *extra_aggs: Column) -> Row:
        """Return the max subset ``error`` and the source steps' effect per membership (``pull``)."""
        correction = (
            F.sum(F.col("available")[i] * _source_step(F.lit(0.0)))
            for i in range(n_features)
        )
        correction = F.array(*map(F.zeroifnull, correction)).alias("pull")
        error = _max_abs_subset_sum(F.col("expected") - F.col("target")).alias("error")
        return (
            self.table.coalesce(self.tasks).agg(error, correction, *extra_aggs).first()
        )

    def after(self, df: DataFrame, state: _DescentState) -> _SourceStats:
        """Apply the latest step, adding each group's token ``sums`` and token delta (``moved``)."""
        step = state.steps[-1]
        products = F.zip_with("available", F.lit(step.tolist()), lambda a, b: a * b)
        term = _source_step(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))
        stats_df = self.table.withColumn("terms", F.array_append("terms", term))
        df = replace(self, table=stats_df).joined_to(df)
        sums_df = _partial_sums_by_group(df, state.tokens, 2 * len(step))
        passthrough_cols = ("available", "target", "terms", "expected")
        combined_df = sums_df.unionByName(
            stats_df.select("group", *passthrough_cols), allowMissingColumns=True
        )
        passthrough_aggs = (
            F.first(name, ignorenulls=True).alias(name) for name in passthrough_cols
        )
        stats_df = combined_df.groupBy("group").agg(
            _sum_columns_as_array(2 * len(step), "sums"), *passthrough_aggs
        )
        current = F.col("sums")[0]
        lookahead = F.col("sums")[len(step)]
        columns = {
            "moved": current - F.col("expected"),
            "expected": current,
            "ahead": lookahead,
        }
        return replace(
            self, table=store(stats_df.withColumns(columns).coalesce(self.tasks))
        )

    def report(self) -> DataFrame:
        name_expr = "if(`group` = '', NULL, substr(`group`, 2))"
        return self.table.selectExpr(
            "'source'", name_expr, "available[0]", "target", "expected"
        )


def _run_gradient_descent(
    features_df: DataFrame,
    state: _DescentState,
    source_stats: _SourceStats,
    gram: np.ndarray,
    target_tokens: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[_DescentState, _SourceStats, np.ndarray]:
    """Iterate until the source targets and non-NaN ``target_tokens`` are met, or progress stalls.

    Errors are preconditioned with the inverse Gram matrix of the memberships and sources. This
    puts small and large ones on the same scale and makes 1 the largest step size that is always
    safe. Each document has one source, so the source block is diagonal and only its Schur
    complement is inverted.
    """
    n_features = len(target_tokens)
    constrained_idx = np.ix_(*[~np.isnan(target_tokens)] * 2)
    schur_complement = (
        gram + _RIDGE * np.diag(np.diag(gram)) - source_stats.overlap(n_features)
    )
    preconditioner = np.zeros_like(gram)
    preconditioner[constrained_idx] = np.linalg.pinv(schur_complement[constrained_idx])
    totals = lookahead = state.start * gram[0]
    abs_tolerance = tolerance * target_tokens[0]
    max_delta = np.inf
    metrics = source_stats.figures(n_features)
    sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(2 * n_features))).alias(
        "sums"
    )
    while (
        error := max(np.nanmax(np.abs(totals - target_tokens)), metrics.error)
    ) > abs_tolerance:
        if max_delta < abs_tolerance / 20 or len(state.steps) == max_steps:
            log.warning(
                "The mix misses a target by %.2f%% of its tokens",
                100 * error / target_tokens[0],
            )
            break
        step = preconditioner @ np.nan_to_num(lookahead - target_tokens - metrics.pull)
        state = replace(state, steps=(*state.steps, step))
        source_stats = source_stats.after(features_df, state)
        metrics = source_stats.figures(
            n_features, sums, _max_abs_subset_sum(F.col("moved")).alias("moved")
        )
        new_totals, lookahead = np.reshape(metrics.sums, (2, -1))
        totals, max_delta = new_totals, max(
            np.abs(new_totals - totals).max(), metrics.moved
        )
    return state, source_stats, totals


def _source_step(membership_correction: Column) -> Column:
    """Return a source's step: its residual error per token after the membership correction."""
    residual = F.col("ahead") - F.col("target") - membership_correction
    return F.zeroifnull(F.try_divide(residual, (1 + _RIDGE) * F.col("available")[0]))


def _max_abs_subset_sum(values: Column) -> Column:
    """Return the largest absolute sum over any subset of rows, so small errors accumulate."""
    return F.zeroifnull((F.sum(F.abs(values)) + F.abs(F.sum(values))) / 2)


def _memberships(part: pa.RecordBatch) -> np.ndarray:
    """Return each document's membership features: 1 for the corpus, then its domain posteriors."""
    posteriors = part["posteriors"].flatten().to_numpy()
    posteriors = posteriors.reshape(len(part), len(posteriors) // len(part))
    return np.hstack((np.ones((len(part), 1)), posteriors))


def _weighted_tokens(part: pa.RecordBatch) -> np.ndarray:
    return _memberships(part).T * part["n_tokens"].to_numpy()


def _gram_matrix(part: pa.RecordBatch) -> np.ndarray:
    return _weighted_tokens(part) @ _memberships(part)


def _partial_sums_by_group(df: DataFrame, figures: Callable, size: int) -> DataFrame:
    """Sum the ``size`` per-document metrics from ``figures`` by ``group`` within each batch."""

    def aggregate_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for part in slices:
            groups = pc.dictionary_encode(part["group"])
            group_idx = groups.indices.to_numpy()
            yield [
                groups.dictionary,
                *(np.bincount(group_idx, values) for values in figures(part)),
            ]

    metric_schema = ", ".join(f"x{i} double" for i in range(size))
    return map_partitions(df, aggregate_batches, f"`group` string, {metric_schema}")


def _sum_columns_as_array(size: int, name: str) -> Column:
    return F.expr(f"array({', '.join(f'sum(x{i})' for i in range(size))})").alias(name)


def _sum_over_batches(df: DataFrame, figures: Callable, size: int) -> np.ndarray:
    """Sum the fixed-size arrays returned by ``figures`` element-wise across all batches."""
    sums = map_partitions(
        df, partial(_sum_partition, figures, size), "at long, x double"
    )
    sums = sums.groupBy("at").agg(F.sum("x").alias("x")).coalesce(1).toArrow()
    return np.bincount(sums["at"].to_numpy(), sums["x"].to_numpy(), size).astype(float)


def _sum_partition(
    figures: Callable, size: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    total = sum((figures(part).ravel() for part in slices), np.zeros(size))
    yield [np.flatnonzero(total), total[total != 0]]


def _target_shares(
    domains: tuple, available: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    """Return the target share of the corpus and of each domain, with NaN if unconstrained."""
    effective_weights = np.array([weights.get(domain, 0) for domain in domains]) * (
        available > 0
    )
    return np.append(1.0, effective_weights / (effective_weights.sum() or np.nan))


def _build_weight_table(spark: SparkSession, targets: MixTargets) -> DataFrame:
    """Return the total ``weight`` of each ``group`` that has a configured weight."""
    weights = targets.source_weights
    group_key = _group(targets)
    if isinstance(weights, Mapping):
        weights = small_table(spark, weights.items(), "source string, weight double")
        group_key = (
            F.when(F.col("source").isNotNull(), group_key).otherwise("").alias("group")
        )
    return weights.groupBy(group_key).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )


def _group(targets: MixTargets) -> Column:
    """Return the grouping key for source targets: ":<source>", or "" for unlisted sources."""
    group_key = F.concat(F.lit(":"), _source_column())
    if isinstance(targets.source_weights, Mapping):
        listed_sources = sorted(targets.source_weights.keys() - {OTHER_SOURCES})
        group_key = F.when(_source_column().isin(listed_sources), group_key).otherwise(
            ""
        )
    return group_key.alias("group")


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
