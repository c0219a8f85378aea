"""Column correlations and redundancy checks, always over pairwise-complete rows.

SQL aggregates would need a hash table lookup for every row and column pair. Instead, each task
processes all pairs in an Arrow batch with a few matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import aggregate, literal, project, quote
from ridgepole.operators.moments import Moments, column_moments
from ridgepole.operators.ranking import top_ranked
from ridgepole.operators.schema import column_kinds
from ridgepole.runtime import ship_package, small_table


@dataclass(frozen=True)
class CorrelationMatrix:
    """Pairwise correlations of numeric columns, computed once and reused across reports."""

    spark: SparkSession
    names: Sequence[str]
    moments: Moments

    @classmethod
    def measure(
        cls, rows: DataFrame, *columns: str, **derived: str
    ) -> CorrelationMatrix:
        """Compute correlations of ``columns`` and ``derived`` expressions in a single pass."""
        exprs = {column: quote(column) for column in columns} | derived
        return cls(rows.sparkSession, list(exprs), column_moments(rows, exprs.values()))

    def pair(self, col_a: str, col_b: str) -> tuple[int, float | None]:
        """Return the pairwise-complete row count and the correlation of two columns."""
        return self.moments.pair(self.names.index(col_a), self.names.index(col_b))

    def with_label(self, features: Iterable[str], label: str) -> DataFrame:
        """Return the correlation of each feature with the label."""
        return small_table(
            self.spark,
            ((i, name, *self.pair(name, label)) for i, name in enumerate(features)),
            "position int, feature string, pair_rows bigint, price_corr double",
        )

    def strongest(
        self, features: Iterable[str], label: str, top_n: int = 12
    ) -> DataFrame:
        """Return the ``top_n`` features by signed correlation with the label."""
        corr_df = self.with_label((name for name in features if name != label), label)
        order_by = {"price_corr": False, "position": True}
        ranked = top_ranked(
            corr_df.filter("price_corr IS NOT NULL"), order_by, top_n, "corr_rank"
        )
        return ranked.selectExpr(
            "feature AS house_column", "corr_rank", "price_corr", "pair_rows"
        )

    def matrix(self, columns: Sequence[str]) -> DataFrame:
        """Return the correlation matrix in long format, one row per ordered column pair."""
        return small_table(
            self.spark,
            ((a, b, *self.pair(a, b)) for a, b in product(columns, repeat=2)),
            "column_a string, column_b string, pair_rows bigint, correlation double",
        )


def find_redundant_pairs(
    rows: DataFrame, ignore: Iterable[str] = (), threshold: float = 0.8
) -> DataFrame:
    """Find pairs of highly correlated numeric columns and of mostly equal text columns."""
    spark = rows.sparkSession
    numeric_cols, text_cols = column_kinds(rows, ignore)
    moments = column_moments(rows, map(quote, numeric_cols))
    pairs = combinations(enumerate(numeric_cols), 2)
    pair_scores = small_table(
        spark,
        ((a, b, "correlation", *moments.pair(i, j)) for (i, a), (j, b) in pairs),
        "column_a string, column_b string, measure string, pair_rows bigint, strength double",
    )
    if len(text_cols) > 1:
        ship_package(spark)
        partial_counts = project(rows, *text_cols).mapInArrow(
            partial(_count_equal_texts, len(text_cols)),
            "a long, b long, known long, equal long",
        )
        match_rates = project(
            aggregate(partial_counts, "a", "b", known="sum(known)", equal="sum(equal)"),
            column_a=f"{literal(text_cols)}[a]",
            column_b=f"{literal(text_cols)}[b]",
            measure="'equal_share'",
            pair_rows="known",
            strength="try_divide(equal, known)",
        )
        pair_scores = pair_scores.union(match_rates)
    return pair_scores.filter(f"abs(strength) >= {literal(threshold)}")


def _count_equal_texts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_valid, n_equal = np.zeros((2, width, width), np.int64)
    for batch in batches:
        dict_indices = pa.concat_arrays(batch.columns).dictionary_encode().indices
        codes = dict_indices.fill_null(-1).to_numpy().reshape(width, -1)
        not_null = codes >= 0
        for a in range(width):
            n_valid[a, a:] += np.count_nonzero(not_null[a] & not_null[a:], axis=1)
            n_equal[a, a:] += np.count_nonzero(
                not_null[a] & (codes[a] == codes[a:]), axis=1
            )
    a, b = np.triu_indices(width, 1)
    yield pa.record_batch(
        {"a": a, "b": b, "known": n_valid[a, b], "equal": n_equal[a, b]}
    )
