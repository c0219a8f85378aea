"""Feature encoding, using a vocabulary and fill values that are fixed at training time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import count, groupby

from pyspark.sql import DataFrame

from ridgepole.functions.formulas import Formula
from ridgepole.functions.sql import aggregate, array, is_in, literal, project, quote
from ridgepole.models.layout import FeatureLayout
from ridgepole.operators.schema import melt
from ridgepole.runtime import collect_at_most, small_table

# Every level becomes a model feature, and linear fits hold a features-by-features matrix.
MAX_LEVELS = 2_000

_VOCABULARY = (
    "house_column string, level_text string, level_no int, "
    "indicator_name string, indicator_no int, row_count bigint"
)


@dataclass(frozen=True)
class FeatureRules:
    """Definitions of the features to derive from a DataFrame.

    Attributes:
        numbers: the numeric features, in order.
        coded: categorical columns to one-hot encode as indicators named ``<column>_<value>``.
        absent: constant fill values for columns where null means "not present".
        grades: the ordered levels of each column that is ordinal-encoded in ``numbers``.
    """

    numbers: Mapping[str, Formula]
    coded: Sequence[str] = ()
    absent: Mapping[str, str | float] = field(default_factory=dict)
    grades: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def sources(self) -> list[str]:
        """The distinct source columns that the features depend on."""
        formula_cols = [
            column for formula in self.numbers.values() for column in formula.sources
        ]
        return list(dict.fromkeys([*formula_cols, *self.coded]))

    def text_sql(self, column: str) -> str:
        """Return SQL that replaces nulls in a text column with its ``absent`` value, if any."""
        return f"coalesce({quote(column)}, {literal(self.absent.get(column))})"


def unpivot_categoricals(
    rows: DataFrame, rules: FeatureRules, *id_cols: str
) -> DataFrame:
    """Return one row per non-null categorical cell, with its column, level and indicator name."""
    melted = melt(rows, map(rules.text_sql, rules.coded), *id_cols).filter(
        "value IS NOT NULL"
    )
    col = f"{literal(rules.coded)}[position]"
    return project(
        melted,
        *id_cols,
        house_column=col,
        level_text="value",
        name=f"concat({col}, '_', value)",
    )


def vocabulary(rows: DataFrame, rules: FeatureRules) -> DataFrame:
    """Return the levels of each categorical column in code point order, with their row counts.

    Level 0 is the baseline and gets no indicator, which keeps the rest linearly independent.
    Raises an error before sorting if there are more than ``MAX_LEVELS`` levels.
    """
    melted = melt(rows, map(rules.text_sql, rules.coded)).filter("value IS NOT NULL")
    counts = aggregate(melted, "position", "value", row_count="count(*)")
    counts = sorted(collect_at_most(counts, MAX_LEVELS, "levels in the code columns"))
    levels, indicator_counter = [], count(1)
    for column, column_levels in groupby(
        counts, lambda level: rules.coded[level.position]
    ):
        for level_no, (_, text, row_count) in enumerate(column_levels):
            indicator = (
                (f"{column}_{text}", next(indicator_counter))
                if level_no
                else (None, None)
            )
            levels.append((column, text, level_no, *indicator, row_count))
    return small_table(rows.sparkSession, levels, _VOCABULARY).coalesce(1)


@dataclass(frozen=True)
class Encoder:
    """Produces exactly the ``features`` that a model was trained on, in the same order.

    Nothing is fitted during encoding, so a row's values do not depend on the rest of its batch.
    Null, baseline and unseen categories set no indicator, and a listed feature that the rules
    cannot produce defaults to 0.

    Attributes:
        baselines: the indicator name of each categorical column's dropped first level.
        fills: the fill value for nulls in each numeric source column.
    """

    rules: FeatureRules
    features: Sequence[str]
    baselines: Sequence[str] = ()
    fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: DataFrame, rules: FeatureRules) -> Encoder:
        """Fit an encoder for the numeric features and all levels in ``rows``, without ``fills``."""
        return cls.from_vocabulary(vocabulary(rows, rules), rules)

    @classmethod
    def from_vocabulary(cls, table: DataFrame, rules: FeatureRules) -> Encoder:
        """Build an encoder from the levels in a ``vocabulary`` table, without ``fills``."""
        levels = collect_at_most(table, MAX_LEVELS, "levels in the code columns")
        levels.sort(
            key=lambda level: (rules.coded.index(level.house_column), level.level_no)
        )
        return cls(
            rules,
            [
                *rules.numbers,
                *(level.indicator_name for level in levels if level.level_no),
            ],
            [
                f"{level.house_column}_{level.level_text}"
                for level in levels
                if not level.level_no
            ],
        )

    @cached_property
    def numbers(self) -> list[str]:
        """The numeric feature names."""
        return [name for name in self.features if name in self.rules.numbers]

    @cached_property
    def levels(self) -> dict[str, list[str]]:
        """The levels that have an indicator, keyed by categorical column."""
        levels = {}
        for name in self.features:
            matching_cols = [
                column for column in self.rules.coded if name.startswith(f"{column}_")
            ]
            if matching_cols and name not in self.rules.numbers:
                column = max(matching_cols, key=len)
                levels.setdefault(column, []).append(name.removeprefix(f"{column}_"))
        return levels

    @cached_property
    def indicators(self) -> list[str]:
        """The indicator feature names."""
        return [
            f"{column}_{value}"
            for column, values in self.levels.items()
            for value in values
        ]

    @cached_property
    def layout(self) -> FeatureLayout:
        """The mapping from ``inputs`` array slots to feature indices."""
        index_of = {name: i for i, name in enumerate(self.features)}
        return FeatureLayout(
            len(self.features),
            tuple(index_of[name] for name in self.numbers),
            tuple(
                tuple(index_of[f"{c}_{v}"] for v in values)
                for c, values in self.levels.items()
            ),
        )

    def numbers_sql(self, columns: Collection[str]) -> dict[str, str]:
        """Return SQL for a raw row's numeric features. Columns not in ``columns`` count as null."""
        resolve = partial(self._filled_sql, columns)
        return {name: self.rules.numbers[name].sql(resolve) for name in self.numbers}

    def inputs_sql(self, columns: Collection[str]) -> str:
        """Return SQL that builds the ``inputs`` array from a raw row."""
        levels = self._levels_sql(partial(self._filled_sql, columns))
        return _pack_inputs_sql(self.numbers_sql(columns).values(), levels)

    def encode(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode raw rows into an ``inputs`` array column, keeping ``passthrough_cols``."""
        return project(rows, *passthrough_cols, inputs=self.inputs_sql(rows.columns))

    def feature_values(self, rows: DataFrame, *id_cols: str) -> DataFrame:
        """Encode raw rows in long format: 1-based ``feature_no``, ``feature``, ``feature_value``."""
        melted = melt(
            self.encode(rows, *id_cols), map(literal, self.features), *id_cols, "inputs"
        )
        return project(
            melted,
            *id_cols,
            feature_no="position + 1",
            feature="value",
            feature_value=self.layout.feature_sql("position"),
        )

    def feature_table(self, cleaned: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode cleaned rows as named numeric features, ``levels`` and 0/1 ``indicators``.

        The indicators share one array because their names may differ only in case, which Spark
        does not allow between columns. ``levels`` holds the same information in the compact form
        used by ``FeatureLayout``.
        """
        encoded = project(
            cleaned,
            *passthrough_cols,
            **{name: self.rules.numbers[name].sql() for name in self.numbers},
            levels=self._levels_sql(),
        )
        return project(
            encoded, "*", indicators=self.layout.indicators_sql("levels", 0, "tinyint")
        )

    def stored_inputs_sql(self) -> str:
        """Return SQL that builds the ``inputs`` array from a ``feature_table`` row."""
        return _pack_inputs_sql(map(quote, self.numbers), "levels")

    def indicator_names_sql(self) -> str:
        """Return SQL for the '|'-delimited names of a ``feature_table`` row's active indicators."""
        name_exprs = (
            f"get({literal([f'{column}_{value}' for value in values])}, levels[{slot}] - 1)"
            for slot, (column, values) in enumerate(self.levels.items())
        )
        return f"array_join(cast({array(name_exprs)} AS array<string>), '|')"

    def is_unseen_sql(self, name: str) -> str:
        """Return a SQL predicate that matches indicator names of levels not seen in training."""
        return f"NOT {is_in(name, [*self.features, *self.baselines])}"

    def _filled_sql(self, columns: Collection[str], column: str) -> str:
        fill_value = self.rules.absent.get(column, self.fills.get(column))
        col_sql = quote(column) if column in columns else "string(NULL)"
        return f"coalesce({col_sql}, {literal(fill_value)})"

    def _levels_sql(self, resolve: Callable[[str], str] = quote) -> str:
        # The SQL lambda also excludes the projection from whole-stage code generation, which
        # would put all features into one method that is too large for the JVM to compile.
        vocab = f"cast({literal(self.levels.values())} AS array<array<string>>)"
        codes = f"cast({array(map(resolve, self.levels))} AS array<string>)"
        return f"zip_with({vocab}, {codes}, (k, code) -> int(coalesce(array_position(k, code), 0)))"


def _pack_inputs_sql(numbers: Iterable[str], levels: str) -> str:
    doubles = array(f"double({expr})" for expr in numbers)
    return f"concat({doubles}, cast({levels} AS array<double>))"
