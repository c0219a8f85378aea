"""Missing value imputation: fit fill values on one DataFrame and apply them to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from ridgepole.functions.sql import (
    aggregate,
    literal,
    project,
    quote,
    with_columns,
    stack,
)
from ridgepole.operators.joins import join_lookup
from ridgepole.operators.ranking import approximate_quantiles, exact_quantiles
from ridgepole.operators.schema import column_kinds
from ridgepole.runtime import materialize, small_table

FILL_SCHEMA = (
    "fill_rule string, house_column string, group_value string, "
    "fill_number double, fill_text string, value_count bigint"
)
_MEDIAN = {"fill_number": 0.5}


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning rules. Rules for columns missing from a DataFrame are skipped.

    Attributes:
        protected: key and label columns, which are never imputed.
        dropped: columns to drop.
        absent: constant fill values for columns where null means "not present".
        group_medians: columns imputed with a group median, mapped to their grouping column.
        modes: string columns imputed with their most frequent value.
        codes: numeric columns that hold categorical codes and are cast to integer strings.

    All other numeric nulls are imputed with the column median.
    """

    protected: Sequence[str] = ()
    dropped: Sequence[str] = ()
    absent: Mapping[str, str | float] = field(default_factory=dict)
    group_medians: Mapping[str, str] = field(default_factory=dict)
    modes: Sequence[str] = ()
    codes: Sequence[str] = ()

    def median_columns(self, df: DataFrame) -> list[str]:
        """Return the columns that fall back to median imputation."""
        return column_kinds(df, ignore=[*self.protected, *self.dropped, *self.absent])[
            0
        ]

    def groupings(self, df: DataFrame) -> dict[str, str]:
        """Return the ``group_medians`` entries whose value and grouping columns are in ``df``."""
        present = set(df.columns)
        return {
            c: group for c, group in self.group_medians.items() if {c, group} <= present
        }


@dataclass(frozen=True)
class Imputer:
    """Cleaning rules and their fitted fill values, stored as a ``FILL_SCHEMA`` DataFrame.

    Group medians stay in the DataFrame because the number of groups is unbounded. The other
    values, one per column, are inlined as SQL literals.
    """

    rules: CleaningRules
    values: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, rules: CleaningRules) -> Imputer:
        """Compute exact group medians, modes and column medians in a single pass over ``df``."""
        median_cols = rules.median_columns(df)
        mode_cols = [c for c in rules.modes if c in df.columns]
        parts = [small_table(df.sparkSession, [], FILL_SCHEMA)]
        if median_cols or mode_cols:
            counts = materialize(
                _value_counts(df, median_cols, mode_cols, rules.groupings(df))
            )
            parts += [_mode(counts, column) for column in mode_cols]
            if rules.groupings(df):
                medians = materialize(_group_medians(counts))
                parts.append(medians)
                counts = _with_group_fills(counts, medians)
            parts.append(_column_medians(counts, median_cols))
        return cls(
            rules,
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts),
        )

    @cached_property
    def _per_column(self) -> dict[str, tuple[str, str | float]]:
        fill_rows = self.values.filter(
            "fill_rule != 'group_median' AND value_count > 0"
        ).collect()
        return {
            row.house_column: (
                row.fill_rule,
                row.fill_text if row.fill_rule == "mode" else row.fill_number,
            )
            for row in fill_rows
        }

    @property
    def medians(self) -> dict[str, float]:
        """The median of every numeric column that has one, keyed by column name."""
        return {
            c: v
            for c, (rule, v) in sorted(self._per_column.items())
            if rule == "median"
        }

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls, keeping every column. Imputed numeric columns become doubles."""
        fill_exprs = self._filled(df)
        return project(
            self._with_group_medians(df),
            **{c: fill_exprs.get(c, quote(c)) for c in df.columns},
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop columns, impute nulls, and cast numerics to double and category codes to string."""
        df = df.drop(*self.rules.dropped)
        numeric_cols, _ = column_kinds(df, ignore=self.rules.protected)
        exprs = {c: quote(c) for c in df.columns}
        exprs |= {c: f"double({quote(c)})" for c in numeric_cols} | self._filled(df)
        for column in set(self.rules.codes) & set(numeric_cols):
            exprs[column] = (
                f"string(coalesce(bigint({quote(column)}), bigint({exprs[column]})))"
            )
        return project(self._with_group_medians(df), **exprs)

    def filled_cells(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return one row per null that ``fill`` replaces, with the rule and value applied."""
        numeric_cols, _ = column_kinds(df)
        cells = []
        for column, candidates in self._choices(df).items():
            prior_exprs = [quote(column)]
            for rule, expr in candidates.items():
                is_used = (
                    f"coalesce({', '.join(prior_exprs)}) IS NULL AND {expr} IS NOT NULL"
                )
                typed = (
                    (expr, "string(NULL)")
                    if column in numeric_cols
                    else ("double(NULL)", expr)
                )
                cells.append((is_used, literal(column), literal(rule), *typed))
                prior_exprs.append(expr)
        names = ("used", "house_column", "fill_rule", "fill_number", "fill_text")
        unpivoted = self._with_group_medians(df).selectExpr(
            quote(key_col), stack(names, cells)
        )
        return unpivoted.filter("used").drop("used")

    def _choices(self, df: DataFrame) -> dict[str, dict[str, str]]:
        """Return each imputable column's fill expressions, keyed by rule in priority order."""
        candidates = {column: {} for column in df.columns}
        for column in self.rules.groupings(df):
            candidates[column]["group_median"] = quote(f"_median_{column}")
        for column in candidates.keys() & self.rules.absent:
            candidates[column]["absent"] = literal(self.rules.absent[column])
        for column in candidates.keys() & self._per_column:
            rule, value = self._per_column[column]
            candidates[column][rule] = literal(value)
        return {column: exprs for column, exprs in candidates.items() if exprs}

    def _filled(self, df: DataFrame) -> dict[str, str]:
        return {
            column: f"coalesce({quote(column)}, {', '.join(candidates.values())})"
            for column, candidates in self._choices(df).items()
        }

    def _with_group_medians(self, df: DataFrame) -> DataFrame:
        for column, group_col in self.rules.groupings(df).items():
            fitted = self.values.filter(
                f"fill_rule = 'group_median' AND house_column = {literal(column)}"
            )
            medians = project(
                fitted, _group="group_value", **{f"_median_{column}": "fill_number"}
            )
            keyed = project(df, "*", _group=f"string({quote(group_col)})")
            df = join_lookup(keyed, medians, ["_group"], "left").drop("_group")
        return df


def _value_counts(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    groups: Mapping[str, str],
) -> DataFrame:
    """Count each column's ``number`` or ``text`` values, by ``group_value`` if it is grouped."""
    group_exprs = {column: quote(group_col) for column, group_col in groups.items()}
    cells = [
        (group_exprs.get(column, "NULL"), quote(column), "NULL")
        for column in numeric_cols
    ]
    cells += [("NULL", "NULL", quote(column)) for column in text_cols]
    typed_cells = (
        (str(position), f"string({group})", f"double({number})", f"string({text})")
        for position, (group, number, text) in enumerate(cells)
    )
    keys = ("position", "group_value", "number", "text")
    counts = aggregate(df.selectExpr(stack(keys, typed_cells)), *keys, n="count(*)")
    return project(
        counts,
        *keys[1:],
        "n",
        house_column=f"{literal([*numeric_cols, *text_cols])}[position]",
    )


def _group_medians(counts: DataFrame) -> DataFrame:
    grouped = counts.filter("group_value IS NOT NULL")
    medians = exact_quantiles(
        grouped, ["house_column", "group_value"], "number", _MEDIAN, "n"
    )
    return project(medians, "*", fill_rule="'group_median'")


def _with_group_fills(counts: DataFrame, medians: DataFrame) -> DataFrame:
    """Return the value counts, including nulls imputed with their group median."""
    null_counts = counts.filter("number IS NULL").join(
        medians, ["house_column", "group_value"]
    )
    imputed_counts = project(null_counts, "house_column", "n", number="fill_number")
    return counts.unionByName(imputed_counts, allowMissingColumns=True)


def _mode(counts: DataFrame, column: str) -> DataFrame:
    return aggregate(
        counts.filter(f"house_column = {literal(column)} AND text IS NOT NULL"),
        fill_rule="'mode'",
        house_column=literal(column),
        fill_text="min_by(text, struct(-n, text))",
        value_count="coalesce(sum(n), 0)",
    )


def _column_medians(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    columns_df = small_table(counts.sparkSession, zip(columns), "house_column string")
    medians = exact_quantiles(counts, ["house_column"], "number", _MEDIAN, "n")
    return project(
        columns_df.join(medians, "house_column", "left"),
        "house_column",
        "fill_number",
        fill_rule="'median'",
        value_count="coalesce(value_count, 0)",
    )


def impute_approximately(
    df: DataFrame, column: str, group: str, rank_error: float
) -> DataFrame:
    """Impute a column with approximate group medians, falling back to the overall median.

    The overall median is also approximate and is computed after group imputation. Adds a
    ``fill_rule`` column, which is "known", "group_median" or "median".
    """
    col_sql = quote(column)
    quantiles = {"_median": 0.5}
    medians = approximate_quantiles(df, [group], column, quantiles, rank_error)
    joined = join_lookup(
        df, materialize(project(medians, group, "_median")), [group], "left"
    )
    imputed = with_columns(
        joined,
        fill_rule=f"CASE WHEN {col_sql} IS NOT NULL THEN 'known' "
        "WHEN _median IS NOT NULL THEN 'group_median' ELSE 'median' END",
        **{column: f"double(coalesce({col_sql}, _median))"},
    ).drop("_median")
    fallback = approximate_quantiles(
        imputed, [], column, quantiles, rank_error
    ).first()["_median"]
    return with_columns(
        imputed, **{column: f"coalesce({col_sql}, {literal(fallback)})"}
    )
