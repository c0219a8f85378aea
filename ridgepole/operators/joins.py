"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.functions.sql import aggregate, project, quote
from ridgepole.runtime import estimated_bytes, materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 500_000
# Capped because hot keys are broadcast. Each key past the cap has under a millionth of the rows.
MAX_HOT_KEYS = 1_000_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a stored table fits in ``BROADCAST_BYTES``, both on disk and as JSON."""
    if estimated_bytes(table) > BROADCAST_BYTES:
        return False
    size_df = aggregate(
        table, size="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )
    return size_df.first().size <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a stored lookup table that has at most one row per join key.

    Uses a broadcast join if the lookup table is small enough, and a shuffle join otherwise. In a
    shuffle join, hot keys are salted and their lookup rows are replicated for each salt value.
    ``how`` is "inner", "left", "left_semi" or "left_anti".
    """
    join_keys = list(join_keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)

    hot_key_counts = aggregate(rows, *join_keys, _rows="count(*)").filter(
        f"_rows > {HOT_KEY_ROWS}"
    )
    hot_keys = materialize(hot_key_counts)
    if hot_keys.isEmpty():
        return rows.join(table, join_keys, how)
    hot_keys = hot_keys.orderBy(F.desc("_rows"), *map(quote, join_keys)).limit(
        MAX_HOT_KEYS
    )

    num_salts = rows.sparkSession.sparkContext.defaultParallelism
    salted = join_null_safe(
        project(rows, "*", _origin="spark_partition_id()"),
        F.broadcast(hot_keys),
        join_keys,
        "left",
    ).selectExpr(
        *map(quote, rows.columns),
        f"if(_rows IS NULL, 0, _origin % {num_salts}) AS _salt",
    )
    replicated = join_null_safe(
        table, F.broadcast(hot_keys), join_keys, "left"
    ).selectExpr(
        *map(quote, table.columns),
        f"explode(sequence(0, if(_rows IS NULL, 0, {num_salts - 1}))) AS _salt",
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of the join key columns."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(join_keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())
