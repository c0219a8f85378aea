"""Helpers for loading corpus tables and filtering them by an operator's keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.runtime import spread
from ridgepole.sources.tables import read_table, table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``documents``, ``pages`` or ``labels`` table from a data directory."""
    return read_table(spark, table_path(data_dir, name))


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and any extra columns, partitioned across all cores."""
    return spread(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text"), *extra_columns)
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that works even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    digest = F.sha2(F.concat_ws(":", doc_id, F.coalesce(F.col("text"), F.lit(""))), 256)
    return F.unhex(F.substring(digest, 1, 32)).alias("row_key")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a reproducible uniform value in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is marked ``kept``, with all their columns.

    Rows are deduplicated on ``doc_id`` and ``text``, keeping an arbitrary row from each group.
    """
    kept_keys = decisions.filter("kept").select("row_key").distinct()
    unique_docs = docs.select(
        row_key(), F.struct("*").alias("document")
    ).dropDuplicates(["row_key"])
    return unique_docs.join(kept_keys, "row_key").select("document.*")
