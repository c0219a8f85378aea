"""Preprocess raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.llm.documents import load_corpus_table
from ridgepole.llm.exact_dedup import drop_exact_duplicates
from ridgepole.llm.jaccard_join import drop_near_duplicates
from ridgepole.llm.language_id import drop_rejected_languages, fit_language_models
from ridgepole.llm.packing import tokenize_into_pieces, pack_pieces
from ridgepole.llm.recipe import fit_standard_mix
from ridgepole.runtime import build_session, materialize, scratch_scope
from ridgepole.sources.tables import write_table

# Fraction of the deduplicated tokens to retain in the mix. Documents are never upsampled.
MIX_SIZE_RATIO = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    return drop_rejected_languages(docs, fit_language_models(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to match the target domain and source proportions."""
    labels = load_corpus_table(spark, sf_dir, "labels")
    return fit_standard_mix(docs, labels, MIX_SIZE_RATIO, max_rate=1.0).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their token ids, into 2,048-token sequences."""
    return pack_pieces(tokenize_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the stages in order, deleting each intermediate once the next is written."""
    if not stages:
        return load_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_scope(spark) as in_parent_scope:
        return in_parent_scope(
            materialize,
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path")
    args = parser.parse_args()
    write_table(run(build_session(), args.data_folder), args.output_path)


if __name__ == "__main__":
    main()
