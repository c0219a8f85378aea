"""Predefined corpus queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.llm.documents import load_corpus_table
from ridgepole.llm.exact_dedup import find_exact_duplicates
from ridgepole.llm.html_extraction import extract_main_text
from ridgepole.llm.jaccard_join import find_near_duplicates
from ridgepole.llm.language_id import fit_language_models, identify_languages
from ridgepole.llm.packing import tokenize_into_pieces, pack_pieces
from ridgepole.llm.quality import clean_lines
from ridgepole.llm.recipe import fit_standard_mix
from ridgepole.llm.substring_dedup import remove_repeated_passages
from ridgepole.llm.token_counts import count_tokens


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count (at most 4) for a corpus-sized mix."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_standard_mix(docs, labels, size=1.0, max_rate=4.0).rates.drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = tokenize_into_pieces(load_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=3, threshold=0.9).drop("row_key")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by optimal unigram segmentation and by the model's own rules."""
    return count_tokens(load_corpus_table(spark, data_dir, "documents"), check=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a hash of the rest."""
    deduped_df = remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.replace("kept_text", F.lit("\n"), F.lit(" ")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with 25% of documents held out."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions_df = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(load_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the row to keep in each group."""
    return find_exact_duplicates(load_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line removal counts and ``kept`` flag."""
    return clean_lines(load_corpus_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )
