"""Tests for the built-in corpus queries on the sample data."""

from __future__ import annotations

import html
import re

import pytest

from ridgepole.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name",
    ["exact_copy_groups", "near_copy_groups", "repeated_passages", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    actual = getattr(queries, name)(spark, medium_dir).toArrow()
    assert_same_rows(actual, run_sql(getattr(queries_sql, name.upper()), medium_dir))


def test_packing_is_within_one_sequence_of_lower_bound(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).toPandas()
    assert (
        list(pieces) == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert pieces.sequence_id.nunique() <= pieces.length.sum() // 2_048 + 2


def test_page_texts_extracts_blocks_from_article_element(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    extracted = (
        queries.page_texts(spark, medium_dir)
        .join(pages.drop("url"), "page_id")
        .collect()
    )
    assert len(extracted) == pages.count()
    for page in extracted:
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )
