"""Tests for URL rules, the URL blocklist and its Bloom prefilter."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridgepole.llm.bloom import BlockedBloomFilter
from ridgepole.llm.url_filter import canonical_url, apply_url_rules, build_rule_table
from ridgepole.runtime import small_table
from tests.llm.samples import to_multiset, with_clashing_columns

# All hosts are fictitious.
RULES = [
    ("allow", "test", "/"),
    ("block", "Shop.test", "/en/"),
    ("allow", "www.shop.test", "/en/"),
    ("allow", "tie.invalid", None),
    ("block", "tie.invalid", ""),
    ("block", None, "/"),
    (None, "spam.invalid", "/"),
]
BLOCKLISTED_URLS = [
    "https://www.spam.invalid/offer/?b=2&a=1",
    "http://a.test/listed",
    None,
    "nothing",
]
CASES = [
    ("http://a.test/x", "a.test", "/x", "test/", "allow"),
    ("http://a.test", "a.test", "", None, "allow"),
    ("http://a.test/listed", "a.test", "/listed", "test/", "allow"),
    (
        "HTTP://M.SHOP.test/en/1?u=http://b/#c",
        "m.shop.test",
        "/en/1",
        "shop.test/en/",
        "block",
    ),
    ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "allow"),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
    (
        "http://x.www.shop.test/en/",
        "x.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
    ),
    ("http://shop.test:80/en/", "shop.test:80", "/en/", None, "allow"),
    ("x://É.test?/en/", "É.test", "", None, "allow"),
    ("://tie.invalid#/", "tie.invalid", "", "tie.invalid", "block"),
    (
        "http://spam.invalid/offer?a=1&utm_source=x&b=2#top",
        "spam.invalid",
        "/offer",
        None,
        "block",
    ),
    ("http://spam.invalid/offer?a=1", "spam.invalid", "/offer", None, "allow"),
    (
        "http://a\n.test/" + "y" * 50_000,
        "a\n.test",
        "/" + "y" * 50_000,
        "test/",
        "allow",
    ),
    ("shop.test/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(small_table(spark, rows, "page_id long, url string"))


def test_rules_take_precedence_over_blocklist_for_every_row(spark):
    indexed_cases = [*enumerate(CASES), (3, CASES[3]), (3, CASES[4]), (None, CASES[10])]
    pages = create_pages_df(
        spark, [(page_id, case[0]) for page_id, case in indexed_cases]
    )
    result = apply_url_rules(
        pages,
        build_rule_table(spark, RULES),
        create_pages_df(spark, enumerate(BLOCKLISTED_URLS)),
    )
    actual = to_multiset(result, "page_id", "url", "host", "path", "rule", "verdict")
    assert actual == Counter((page_id, *case) for page_id, case in indexed_cases)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "NestedLoop" not in plan


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(3_000).selectExpr(
        "id AS page_id", "concat('http://a.test/', id) AS url"
    )
    result = apply_url_rules(
        pages, build_rule_table(spark, []), pages.filter("page_id < 1000"), max_blocks=1
    )
    blocked = result.filter("verdict = 'block'")
    assert sorted(row.page_id for row in blocked.collect()) == list(range(1_000))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr("id", "string(id) AS key")
    hits = BlockedBloomFilter.of(keys.filter("id < 10000")).possible_hits(keys)
    true_positives, false_positives = hits.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 0.005 * 50_000


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user@WWW.A.test.:443/Path//?z=1&&gclid=9&a=2#part": "a.test/Path?a=2&z=1",
        "http://a.test:8080/?ref=x&reference=y": "a.test:8080?reference=y",
        "http://awww.test": "awww.test",
        "http:///path": None,
    }
    actual = create_pages_df(spark, enumerate(cases)).select(
        "url", canonical_url(F.col("url"))
    )
    assert dict(actual.collect()) == cases


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), build_rule_table(spark, RULES)
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="allow or block"):
        apply_url_rules(
            create_pages_df(spark, []), build_rule_table(spark, [("deny", "test", "/")])
        )
