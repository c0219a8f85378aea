"""Allow or block pages by URL, using only DataFrame operations.

Rules and blocklisted URLs share one lookup table. Each page generates the few lookup keys that
could match it, a blocked Bloom filter discards most of those keys before the shuffle, and an exact
hash join removes the filter's false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from ridgepole.runtime import collect_at_most, materialize

MAX_RULE_SHAPES = 10_000

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid|ref)(=|$)"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a few (verdict, host, path) rules; verdict is "allow" or "block"."""
    literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(literals.cast(_RULES_SCHEMA))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``url`` per page.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the page's path. The longest matching rule applies; ties go to the longer host, then
    to "block". If no rule matches, the page is blocked when its canonical URL equals that of a
    ``url`` in ``blocklist``, and allowed otherwise. ``is_listed`` reports blocklist membership for
    every page.

    A URL that is null or lacks "://" has an empty host and path, and is allowed. Rules and
    blocklisted URLs without a host are ignored, as are rules without a verdict. A null path is
    treated as empty.
    """
    lookup_df = materialize(_entries(rules, blocklist))
    rule_shapes = (
        lookup_df.filter("rule IS NOT NULL").select("labels", "path_length").distinct()
    )
    rule_shapes = sorted(
        collect_at_most(rule_shapes, MAX_RULE_SHAPES, "shapes of rules")
    )
    url = F.col("url")
    url_parts = [url_host(url).alias("host"), url_path(url).alias("path")]
    lookup_keys = [
        _rule_key(n_labels, path_length) for n_labels, path_length in rule_shapes
    ] + [_url_lookup_key(url)]
    probes_df = pages.select("page_id", "url", *url_parts).withColumn(
        "key", F.explode(F.array(*lookup_keys))
    )

    candidates_df = BlockedBloomFilter.of(lookup_df, max_blocks).possible_hits(
        probes_df.drop("host", "path")
    )
    matches_df = candidates_df.join(lookup_df.hint("shuffle_hash"), "key").selectExpr(
        "page_id",
        "url",
        "if(rule IS NULL, NULL, struct(length(rule) AS size, labels, verdict, rule)) AS fit",
        "rule IS NULL AS is_listed",
    )
    combined_df = pages.selectExpr("page_id", "url", "1 AS is_page").unionByName(
        matches_df, True
    )
    best_match_df = combined_df.groupBy("page_id", "url").agg(
        F.count("is_page").alias("repeats"),
        F.max("fit").alias("fit"),
        F.coalesce(F.bool_or("is_listed"), F.lit(False)).alias("is_listed"),
    )
    verdict = F.expr(
        "coalesce(fit.verdict, if(is_listed, 'block', 'allow')) AS verdict"
    )
    return _replicate_rows(best_match_df).select(
        "page_id", *url_parts, "fit.rule", verdict, "is_listed", "url"
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first "://" up to "/", "?" or "#", lowercasing ASCII letters."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to "?" or "#"."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, leading "www.", default port, trailing slash, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = F.rtrim(url_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group_index)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_lookup_key(url: Column) -> Column:
    return F.concat(F.lit("url "), canonical_url(url))


def _rule_key(n_labels: int, path_length: int) -> Column:
    """Build the key of the only rule with this host label count and path length that can match."""
    host = F.substring_index("host", ".", -n_labels)
    path = F.substring("path", 1, path_length)
    return F.concat(F.lit("rule "), host, F.lit("#"), path)


def _entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build the lookup table, with one row per ``key``. Blocklisted URLs have a null ``rule``."""
    is_valid = F.col("verdict").isin("allow", "block")
    verdict = F.when(is_valid, F.col("verdict")).otherwise(
        F.raise_error("Rules must allow or block")
    )
    grouped_rules = rules.filter("host != '' AND verdict IS NOT NULL").groupBy(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    rule_entries_df = grouped_rules.agg(F.max(verdict).alias("verdict")).selectExpr(
        "concat('rule ', host, '#', path) AS key",
        "concat(host, path) AS rule",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        "verdict",
    )
    if blocklist is None:
        return rule_entries_df
    url_entries_df = (
        blocklist.select(_url_lookup_key(F.col("url")).alias("key")).distinct().dropna()
    )
    return rule_entries_df.unionByName(url_entries_df, allowMissingColumns=True)


def _replicate_rows(df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Replicate each row ``repeats`` times, exploding in chunks to avoid oversized arrays."""
    chunks_df = df.withColumn(
        "left", F.explode(F.expr(f"sequence(repeats, 1, -{chunk_size})"))
    )
    return chunks_df.withColumn(
        "copy", F.explode(F.expr(f"sequence(1, least(`left`, {chunk_size}))"))
    )
