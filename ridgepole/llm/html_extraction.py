"""Main-text extraction using a wrapper (page template) inferred from all pages of each host.

Inference does not shuffle pages. They are pre-aggregated map-side by host and shape (DOM
structure), and the shapes are aligned in two stages, first in salted groups and then per host.
This avoids task skew even when one host has a third of all pages. A host whose layouts differ too
much for a single wrapper gets one wrapper per template family.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.llm.batches import map_records, store, stored_steps
from ridgepole.llm.documents import sanitize_text
from ridgepole.llm.html_tokens import parse_html
from ridgepole.llm.main_text import extract_article_text
from ridgepole.llm.url_filter import url_host
from ridgepole.llm.wrappers import (
    Term,
    generalise,
    match_wrapper,
    build_page_expression,
)
from ridgepole.operators.joins import join_lookup
from ridgepole.runtime import spread

# A layout gets a new wrapper if the merged wrapper would exceed both this size and twice the size
# of its smallest page. This keeps matching cost proportional to the page rather than to its host.
MAX_WRAPPER_TERMS = 2_000

_PARTIAL_WRAPPER_SCHEMA = (
    "host string, salt long, shape long, smallest long, wrapper string"
)
_FAMILY_SCHEMA = "host string, family long, shape long, smallest long, wrapper string"
_NUM_SALTS = 32
_MAX_BUFFERED_TERMS = 100_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per ``host`` and ``family`` and return them as a materialized table.

    Each row has the ``wrapper`` as JSON and as a ``pattern``. A family lists the ``shapes`` of its
    pages, except family 0, which is the default for the host's remaining shapes. Shapes are aligned
    in a fixed order, so the result does not depend on the partitioning. Pages without a host or
    without text are ignored.
    """

    def add_patterns(records: Iterator[tuple]) -> Iterator[tuple]:
        for host, family, wrapper in records:
            yield host, family, wrapper, Term.loads(wrapper).pattern()

    with stored_steps(pages.sparkSession) as store_result:
        pages_with_host = _with_hosts(pages).filter("host != ''").select("host", "html")
        shapes = map_records(
            pages_with_host, _merge_pages_by_shape, _PARTIAL_WRAPPER_SCHEMA
        )
        salted_families = store(
            map_records(
                _partition_by_host_and_salt(shapes),
                _cluster_into_families,
                _FAMILY_SCHEMA,
            )
        )
        partial_wrappers = salted_families.filter("shape IS NULL")
        partial_wrappers = partial_wrappers.selectExpr(
            "host", "0L AS salt", "family AS shape", "smallest", "wrapper"
        )
        host_families = store(
            map_records(
                _partition_by_host_and_salt(partial_wrappers),
                _cluster_into_families,
                _FAMILY_SCHEMA,
            )
        )

        extra_families = host_families.filter("family > 0").selectExpr(
            "host", "family", "shape AS part"
        )
        members = salted_families.filter("shape IS NOT NULL").selectExpr(
            "host", "family AS part", "shape"
        )
        members = members.join(extra_families, ["host", "part"]).groupBy(
            "host", "family"
        )
        members = members.agg(F.sort_array(F.collect_list("shape")).alias("shapes"))
        wrappers = host_families.filter("shape IS NULL").select(
            "host", "family", "wrapper"
        )
        schema = "host string, family long, wrapper string, pattern string"
        wrappers = map_records(wrappers, add_patterns, schema)
        return store_result(wrappers.join(members, ["host", "family"], "left"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text`` (empty if there is none).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined by a blank line. Null or malformed HTML is parsed on a best-effort basis.

    Wrappers are inferred from ``pages`` unless provided. A page whose host has no wrapper, or whose
    URL is null, is extracted using only its own structure.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    df = _with_families(_with_hosts(pages), wrappers)
    join_keys = ["host", "family"]
    df = join_lookup(df, wrappers.select(*join_keys, "wrapper"), join_keys, "left")
    df = df.select("page_id", "url", "html", "wrapper")
    return map_records(df, _extract_page_texts, "page_id long, url string, text string")


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    sanitized = pages.select(F.col("page_id").cast("long"), url, sanitize_text("html"))
    return spread(sanitized).withColumn("host", url_host(F.col("url")))


def _with_families(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the ``family`` column, parsing only the pages of hosts with multiple families."""
    extra_families = wrappers.filter("family > 0")
    if extra_families.isEmpty():
        return pages.selectExpr("*", "0L AS family")

    def add_shape_hashes(records: Iterator[tuple]) -> Iterator[tuple]:
        for host, page_id, url, html, is_multi_family in records:
            shape = (
                _shape_hash(build_page_expression(parse_html(html)))
                if is_multi_family
                else -1
            )
            yield host, page_id, url, html, shape

    multi_family_hosts = extra_families.selectExpr(
        "host", "true AS has_several"
    ).distinct()
    pages = join_lookup(pages, multi_family_hosts, ["host"], "left")
    pages = pages.select("host", "page_id", "url", "html", "has_several")
    schema = "host string, page_id long, url string, html string, shape long"
    members = extra_families.selectExpr("host", "explode(shapes) AS shape", "family")
    pages = join_lookup(
        map_records(pages, add_shape_hashes, schema), members, ["host", "shape"], "left"
    )
    return pages.fillna({"family": 0})


def _shape_hash(expression: Term) -> int:
    return xxhash.xxh3_64_intdigest(expression.shape().encode()) >> 1


def _merge_pages_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Pre-aggregate page expressions by host and shape, using a bounded buffer."""
    buffer, buffer_size = {}, 0

    def flush() -> Iterator[tuple]:
        while buffer:
            (host, shape), expression = buffer.popitem()
            yield host, shape % _NUM_SALTS, shape, len(
                expression.walk()
            ), expression.dumps()

    for host, html in pages:
        expression = build_page_expression(parse_html(html))
        terms = expression.walk()
        if not expression.children:
            continue
        for term in terms:
            term.sources = []
        key = host, _shape_hash(expression)
        if key in buffer:
            generalise(buffer[key], expression)
            continue
        buffer[key] = expression
        buffer_size += sum(
            len(term.slot.constants) if term.slot else 1 for term in terms
        )
        if buffer_size > _MAX_BUFFERED_TERMS:
            yield from flush()
            buffer_size = 0
    yield from flush()


def _partition_by_host_and_salt(df: DataFrame) -> DataFrame:
    return df.repartition("host", "salt").sortWithinPartitions("host", "salt", "shape")


@dataclass(slots=True)
class _TemplateFamily:
    """A wrapper with its labels, its term count and the term count of its smallest page."""

    wrapper: Term
    labels: set[str]
    size: int
    smallest: int

    @classmethod
    def of(cls, wrapper: Term, min_page_size: int) -> _TemplateFamily:
        terms = wrapper.walk()
        return cls(wrapper, {term.label for term in terms}, len(terms), min_page_size)

    def likeness(self, other: _TemplateFamily) -> tuple[bool, int]:
        """Return whether a merge could fit the size limit, and the number of shared labels."""
        n_shared = len(self.labels & other.labels)
        min_merged_size = (
            max(self.size + len(other.labels), other.size + len(self.labels)) - n_shared
        )
        return min_merged_size <= self._room(other), n_shared

    def merged(self, other: _TemplateFamily) -> _TemplateFamily | None:
        """Return the merged family. If it is too large, return None and leave both unchanged."""
        if self.size + other.size <= self._room(other):
            generalise(wrapper := self.wrapper, other.wrapper)
        else:
            generalise(
                wrapper := _copy_wrapper(self.wrapper), _copy_wrapper(other.wrapper)
            )
        family = _TemplateFamily.of(wrapper, min(self.smallest, other.smallest))
        return family if family.size <= self._room(other) else None

    def share_slots(self, other: _TemplateFamily) -> None:
        """Update both families with the combined statistics of the slots they have in common."""
        generalise(
            combined := _copy_wrapper(self.wrapper), _copy_wrapper(other.wrapper)
        )
        for family in (self, other):
            match_wrapper(family.wrapper, combined)
            family.wrapper = _copy_wrapper(family.wrapper)

    def _room(self, other: _TemplateFamily) -> int:
        return max(MAX_WRAPPER_TERMS, 2 * min(self.smallest, other.smallest))


def _cluster_into_families(records: Iterator[tuple]) -> Iterator[tuple]:
    """Cluster a sorted stream of expressions into template families per host and salt.

    Emits one row per shape with its family id, and one row per family with a null shape and its
    wrapper. When the buffer is full, the least recently updated family is flushed.
    """
    for (host, salt), group in groupby(records, lambda record: record[:2]):
        families: dict[int, _TemplateFamily] = {}
        family_ids = count(salt, _NUM_SALTS)
        for shape, shape_records in groupby(group, lambda record: record[2]):
            yield host, _assign_family(
                families, _merge_partial_wrappers(shape_records), family_ids
            ), shape, None, None
            while (
                len(families) > 2
                and sum(family.size for family in families.values())
                > _MAX_BUFFERED_TERMS
            ):
                yield _flush_oldest_family(host, families)
        while families:
            yield _flush_oldest_family(host, families)


def _assign_family(
    families: dict[int, _TemplateFamily],
    layout: _TemplateFamily,
    family_ids: Iterator[int],
) -> int:
    """Assign a layout to a family and return the family id.

    Tries the most similar family, then the most recently updated one, before creating a new one.
    """
    if families:
        nearest_id = max(
            reversed(families),
            key=lambda family_id: families[family_id].likeness(layout),
        )
        for family_id in dict.fromkeys((nearest_id, next(reversed(families)))):
            if merged := families[family_id].merged(layout):
                del families[family_id]
                families[family_id] = merged
                return family_id
        families[nearest_id].share_slots(layout)
    families[family_id := next(family_ids)] = layout
    return family_id


def _flush_oldest_family(host: str, families: dict[int, _TemplateFamily]) -> tuple:
    family = families.pop(family_id := next(iter(families)))
    return host, family_id, None, family.smallest, family.wrapper.dumps()


def _merge_partial_wrappers(records: Iterator[tuple]) -> _TemplateFamily:
    *_, min_page_size, wrapper_json = next(records)
    merged = Term.loads(wrapper_json)
    for record in records:
        generalise(merged, Term.loads(record[-1]))
    return _TemplateFamily.of(merged, min_page_size)


def _copy_wrapper(wrapper: Term) -> Term:
    return Term.loads(wrapper.dumps())


def _extract_page_texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    load_wrapper = lru_cache(maxsize=128)(Term.loads)
    for page_id, url, html, wrapper in pages:
        page = build_page_expression(parse_html(html))
        if wrapper:
            match_wrapper(page, load_wrapper(wrapper))
        yield page_id, url, extract_article_text(page)
