"""Quality filtering: remove non-prose lines, then flag documents by how much text was removed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgepole.llm.batches import (
    counts_to_offsets,
    to_list_array,
    map_batches,
    run_sums,
)
from ridgepole.llm.documents import select_texts
from ridgepole.llm.words import (
    Words,
    covered_spans,
    salt_hashes_by_text,
    window_hashes,
    window_starts,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

# RE2 patterns for sentence or lead-in endings, menu separators, standalone menu items, and legal
# or site boilerplate.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[:;]\s*$|[。！？।؟]"""
MENU_SEPARATOR = r"\||\s[>›·•/]\s|\s»\s"
MENU_ITEM = (
    r"(?i)^[^\pL\pN]*(home|menu|search|next( page)?|previous( page)?|back to top|read more|share"
    r"|skip to (main )?content|(log|sign) ?(in|out|up)|contact( us)?|about( us)?)[^\pL\pN]*$"
)
BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|©|copyright (\(c\) )?\d{4}|(licensed|released) under|privacy policy"
    r"|terms of (use|service)|cookie policy|uses? (of )?cookies|enable javascript|lorem ipsum"
    r"|subscribe to our|click here"
)

_RESULT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, lost_chars long, "
    "n_navigation_lines long, n_boilerplate_lines long, n_punctuation_lines long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    # A line is noise if its symbols and exclamation marks reach this count and exceed this share.
    min_noise_marks: int = 4
    max_noise_percent: int = 15
    # A line with multiple separators is a menu if it has at most this many words per separator.
    max_menu_item_words: int = 4
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_notice_words: int = 30


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines from each document and flag whether to keep the document.

    Lines are removed as navigation (a menu or standalone menu item), boilerplate (a short notice
    or a duplicate of an earlier line) or bad punctuation (no sentence ending, or noise). Each is
    counted under the first matching category. Blank lines are preserved in ``clean_text``.

    Metrics on the input text are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags short or repetitive documents, including null and empty ones. The rest
    are ``kept`` unless too large a share of their word characters was removed (``lost_chars``).
    """
    return map_batches(
        select_texts(docs), partial(_apply_quality_rules, rules), _RESULT_SCHEMA
    )


def _apply_quality_rules(rules: QualityRules, ids: pa.Array, texts: pa.Array) -> list:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    line_bounds = counts_to_offsets(doc_lines.value_lengths().to_numpy())
    sum_by_doc = partial(run_sums, bounds=line_bounds)
    words = Words(lines)
    continuation_bytes = pc.subtract(
        pc.binary_length(lines), pc.utf8_length(lines)
    ).to_numpy()
    n_chars = run_sums(words.ends - words.starts, words.bounds) - continuation_bytes
    n_symbols = _count_bytes(words, SYMBOLS)
    is_duplicate = _flag_duplicate_lines(lines, line_bounds) & (words.counts > 0)

    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators > 1) & (
        words.counts <= (rules.max_menu_item_words + 1) * n_separators
    )
    is_short = words.counts <= rules.max_notice_words
    n_marks = n_symbols + _count_bytes(words, "!")
    is_noise = (n_marks >= rules.min_noise_marks) & (
        100 * n_marks > rules.max_noise_percent * n_chars
    )
    failure_masks = (
        is_menu | _match_lines(lines, MENU_ITEM, is_short),
        is_duplicate | _match_lines(lines, BOILERPLATE_NOTICE, is_short),
        is_noise | ~_match_lines(lines, SENTENCE_END, ~is_noise),
    )
    is_removed = np.zeros(len(lines), bool)
    removed_counts = []
    for mask in failure_masks:
        mask = mask & ~is_removed & (words.counts > 0)
        removed_counts.append(sum_by_doc(mask))
        is_removed |= mask

    n_words = sum_by_doc(words.counts)
    word_chars = sum_by_doc(n_chars)
    lost_chars = sum_by_doc(n_chars * is_removed)
    n_repeat_words = _count_repeated_words(words.hashes, words.bounds[line_bounds])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    passes_filters = ~base_failed & (
        100 * lost_chars <= rules.max_lost_percent * word_chars
    )
    retained_lines = to_list_array(
        lines.filter(~is_removed), counts_to_offsets(sum_by_doc(~is_removed))
    )
    metrics = [
        n_words,
        word_chars,
        sum_by_doc(n_symbols),
        sum_by_doc(is_duplicate),
        n_repeat_words,
    ]
    clean_text = pc.binary_join(retained_lines, pa.scalar("\n", lines.type))
    return [
        ids,
        *metrics,
        base_failed,
        passes_filters,
        lost_chars,
        *removed_counts,
        clean_text,
    ]


def _match_lines(lines: pa.Array, pattern: str, mask: np.ndarray) -> np.ndarray:
    matches = np.zeros(len(lines), bool)
    matches[mask] = pc.match_substring_regex(lines.filter(mask), pattern).to_numpy(
        False
    )
    return matches


def _count_bytes(lines: Words, characters: str) -> np.ndarray:
    is_match = np.logical_or.reduce(
        [lines.data == byte for byte in characters.encode()]
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), lines.byte_bounds))


def _flag_duplicate_lines(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of lines that duplicate an earlier line in the same document."""
    doc_idx = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return pd.Index(
        doc_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count each document's words that are covered by an n-gram repeated within that document."""
    starts, doc_idx = window_starts(bounds, REPEAT_WINDOW)
    ngram_hashes = salt_hashes_by_text(
        window_hashes(hashes, REPEAT_WINDOW)[starts], doc_idx
    )
    span_starts, span_ends = covered_spans(
        starts[pd.Series(ngram_hashes).duplicated(keep=False)], REPEAT_WINDOW
    )
    return run_sums(span_ends - span_starts, np.searchsorted(span_starts, bounds))
