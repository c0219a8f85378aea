"""Sample documents for the tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from ridgepole.runtime import small_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, to test for name collisions.
CLASHING_NAMES = (
    "row_key",
    "kept",
    "key",
    "node",
    "home",
    "score",
    "copies",
    "document",
    "length",
    "host",
    "place",
    "size",
    "domain",
    "n_words",
    "rule",
    "verdict",
    "wrapper",
    "odd.name",
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ein ver ä ü tz pf ie".split(),
    "fr": "eau é è oi que aux ç ment ou elle".split(),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two",
    "12 34 !!",
    "a\u00a0b \u2003 c\u0085d\x00e\x1f",
    "É e\u0301 İ \U0001f3e0 \U00020000",
    "x" * 70_000,
    "ab " * 30_000,
    "\n\nend\n",
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed}:{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == num_words - 1) for i, word in enumerate(words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, long texts, ties, and duplicate rows and IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, 1_000_000))
    dup_text = generate_text("twice", 70)
    null_id_text = generate_text("nameless", 70)
    return rows + [
        (2_000_000, dup_text),
        (2_000_000, dup_text),
        (2_000_000, generate_text("other", 70)),
        (2_000_001, dup_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, dup_text),
        (None, None),
        (-(2**63), "least"),
    ]


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3):
    """Build a documents DataFrame with clashing columns; ``lang`` and ``source`` default to null."""
    df = small_table(spark, ((*row, None, None)[:4] for row in rows), DOCUMENT_SCHEMA)
    return with_clashing_columns(df.repartition(num_partitions))


def with_clashing_columns(df):
    """Add a constant column for each name in ``CLASHING_NAMES``."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace. This is the reference tokenizer for the tests."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(df, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
