"""Tests for multi-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ridgepole.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    def get_sliding_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in (
            get_sliding_windows(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(get_sliding_windows(words)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(start, start + width))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            kept_text,
        ] += 1
    return results


def to_comparable_rows(df) -> Counter:
    return Counter(
        (
            *row[:3],
            frozenset(
                pos for span in row.removed for pos in range(span.start, span.end)
            ),
            row.kept_text.replace("\n", " "),
        )
        for row in df.collect()
    )


def test_matches_brute_force_for_passages_near_window_length(spark):
    rows = edge_case_rows() + [(999_999, "ab " * 51), (500, generate_text("base", 400))]
    rows += [
        (500 + i, replace_words(generate_text("base", 400), i, i)) for i in range(1, 12)
    ]
    for i in range(90):
        passage = generate_text("passage", 200).split()[i % 7 :][: 47 + i % 6]
        rows.append(
            (
                i,
                f"{generate_text(i, i % 4 * 9)} {' '.join(passage)}\n{generate_text(-i - 1, i % 3 * 20)}",
            )
        )
    assert to_comparable_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == brute_force_dedup(rows, 50)


@pytest.mark.parametrize(("window", "anchor"), [(9, 1), (8, 3), (6, 20)])
def test_matches_brute_force_on_repetitive_texts(spark, window, anchor):
    rng = random.Random(window)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(30)))) for i in range(60)]
    result = remove_repeated_passages(documents(spark, rows), window, anchor)
    assert to_comparable_rows(result) == brute_force_dedup(rows, window)


def test_deduplicated_text_preserves_line_breaks(spark):
    docs = documents(spark, [(1, "x y z"), (2, " a  b\r\nc x\ny z\td\n")])
    result = remove_repeated_passages(docs, 3).orderBy("doc_id")
    assert [row.kept_text for row in result.collect()] == ["x y z", "a b\nc\nd"]


def test_texts_are_shuffled_once_for_all_levels(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    documents(spark, [(1, "a")]).write.parquet(f"{tmp_path}/docs")
    result = remove_repeated_passages(session.read.parquet(f"{tmp_path}/docs"))
    plan = session._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput.*text#.*\nArguments: hashpartitioning", plan
            )
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
