"""Tests for line filters and document quality metrics, using hand-checked examples."""

from __future__ import annotations

from collections import Counter

from ridgepole.llm.quality import QualityRules, clean_lines
from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

BODY = generate_text("body", 80)


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {i + j for i, t in enumerate(trigrams) if counts[t] > 1 for j in range(3)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    texts = [
        "a b c\na b c\n \n \nd a\nb c",
        "x x x x",
        "<é> & \U0001f3e0|",
        "a\r\na\na",
    ]
    texts += [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}",
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = clean_lines(documents(spark, rows))
    assert to_multiset(result, "doc_id", *columns) == Counter(
        (i, *compute_base_metrics(text)) for i, text in rows
    )
    assert result.where("base_failed AND kept").isEmpty()


def test_failing_lines_are_removed_and_counted_under_first_matching_rule(spark):
    lines = {
        "Home | News | About us": False,
        "Read more »": False,
        BODY: True,
        "": True,
        "She said: “It is 5% of $3.”": True,
        "© 2020 Made-up Ltd. All rights reserved.": False,
        "no sentence ends here": False,
        "BUY!! NOW!! CHEAP!!": False,
        f"{generate_text('long', 40)} Click here.": True,
    }
    row = clean_lines(documents(spark, [(1, "\n".join([*lines, BODY]))])).first()
    assert row.clean_text == "\n".join(
        line for line, should_keep in lines.items() if should_keep
    )
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 2)
    assert row.lost_chars == row.word_chars - len("".join(split_words(row.clean_text)))


def test_rejects_document_exceeding_max_lost_percent(spark):
    body_chars = len(BODY.replace(" ", ""))
    docs = documents(
        spark, [(extra, f"{BODY}\n{'x' * (body_chars + extra)}") for extra in (0, 1)]
    )
    result = clean_lines(docs, QualityRules(max_lost_percent=50))
    assert set(to_multiset(result.where("NOT base_failed"), "doc_id", "kept")) == {
        (0, True),
        (1, False),
    }


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    result = clean_lines(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    labelled_df = result.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = (
        labelled_df.where("n_words >= 50").toPandas().groupby("quality").kept.mean()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.15


def test_handles_empty_input(spark):
    assert clean_lines(documents(spark, [])).count() == 0
