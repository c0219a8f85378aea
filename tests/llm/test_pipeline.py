"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ridgepole.runtime import materialize, small_table
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
)

LANGUAGES = ["en", "en", *SYLLABLES]
CLEAN_DOCUMENTS = [
    (i, generate_text(i, 150, LANGUAGES[i % 5]), LANGUAGES[i % 5], f"s{i % 3}")
    for i in range(400)
]


def write_labels(spark, data_dir, rows) -> None:
    small_table(spark, rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    expected_drops = {
        "language_id": [(501, "1234 5678"), (502, "жил был кот учёный " * 20)],
        "exact_dedup": [
            (503, CLEAN_DOCUMENTS[7][1]),
            (504, CLEAN_DOCUMENTS[8][1].replace(" ", "", 3)),
        ],
        "jaccard_join": [
            (505, replace_words(CLEAN_DOCUMENTS[9][1], 2, 0)),
            (506, CLEAN_DOCUMENTS[10][1].upper()),
        ],
    }
    docs = documents(
        spark,
        CLEAN_DOCUMENTS
        + edge_case_rows()
        + [row for rows in expected_drops.values() for row in rows],
    )
    edge_case_labels = [(None, 0), (1, None), (2, 1)]
    write_labels(spark, tmp_path, [(i, 1) for i in range(0, 400, 2)] + edge_case_labels)

    input_dtypes, ids_by_stage = docs.dtypes, {}
    previous_ids = set(to_multiset(docs, "doc_id"))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = set(to_multiset(docs, "doc_id"))
        dropped = {
            doc_id
            for (doc_id,) in previous_ids - ids_by_stage[name]
            if doc_id in range(1_000)
        }
        if name != "mixing":
            assert dropped == {doc_id for doc_id, _ in expected_drops.get(name, [])}
        previous_ids = ids_by_stage[name]
    assert 100 < len(ids_by_stage["mixing"]) < len(ids_by_stage["jaccard_join"])


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "nothing left"])
def test_output_is_empty_when_no_documents_remain(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed.columns and packed.isEmpty()
