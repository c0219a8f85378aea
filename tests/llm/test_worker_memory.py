"""Tests that Python worker memory does not accumulate across pipeline steps."""

from __future__ import annotations

import weakref
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from ridgepole.llm import batches, jaccard_join
from ridgepole.llm.batches import kept_for_step, map_batches, store
from tests.llm.samples import documents, replace_words, generate_text


def make_task(monkeypatch, batch_fn):
    """Return a callable that runs one task of a new pipeline step in the current process."""
    monkeypatch.setattr(batches, "ship_package", Mock())
    run = map_batches(Mock(mapInArrow=lambda function, _: function), batch_fn, "n long")
    return lambda: list(run(iter([pa.record_batch({"n": [1, 2]})])))


def test_worker_caches_model_for_one_step_only(spark, monkeypatch):
    model_refs = []

    def load_model(size):
        model_refs.append(weakref.ref(model := np.arange(size)))
        return model

    model_task = make_task(
        monkeypatch, lambda batch: [kept_for_step(load_model, len(batch))]
    )
    model_task()
    model_task()
    assert len(model_refs) == 1 and model_refs[0]() is not None
    make_task(monkeypatch, lambda batch: [batch])()
    assert model_refs[0]() is None


def test_materialized_step_receives_long_texts_in_small_batches(spark):
    texts = spark.range(0, 2_000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = store(
        map_batches(texts, lambda batch: [[len(batch)]], "n long", 2**30)
    )
    batch_sizes = [row.n for row in batch_sizes.collect()]
    assert sum(batch_sizes) == 2_000 and max(batch_sizes) < 500


def test_pair_verification_does_not_chain_python_workers(spark, monkeypatch):
    plans = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        plans.append(pairs._jdf.queryExecution().optimizedPlan().toString())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    docs = documents(
        spark,
        [(1, generate_text(0, 300)), (2, replace_words(generate_text(0, 300), 1, 0))],
    )
    assert {
        row.component_id for row in jaccard_join.find_near_duplicates(docs).collect()
    } == {1}
    assert plans and not any("MapInArrow" in plan for plan in plans)
