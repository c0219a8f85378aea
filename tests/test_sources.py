"""Tests for reading and writing CSV files, versioned tables and model bundles."""

from __future__ import annotations

import shutil
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.housing.columns import DEFAULT_CATALOG
from ridgepole.models.linear import LinearModel
from ridgepole.operators.schema import conform_to_schema
from ridgepole.operators.scoring import estimate
from ridgepole.plans.ingest import run_ingest, run_merge
from ridgepole.runtime import small_table
from ridgepole.sources import bundles, csv_files, versions
from ridgepole.sources.bundles import load_bundle, save_bundle
from ridgepole.sources.tables import (
    load_table,
    read_houses,
    read_optional,
    read_table,
    write_table,
)
from tests.comparing import assert_same_rows
from tests.samples import EDGE_CASE_STRINGS, houses


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text(' ,"\\\r\n\t\0#aN\u00e9\ufeff\u2028'), min_size=30, max_size=60)
)
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, texts):
    texts = [None, *EDGE_CASE_STRINGS, *texts]
    rows = [(text, i, texts[-i]) for i, text in enumerate(texts)] + [(None, None, None)]
    df = small_table(spark, rows, "first string, number bigint, last string").coalesce(
        2
    )
    path = f"{tmp_path_factory.getbasetemp()}/new/csv"
    headers = {"first": "1st, Text"}
    csv_files.write_csv(df, path, headers)
    loaded_df = csv_files.read_literal_csv(spark, path, df.schema, headers)
    assert_same_rows(loaded_df.toArrow(), df.toArrow())


def test_raw_csv_parses_missing_value_markers_as_null(spark, tmp_path):
    path = tmp_path / "houses.csv"
    header = "Fence,Order,Lot Area,Sale Type,Score,Blank"
    path.write_text(f"{header}\nNone,1,90.0,WD ,1.5,\nx,2,NA,,2,n/a\n")
    inferred_df = csv_files.read_inferred_csv(spark, str(path))
    expected_dtypes = ["string", "bigint", "double", "string", "double", "string"]
    assert [dtype for _, dtype in inferred_df.dtypes] == expected_dtypes
    assert inferred_df.collect() == [
        (None, 1, 90, "WD ", 1.5, None),
        ("x", 2, None, None, 2, None),
    ]
    typed_df = read_houses(spark, str(path))
    assert typed_df.columns == ["order_id", "lot_area", "fence", "sale_type"]
    assert typed_df.collect() == [(1, 90, None, "WD "), (2, None, "x", None)]


def test_raw_csv_supports_multiline_values(spark, tmp_path):
    (tmp_path / "houses.csv").write_text('Order,Misc Feature\n1,"a ""b""\nc"\n2,d\n')
    assert read_houses(spark, f"{tmp_path}/houses.csv").collect() == [
        (1, 'a "b"\nc'),
        (2, "d"),
    ]


def test_read_houses_casts_parquet_columns_to_declared_types(spark, tmp_path):
    rows = [(1, 70.0, 0.5), (2, float("nan"), 0.5)]
    write_table(
        small_table(spark, rows, "order_id int, lot_area double, x double"),
        str(tmp_path),
    )
    df = read_houses(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "bigint", "double"]
    assert sorted(df.collect()) == [(1, 70, 0.5), (2, None, 0.5)]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = ["" if i % 50 == 7 else f"line {i}" for i in range(1, 2_001)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    (tmp_path / "short.csv").write_text("only\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    lines_df = csv_files.read_csv_lines(session, str(tmp_path))
    assert sorted(lines_df.select("file_name", "line_no", "line_text").collect()) == [
        *(("long.csv", line_no, text) for line_no, text in enumerate(lines, 1)),
        ("short.csv", 1, "only"),
    ]


def test_ingest_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\ufeffOrder,Lot Area\n1,500\n\n2,big\n3\n", "utf-8"
    )
    (tmp_path / "in" / "b.csv").write_text("Lot Area,Note,Order\nN/A,x,4\n")
    accepted_df = run_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert accepted_df.columns[2:] == list(DEFAULT_CATALOG.headers)
    assert sorted(accepted_df.select("order_id", "lot_area").collect()) == [
        (1, 500),
        (4, None),
    ]
    quarantine_df = read_table(spark, f"{tmp_path}/out/quarantine").drop("file_id")
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", 4, "2,big", "bad_number"),
        ("a.csv", 5, "3", "wrong_width"),
    ]


def test_missing_tables_and_columns(spark, tmp_path):
    assert read_optional(spark, f"{tmp_path}/none") is None
    with pytest.raises(FileNotFoundError, match="No table"):
        read_table(spark, f"{tmp_path}/none")
    df = houses(spark, {})
    assert (
        conform_to_schema(df.select(*reversed(df.columns)), df.schema).columns
        == df.columns
    )
    with pytest.raises(ValueError, match="missing: fence"):
        conform_to_schema(df.drop("fence"), df.schema)


def test_writers_overwrite_tables_but_not_unrelated_files(spark, tmp_path):
    for num_rows in (3, 2):
        assert (
            write_table(spark.range(num_rows), f"{tmp_path}/table").count() == num_rows
        )
    unrelated_file = tmp_path / "table" / "parties.txt"
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file.parent, unrelated_file):
        for write in (write_table, csv_files.write_csv):
            with pytest.raises(FileExistsError):
                write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"


def test_upserts_survive_compaction_and_failed_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 2)
    path = str(tmp_path)
    for updates in ([(1, 5), (2, 1)], [(1, 3)], [(2, 2)], [(3, 1), (1, 4)]):
        versions.upsert(
            small_table(spark, updates, "key int, age int"), path, ["key"], ["age"]
        )
    with pytest.raises(Exception, match="stopped"):
        versions.commit_snapshot(
            spark.range(1).filter("raise_error('stopped') IS NULL"), path
        )
    assert len(versions.live_versions(spark, path)) == 2
    current_df = versions.read_upserted(spark, path, ["key"], ["age"])
    assert sorted(current_df.collect()) == [(1, 5), (2, 2), (3, 1)]


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    sales = f"{awkward_dir}/house_sales.parquet"
    listings = f"{awkward_dir}/listings.parquet"
    single_batch_df = run_merge(spark, sales, listings, f"{tmp_path}/at-once")
    for part in (0, 1):
        spark.read.parquet(listings).filter(
            f"submission_id % 2 = {part}"
        ).write.parquet(f"{tmp_path}/part-{part}")
    for part in (1, 0, 1):
        incremental_df = run_merge(
            spark, sales, f"{tmp_path}/part-{part}", f"{tmp_path}/stepwise"
        )
    assert_same_rows(incremental_df.toArrow(), single_batch_df.toArrow())
    null_key_df = spark.read.parquet(listings).filter(
        "order_id IS NULL AND sale_price > 0"
    )
    dedup_args = ["submission_id"], ["received_at"]
    quarantine_df = versions.read_upserted(
        spark, f"{tmp_path}/stepwise/quarantine", *dedup_args
    )
    assert_same_rows(quarantine_df.toArrow(), null_key_df.distinct().toArrow())


def test_merging_one_listing_writes_one_row(spark, small_dir, tmp_path):
    sold_df = load_table(spark, small_dir, "listings").filter(
        "order_id > 0 AND sale_price > 0"
    )
    row_counts = []
    for num_listings in (0, 1):
        write_table(sold_df.limit(num_listings), f"{tmp_path}/sold")
        run_merge(
            spark, f"{small_dir}/house_sales.parquet", f"{tmp_path}/sold", str(tmp_path)
        )
        row_counts.append(spark.read.parquet(f"{tmp_path}/sales/*").count())
    assert row_counts == [1_000, 1_001]


def test_cleanup_only_removes_expired_versions_from_current_app(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "CHANGES_PER_SNAPSHOT", 1)
    other_app_snapshot = tmp_path / "0000000001-snapshot"
    spark.sql("SELECT int(NULL) AS key, 0 AS age").write.parquet(
        str(other_app_snapshot)
    )
    (other_app_snapshot / "_COMMITTED").touch()
    for age in range(1, 4):
        update_df = spark.sql(f"SELECT int(NULL) AS key, {age} AS age")
        versions.upsert(update_df, str(tmp_path), ["key"], ["age"])
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [1, 5, 6, 7]
    assert versions.expired_versions(spark, str(tmp_path)) == [str(other_app_snapshot)]
    assert versions.read_upserted(spark, str(tmp_path), ["key"], ["age"]).collect() == [
        (None, 3)
    ]


def test_save_bundle_overwrites_previous_and_preserves_predictions(
    spark, small_dir, tmp_path
):
    forest = load_bundle(spark, small_dir, "forest")
    weights, means = np.random.default_rng(0).normal(
        size=(2, len(forest.encoder.features))
    )
    linear = replace(
        forest,
        name="linear",
        interval_kind="none",
        submodels={"point": LinearModel(weights, means, 12.0)},
        metadata={"seed": 42},
    )
    listings_df = load_table(spark, small_dir, "listings")
    for bundle in (forest, linear):
        save_bundle(spark, bundle, str(tmp_path))
        loaded = load_bundle(spark, str(tmp_path))
        assert (loaded.name, loaded.metadata) == (bundle.name, bundle.metadata)
        assert (
            estimate(listings_df, loaded).collect()
            == estimate(listings_df, bundle).collect()
        )


def test_missing_and_incomplete_bundles_raise_descriptive_errors(
    spark, small_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No model bundle"):
        load_bundle(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No model bundle other"):
        load_bundle(spark, small_dir, "other")
    with pytest.raises(ValueError, match="Name one of"):
        load_bundle(spark, small_dir)

    bundle = load_bundle(spark, small_dir, "compact")
    with pytest.raises(ValueError, match="lacks lower, upper"):
        replace(bundle, interval_kind="quantile_models")
    shutil.copy(f"{small_dir}/model_bundles.parquet", tmp_path)
    with pytest.raises(ValueError, match="no tree table"):
        load_bundle(spark, str(tmp_path))


def test_interrupted_save_preserves_previous_bundle(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    previous_bundle = load_bundle(spark, small_dir, "compact")
    save_bundle(spark, previous_bundle, str(tmp_path))
    monkeypatch.setattr(bundles, "small_table", raise_interrupted)
    with pytest.raises(InterruptedError):
        save_bundle(spark, load_bundle(spark, small_dir, "forest"), str(tmp_path))
    loaded_model = load_bundle(spark, str(tmp_path)).submodels["point"]
    assert (loaded_model.value == previous_bundle.submodels["point"].value).all()
