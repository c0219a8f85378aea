"""Tests that streaming output is independent of arrival order, batching and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridgepole.queries import streams_sql
from ridgepole.runtime import temporary_path
from ridgepole.sources import files
from ridgepole.sources.tables import read_table
from ridgepole.streaming.ingest import stream_uploads
from ridgepole.streaming.monitoring import stream_accuracy, stream_gaps, stream_unseen
from ridgepole.streaming.streams import StreamOptions
from ridgepole.streaming.valuation import stream_scores, stream_valuations
from tests.comparing import assert_same_rows, run_sql

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def write_to_inbox(data_dir: str, inbox: Path, table: str, parts: list[int]) -> str:
    """Write parts of a three-way table split to the inbox (uploads by file, others at random)."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    part_ids = np.random.default_rng(len(arrow_table)).integers(
        3, size=len(arrow_table)
    )
    if table == "listing_files":
        part_ids = arrow_table["file_id"].to_numpy() % 3
    (inbox / table).mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            arrow_table.filter(part_ids == part), inbox / table / f"{part}.parquet"
        )
    return str(inbox / table)


def run_with_restart(
    spark, job, data_dir: str, work_dir: Path, tables: list[str], *bundle_args: str
):
    """Run a job on a third of its input, delete its checkpoint commits, then restart with the rest."""
    for parts in ([0], [1, 2]):
        paths = [write_to_inbox(data_dir, work_dir, table, parts) for table in tables]
        for commit_file in work_dir.glob("out/progress/commits/*"):
            commit_file.unlink()
        result_df = job(
            spark,
            *paths,
            *bundle_args[:1],
            str(work_dir / "out"),
            *bundle_args[1:],
            pace=ONE_FILE_PER_BATCH,
        )
    return result_df


def assert_matches_sql(df, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert_same_rows(df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(stream_scores, streams_sql.STREAM_SCORE_LISTINGS, id="scores"),
        pytest.param(stream_unseen, streams_sql.STREAM_UNSEEN_LEVELS, id="unseen"),
    ],
)
def test_listing_streams_match_sql(spark, awkward_dir, tmp_path, job, statement):
    df = run_with_restart(
        spark, job, awkward_dir, tmp_path, ["listings"], awkward_dir, "booster"
    )
    assert_matches_sql(df, statement, awkward_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(stream_accuracy, streams_sql.STREAM_DAILY_ACCURACY, id="accuracy"),
        pytest.param(stream_gaps, streams_sql.STREAM_MODEL_GAPS, id="gaps"),
    ],
)
def test_score_streams_match_sql(spark, awkward_dir, tmp_path, job, statement):
    df = run_with_restart(spark, job, awkward_dir, tmp_path, ["scores_a", "scores_b"])
    assert_matches_sql(df, statement, awkward_dir)


def test_valuation_stream_upserts_and_quarantines_null_keys(
    spark, awkward_dir, tmp_path
):
    bundle_args = awkward_dir, "booster"
    df = run_with_restart(
        spark, stream_valuations, awkward_dir, tmp_path, ["listings"], *bundle_args
    )
    assert_matches_sql(df, streams_sql.STREAM_UPSERT_VALUATIONS, awkward_dir)
    quarantine_df = read_table(spark, f"{tmp_path}/out/quarantine")
    assert_matches_sql(
        quarantine_df, "FROM listings WHERE order_id IS NULL", awkward_dir
    )


def test_uploads_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    audit_df = run_with_restart(
        spark, stream_uploads, awkward_dir, tmp_path, ["listing_files"]
    )
    assert_matches_sql(audit_df, streams_sql.STREAM_INGEST_LISTING_FILES, awkward_dir)
    totals_df = audit_df.selectExpr(
        "sum(accepted_lines)", "sum(wrong_width_lines + bad_number_lines)"
    )
    output_dfs = (
        read_table(spark, f"{tmp_path}/out/{name}") for name in ("houses", "quarantine")
    )
    row_counts = (df.count() for df in output_dfs)
    assert tuple(row_counts) == totals_df.first()


def test_upload_stream_cleans_up_temporary_tables(spark, small_dir, tmp_path):
    lines = pq.read_table(f"{small_dir}/listing_files.parquet").slice(0, 3)
    (tmp_path / "inbox").mkdir()
    for batch_no in range(10):
        pq.write_table(lines, tmp_path / "inbox" / f"{batch_no}.parquet")
    temp_glob = temporary_path(spark, "rows").rpartition("-")[0] + "-*"
    paths_before = files.glob_paths(spark, temp_glob)
    stream_uploads(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/out", pace=ONE_FILE_PER_BATCH
    )
    assert len(list(tmp_path.glob("out/houses/batch_no=*"))) == 10
    assert files.glob_paths(spark, temp_glob) == paths_before


def test_salted_stream_join_distributes_skewed_key_across_tasks(spark, tmp_path):
    path = f"{tmp_path}/scores"
    scored_at_expr = "timestamp_ntz'2011-01-01' AS scored_at"
    df = spark.range(40).selectExpr(
        "1L AS order_id", scored_at_expr, "double(id) AS estimate"
    )
    df.write.parquet(path)
    gaps_df = stream_gaps(
        spark, path, path, f"{tmp_path}/out", StreamOptions(state_partitions=5)
    )
    row_counts = [
        row["count"] for row in gaps_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(row_counts) == 1_600 and len(row_counts) > 1
    assert len(list(tmp_path.glob("out/progress/state/0/[0-9]*"))) == 5
    with pytest.raises(ValueError, match="started with 4 salts"):
        stream_gaps(spark, path, path, f"{tmp_path}/out", salts=2)


def test_empty_inbox_returns_none(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert stream_uploads(spark, f"{tmp_path}/inbox", f"{tmp_path}/out") is None


def test_stream_fails_fast_when_bundle_is_missing(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model bundle"):
        stream_scores(
            spark,
            f"{small_dir}/listings.parquet",
            f"{tmp_path}/none",
            f"{tmp_path}/out",
        )
    assert not list(tmp_path.iterdir())
