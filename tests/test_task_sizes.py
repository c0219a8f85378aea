"""Tests that the data volume per task stays bounded as tables grow."""

from __future__ import annotations

from ridgepole import runtime
from ridgepole.sources import csv_files


def test_partition_count_scales_with_table_size(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(0, num_rows * cores, 1, 1) for num_rows in (1_000, 2**20)
    )
    assert runtime.spread(small_df).rdd.getNumPartitions() == cores
    assert runtime.estimate_shuffle_partitions(large_df) == 2 * cores
    assert (
        runtime.spread(large_df.filter("id < 100")).rdd.getNumPartitions() == 2 * cores
    )


def test_write_csv_limits_rows_per_file_by_column_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_FIELDS_PER_FILE", 100)
    df = spark.range(0, 50, 1, 1).selectExpr(*(f"id + {n} AS c{n}" for n in range(10)))
    csv_files.write_csv(df, path := tmp_path / "out")
    assert len(list(path.glob("*.csv"))) == 5
    assert (
        sorted(csv_files.read_literal_csv(spark, path, df.schema).collect())
        == df.collect()
    )
