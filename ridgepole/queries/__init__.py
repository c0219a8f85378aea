"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains the tables in ``ridgepole.sources.tables.SCHEMAS`` as ``<name>.parquet``,
and saved models as ``model_bundles.parquet`` and ``model_trees.parquet``. Queries that run a job
write its output to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql.py`` with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
