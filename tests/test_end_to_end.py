"""End-to-end scoring and argument parsing tests for the CLI."""

from __future__ import annotations

import logging

import pandas as pd
import pytest

from ridgepole import cli
from ridgepole.plans.ingest import run_csv_export
from ridgepole.queries.preparation_sql import HOLDOUT_SPLIT
from ridgepole.sources.tables import read_table


def test_cli_scores_csv_export(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    run_csv_export(spark, f"{small_dir}/probe_bases.parquet", f"{tmp_path}/houses.csv")
    paths = f"{tmp_path}/houses.csv", small_dir, f"{tmp_path}/out"
    cli.main(["score", *paths, "--bundle-name=compact"])
    predictions = pd.read_parquet(tmp_path / "out" / "predictions")
    assert len(predictions) == 5 and "price_lower" not in predictions


def test_settings_are_exposed_as_cli_options():
    args = cli.build_parser().parse_args(
        ["run", "in", "out", "--candidates=4", "--no-probes"]
    )
    assert (args.candidates, args.probes, args.explanation) == (4, False, True)
