"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from ridgepole.plans import (
    comparison,
    end_to_end,
    explanation,
    exploration,
    ingest,
    market,
    preparation,
    probing,
    scoring,
    study,
    training,
)
from ridgepole.runtime import build_session
from ridgepole.streaming import monitoring, valuation
from ridgepole.streaming.ingest import stream_uploads

JOBS = {
    "run": end_to_end.run_all,
    "study": study.run_study,
    "ingest": ingest.run_ingest,
    "merge": ingest.run_merge,
    "export-csv": ingest.run_csv_export,
    "explore": exploration.run_exploration,
    "profile": exploration.run_profile,
    "price-index": market.run_price_index,
    "clean": preparation.run_cleaning,
    "clean-csv": preparation.run_csv_cleaning,
    "fill": preparation.run_filling,
    "features": preparation.run_features,
    "scale": preparation.run_scaling,
    "train": training.run_training,
    "train-distribution": training.run_distribution_training,
    "score": scoring.run_scoring,
    "score-files": scoring.run_file_scoring,
    "score-in-context": scoring.run_context_scoring,
    "publish": scoring.run_publishing,
    "probes": probing.run_probes,
    "compare-accuracy": comparison.run_accuracy_comparison,
    "compare-behaviour": comparison.run_behaviour_comparison,
    "explain": explanation.run_explanation,
    "interactions": explanation.run_interactions,
    "stream-uploads": stream_uploads,
    "stream-scores": valuation.stream_scores,
    "stream-valuations": valuation.stream_valuations,
    "stream-accuracy": monitoring.stream_accuracy,
    "stream-gaps": monitoring.stream_gaps,
    "stream-unseen": monitoring.stream_unseen,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridgepole").setLevel(logging.INFO)

    job = JOBS[args["job"]]
    job_kwargs = {}
    for name, (_, default) in _get_parameters(job).items():
        if dataclasses.is_dataclass(default):
            job_kwargs[name] = type(default)(
                **{field: args[field] for field in vars(default)}
            )
        else:
            job_kwargs[name] = args[name]
    result = job(build_session(), **job_kwargs)
    if result is not None and args["show"]:
        result.show(args["show"])


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="ridgepole", description="House-price jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )
    return parser


def _get_parameters(target: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default value of each parameter except ``spark``."""
    hints = typing.get_type_hints(target)
    return {
        name: ((typing.get_args(hints[name]) or [hints[name]])[0], parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    }


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (param_type, default) in _get_parameters(target).items():
        option = "--" + name.replace("_", "-")
        help_text = None if default is None else "default: %(default)s"
        if default is inspect.Parameter.empty:
            parser.add_argument(name)
        elif dataclasses.is_dataclass(default):
            _add_arguments(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                option,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        else:
            parser.add_argument(
                option, type=param_type, default=default, help=help_text
            )
