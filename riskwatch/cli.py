"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from riskwatch.catalog import QUALITY_GATES, JOBS
from riskwatch.errors import RiskwatchError
from riskwatch.session import build_session
from riskwatch.sources.storage import publication

# Distinct from exit codes 1 (the job could not run) and 2 (usage error).
FAILED_CHECK_STATUS = 3

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _settings_parser(defaults: Any) -> Callable[[str], Any]:
    """Return a parser that applies overrides like ``rounds=100,depth=4`` to ``defaults``."""
    field_types = {field.name: field.type for field in dataclasses.fields(defaults)}

    def settings(text: str) -> Any:
        overrides = dict(pair.split("=") for pair in text.split(","))
        if unknown := overrides.keys() - field_types.keys():
            raise argparse.ArgumentTypeError(
                f"unknown settings: {', '.join(sorted(unknown))}"
            )
        return dataclasses.replace(
            defaults, **{k: field_types[k](v) for k, v in overrides.items()}
        )

    return settings


def _value_parser(parameter: inspect.Parameter) -> Callable[[str], Any]:
    if dataclasses.is_dataclass(parameter.default):
        return _settings_parser(parameter.default)
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    return _PARSERS.get(value_type, value_type)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and their options."""
    parser = argparse.ArgumentParser(
        "riskwatch", description="Credit-risk data jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="workspace folder for the results"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "source", "output"):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_value_parser(parameter),
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskwatch").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "output" in inspect.signature(job).parameters:
            result = job(spark, **options)
        else:
            with publication(spark, options.pop("output"), job.__name__) as output_dir:
                result = (output_dir / "report").write_table(job(spark, **options))
    except RiskwatchError as exc:
        print(f"riskwatch: {exc}", file=sys.stderr)
        return 1
    result.show()
    if job in QUALITY_GATES and not result.filter("status = 'FAIL'").isEmpty():
        print("riskwatch: at least one check failed", file=sys.stderr)
        return FAILED_CHECK_STATUS
    return 0
