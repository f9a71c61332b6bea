"""Command-line interface: ``python -m viewledger <job> --data-dir ...``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime

from viewledger.jobs import JOBS
from viewledger.plans.daily import Stage
from viewledger.session import build_session


def _parse_stage(name: str) -> Stage:
    if name.upper() not in Stage.__members__:
        raise argparse.ArgumentTypeError(
            f"choose from {', '.join(Stage.__members__).lower()}"
        )
    return Stage[name.upper()]


_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Stage: _parse_stage,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="viewledger", description="Follow video channels on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        for parameter in _iter_cli_parameters(job):
            default = (
                datetime.now(UTC).date()
                if parameter.name == "run_day"
                else parameter.default
            )
            required = default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_CONVERTERS[parameter.annotation],
                required=required,
                default=default,
                help=None if required or default is None else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result as Parquet."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if getattr(options, "warehouse_dir", "") is None:
        logging.warning(
            "Without --warehouse-dir, the tables that this job stores end with it."
        )
    job = JOBS[options.job]
    result_df = job(
        build_session(f"viewledger {options.job}"), **_build_arguments(job, options)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _iter_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the parameters that can be parsed from CLI strings, including dataclass fields."""
    for parameter in inspect.signature(function).parameters.values():
        if dataclasses.is_dataclass(parameter.annotation):
            yield from _iter_cli_parameters(parameter.annotation)
        elif parameter.annotation in _CONVERTERS:
            yield parameter


def _build_arguments(
    function: Callable, options: argparse.Namespace
) -> dict[str, object]:
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif parameter.annotation in _CONVERTERS:
            kwargs[name] = getattr(options, name)
    return kwargs
