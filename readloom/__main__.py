"""CLI entry point: each public function in `readloom.commands` is a subcommand, with its parameters as options.

A dataclass parameter (a set of thresholds) expands to one option per field.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from readloom import commands
from readloom.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    hint: {"type": num_type}
    for num_type in (int, float)
    for hint in (num_type, num_type | None)
}
_ARGPARSE_KWARGS_BY_TYPE[bool] = {"action": "store_true"}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        option = f"--{parameter.name.replace('_', '-')}"
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            option, required=is_required, default=argparse.SUPPRESS, **type_kwargs
        )


def _build_job_kwargs(job: Callable, options: dict) -> dict:
    """Build a job's keyword arguments from the parsed options, instantiating any dataclass parameters."""
    config_classes = {
        p.name: p.annotation
        for p in _get_job_parameters(job)
        if dataclasses.is_dataclass(p.annotation)
    }
    kwargs = {
        p.name: options[p.name] for p in _get_job_parameters(job) if p.name in options
    }
    return kwargs | {
        name: cls(**_build_job_kwargs(cls, options))
        for name, cls in config_classes.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="readloom", description="Short-read sequencing jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(commands).items():
        if (
            not inspect.isfunction(job)
            or job.__module__ != commands.__name__
            or name.startswith("_")
        ):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    options["job"](build_session(), **_build_job_kwargs(options["job"], options))


if __name__ == "__main__":
    main()
