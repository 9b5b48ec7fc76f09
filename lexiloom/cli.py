"""Command-line interface: ``python -m lexiloom <job> <data_dir> [options]``. Options come from job signatures."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence

from lexiloom.jobs import JOBS, Job
from lexiloom.plans.common import read_topic_words
from lexiloom.runtime.session import build_session
from lexiloom.sources.formats import FORMATS, write_files


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, save_dir, file_format, num_rows = (
        args.pop(name) for name in ("job", "save", "format", "show")
    )
    result = jobs[job_name](build_session(), **args)
    if save_dir:
        write_files(result, save_dir, file_format)
    else:
        result.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lexiloom", description="Text analytics for posts and books on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="file format for --save",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "output_dir":
            parser.add_argument(
                "--output-dir", required=True, help="folder for the job's tables"
            )
        elif parameter.kind is parameter.VAR_KEYWORD:
            (kwargs_type,) = typing.get_args(parameter.annotation)
            defaults = inspect.signature(read_topic_words).parameters
            for name, kind in typing.get_type_hints(kwargs_type).items():
                _add_option(parser, name, kind, defaults[name].default)
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if kind is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        kwargs = {"type": typing.get_args(kind)[0], "nargs": "*"}
    else:
        kwargs = {"type": next(iter(typing.get_args(kind)), kind)}
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        help="default: %(default)s",
        **kwargs
    )
