"""Run a job on the tables in a directory and preview the result."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence

from formcast.catalog import JOBS, Job
from formcast.models.points import NoTrainingDataError
from formcast.operators.schedule import NoUpcomingFixtures
from formcast.session import build_session, tune_shuffle_partitions
from formcast.sources.tables import write_table

_PREVIEW_ROWS = 15
# Help text for common parameters. Job-specific ones are documented in each job's docstring.
_OPTION_HELP = {
    "output_dir": "where to write; without it, a new folder under spark.checkpoint.dir",
    "model_dir": "a saved model to use, instead of fitting one",
    "trees": "trees in the model",
    "depth": "levels of splits in a tree",
    "learning_rate": "the share of what is left to explain that a tree takes on",
    "subsample": "the share of the rows that a tree is fitted on",
    "seed": "seed of the random draws",
    "bins": "the most ranges that a feature's values are sorted into",
    "premium_threshold": "the price in tenths from which a player is tagged as premium",
    "test_share": "the share of the complete rows that is held out",
    "split_seed": "seed of the choice of those rows",
    "files_per_batch": "the most input files in a batch",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
    "horizon": "gameweeks to look ahead, the next one included",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the ``formcast`` CLI."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = get_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    tune_shuffle_partitions(spark, args.data_dir)
    try:
        result = job(spark, args.data_dir, **job_kwargs)
    except (FileNotFoundError, NoUpcomingFixtures, NoTrainingDataError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    if args.save:
        result = write_table(result, args.save, args.job)
    result.show(args.show)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="formcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="DIR", help="store the result as a table in DIR"
        )
        subparser.add_argument(
            "--show", type=int, default=_PREVIEW_ROWS, help="rows to print"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        for parameter in _get_optional_parameters(job):
            default = parameter.default
            if dataclasses.is_dataclass(default):
                for field, field_type in typing.get_type_hints(type(default)).items():
                    _add_option(subparser, field, field_type, getattr(default, field))
            else:
                _add_option(subparser, parameter.name, parameter.annotation, default)
    return parser


def get_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed command-line arguments."""
    arg_values, kwargs = vars(args), {}
    for parameter in _get_optional_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {name: arg_values[name] for name in vars(parameter.default)}
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            kwargs[parameter.name] = arg_values[parameter.name]
    return kwargs


def _get_optional_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(iter(typing.get_args(annotation)), annotation)
    help_text = _OPTION_HELP.get(name, "") + (
        "" if default is None else f" (default: {default})"
    )
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, type=value_type, default=default, help=help_text.strip())


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
