"""Run a job on a snapshot directory and write its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from cohortline.catalog import Job, discover_jobs
from cohortline.operators.columns import MissingColumnsError
from cohortline.plans.batch import DamagedOutputError
from cohortline.registry import Period
from cohortline.registry.corrections import CorrectionError
from cohortline.registry.views import SnapshotMismatchError
from cohortline.sources.tables import Store
from cohortline.streaming.feed import Feed

logger = logging.getLogger("cohortline")

_DATA_ERRORS = (
    CorrectionError,
    DamagedOutputError,
    FileNotFoundError,
    MissingColumnsError,
    SnapshotMismatchError,
)

# Settings classes shared by several jobs, with the argument parser for each of their fields.
_SETTINGS_PARSERS = {
    Period: {"opening": date.fromisoformat, "snapshot": date.fromisoformat},
    Feed: {
        "inbox_dir": str,
        "files_per_batch": int,
        "replay_batches": int,
        "poll_seconds": int,
    },
}


def _get_option_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add CLI flags for the job's keyword-only parameters, inferring types from their defaults."""

    def add_flag(name: str, **kwargs) -> None:
        subparser.add_argument(
            "--" + name.replace("_", "-"), help="default: %(default)s", **kwargs
        )

    for name, default in _get_option_defaults(job).items():
        if type(default) in _SETTINGS_PARSERS:
            for field, parse in _SETTINGS_PARSERS[type(default)].items():
                add_flag(field, type=parse, default=getattr(default, field))
        elif isinstance(default, bool):
            add_flag(name, action=argparse.BooleanOptionalAction, default=default)
        elif isinstance(default, tuple):
            add_flag(name, type=int, nargs="+", default=default)
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            add_flag(name, type=parse, default=default)


def _options(job: Job, args: argparse.Namespace) -> dict[str, object]:
    options = {}
    for name, default in _get_option_defaults(job).items():
        fields = {
            field: getattr(args, field)
            for field in _SETTINGS_PARSERS.get(type(default), ())
        }
        options[name] = type(default)(**fields) if fields else getattr(args, name)
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "snapshot_dir", help="folder with the raw or the curated tables"
        )
        subparser.add_argument(
            "output_dir", help="folder for the job's tables and results/JOB"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code: 0 on success, 1 on a data error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    job, options = args.job, _options(args.job, args)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output_dir

    spark = SparkSession.builder.appName(f"cohortline {job.__name__}").getOrCreate()
    try:
        result_df = job(spark, args.snapshot_dir, **options)
    except _DATA_ERRORS as error:
        logger.error("%s", error)
        return 1
    written_df = Store(spark, args.output_dir).write(
        f"results/{job.__name__}", result_df
    )
    if args.show:
        written_df.show(args.show)
    return 0
