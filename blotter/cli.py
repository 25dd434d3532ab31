"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from blotter.models import case_closure, forecast, zip_income
from blotter.plans import (
    answers,
    assaults,
    caseload,
    closure,
    csv_audits,
    estimates,
    history,
    income,
    method_codes,
    profiling,
    staging,
    stations,
    weapons,
)
from blotter.streaming import activity, case_history, landing, live_reports
from blotter.streaming.feed import Pace

Job = Callable[..., DataFrame]

_MODULES = (
    staging,
    csv_audits,
    answers,
    assaults,
    closure,
    caseload,
    income,
    weapons,
    method_codes,
    stations,
    profiling,
    estimates,
    history,
    landing,
    live_reports,
    activity,
    case_history,
    case_closure,
    zip_income,
    forecast,
)

# A job is a public function, other than a ``read_*`` helper, that requires just these parameters.
_JOB_PARAMETERS = ["spark", "data_dir"]

# argparse settings by parameter type. Other types are only available to Python callers.
_OPTION_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    method_codes.KeywordClasses: {"type": json.loads, "metavar": "JSON"},
}

_OPTION_HELP = {
    "classes": "keywords by class name",
    "delivery_dir": "location of the feed delivery, if it is not data_dir",
    "output_dir": "where to store the tables; without it, a new folder under spark.checkpoint.dir",
    "partition_by": "columns to partition the stored table by, such as report_year",
    "places": "decimals to keep (default: %(default)s)",
    "question": "SQL over the views incidents_2010s and incidents_2020s",
    "raw": "read the raw CSV files instead of the staged tables (default: %(default)s)",
    "top": "how many to rank (default: %(default)s)",
}


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj) or obj.__name__.startswith(("_", "read_")):
        return False
    parameters = inspect.signature(obj).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == _JOB_PARAMETERS


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the job functions in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job)
    }


JOBS = discover_jobs(*_MODULES)


def _add_rate_limit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep following the feed, such as every '5 minutes'"
    )
    parser.add_argument(
        "--bytes-per-batch",
        type=int,
        default=Pace.bytes_per_batch,
        help="size of the batches in which a backlog is taken (default: %(default)s)",
    )


def _add_command(subparsers: argparse.Action, name: str, job: Job) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=inspect.getdoc(job))
    parser.add_argument(
        "data_dir", help="folder or URI of the tables or the raw delivery"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation is Pace:
            _add_rate_limit_options(parser)
        elif (
            parameter.default is not parameter.empty
            and parameter.annotation in _OPTION_KWARGS_BY_TYPE
        ):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=60, help="rows to print"
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="blotter", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_command(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, using the master and resource settings passed to ``spark-submit``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    show_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("bytes_per_batch"))
    spark = SparkSession.builder.appName(f"blotter {job_name}").getOrCreate()
    result_df = jobs[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if show_rows:
        result_df.show(show_rows, truncate=False)
