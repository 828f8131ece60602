"""Run one job from the command line, or from a scheduler through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from ridecast.plans.catalog import Job, discover_jobs
from ridecast.session import create_session
from ridecast.sources.warehouse import Warehouse

# Option parsers, keyed by the type of the job parameter's default value.
_OPTION_TYPES = {int: int, date: date.fromisoformat}

# A load was rejected if the job result has one of these columns and any row matches its predicate.
_FAILURE_PREDICATES = {
    "failed_check": "failed_check IS NOT NULL",
    "stops_load": "stops_load",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job and return the exit code: 1 if the quality gate rejected a load, otherwise 0."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = create_session(master)
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(
            spark, options["warehouse"], options["database"]
        )
    options.pop("database", None)
    result = job(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=False)
    return int(
        any(
            not result.filter(predicate).isEmpty()
            for column, predicate in _FAILURE_PREDICATES.items()
            if column in result.columns
        )
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridecast", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=summary.splitlines()[0], description=summary
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the feeds")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, 50 rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "warehouse":
            parser.add_argument(
                "--warehouse",
                help="the folder in which to keep the tables; temporary by default",
            )
            parser.add_argument(
                "--database", help="the catalog database in which to register them"
            )
        elif parse := _OPTION_TYPES.get(type(parameter.default)):
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )
