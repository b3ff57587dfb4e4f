"""The command line: build the outage table, land raw sources, or run any job."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from gridgauge.defaults import HEAVY_RAIN_MM, INDICATORS, YEAR
from gridgauge.errors import GridGaugeError
from gridgauge.jobs import JOBS
from gridgauge.plans.outage_table import SourcePaths, build
from gridgauge.session import build_session
from gridgauge.sources.landing import land_sources

log = logging.getLogger("gridgauge")

_JOBS = {job.__name__: job for job in JOBS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except GridGaugeError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    build_parser = subparsers.add_parser(
        "build", help="build and export the outage table"
    )
    build_parser.set_defaults(command=_build)
    build_parser.add_argument(
        "--indicators", required=True, help="the indicator CSV file"
    )
    build_parser.add_argument(
        "--crosswalk", required=True, help="the set-to-municipality CSV file"
    )
    build_parser.add_argument(
        "--population", required=True, help="the folder of the workbook"
    )
    build_parser.add_argument(
        "--stations", required=True, help="the folder of station files"
    )
    build_parser.add_argument(
        "--output-dir", required=True, help="the export folder to replace"
    )
    build_parser.add_argument("--year", type=int, default=YEAR)
    build_parser.add_argument(
        "--codes", nargs="+", default=INDICATORS, help="indicators to keep"
    )
    build_parser.add_argument("--heavy-rain-mm", type=float, default=HEAVY_RAIN_MM)

    land_parser = subparsers.add_parser(
        "land", help="store a folder's raw sources as Parquet tables"
    )
    land_parser.set_defaults(command=_land)
    land_parser.add_argument("raw_dir", metavar="RAW_DIR")
    land_parser.add_argument("landed_dir", metavar="LANDED_DIR")

    run_parser = subparsers.add_parser("run", help="run one job on a data folder")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=_JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument("--year", type=int, help="for a job that covers one year")
    run_parser.add_argument(
        "--output-dir", help="where a job that maintains tables keeps them"
    )
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="any other parameter of the job, as JSON or as an ISO date",
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in _JOBS.items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _build(arguments: argparse.Namespace) -> None:
    sources = SourcePaths(
        arguments.indicators,
        arguments.crosswalk,
        arguments.population,
        arguments.stations,
    )
    parameters = (arguments.year, arguments.codes, arguments.heavy_rain_mm)
    build(build_session(), sources, arguments.output_dir, *parameters)


def _land(arguments: argparse.Namespace) -> None:
    land_sources(build_session(), arguments.raw_dir, arguments.landed_dir)


def _run(arguments: argparse.Namespace) -> None:
    job = _JOBS[arguments.job]
    cli_options = {"year": arguments.year, "output_dir": arguments.output_dir}
    options = {name: value for name, value in cli_options.items() if value is not None}
    parameters = inspect.signature(job).parameters
    overrides = dict(arguments.set)
    unknown = sorted((options | overrides).keys() - parameters.keys())
    if unknown:
        raise GridGaugeError(
            f"The job {arguments.job} takes no {' or '.join(unknown)}."
        )
    options |= {
        name: _parse_parameter_value(parameters[name], text)
        for name, text in overrides.items()
    }
    result = job(build_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _parse_parameter_value(parameter: inspect.Parameter, text: str):
    default = parameter.default
    try:
        return (
            default.fromisoformat(text)
            if isinstance(default, date)
            else json.loads(text)
        )
    except ValueError:
        raise GridGaugeError(f"{text!r} is no value for {parameter.name}.") from None
