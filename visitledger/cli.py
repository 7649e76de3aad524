"""Command-line interface: ``python -m visitledger <job> <source> [options]``.

Each public job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from visitledger import streaming
from visitledger.functions.codes import CodeRange
from visitledger.period import Period
from visitledger.plans import (
    activity,
    drugs,
    export,
    finance,
    inbox,
    ingest,
    models,
    patients,
    quality,
)
from visitledger.plans.export.layout import RunStamp
from visitledger.session import build_session
from visitledger.sources.databases import FacilityDatabase

_PACKAGES = (
    export,
    ingest,
    inbox,
    quality,
    finance,
    activity,
    patients,
    drugs,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def period(text: str) -> Period:
    """Parse a month (``2025-07``) or a date range (``2025-07-01..2025-07-15``)."""
    if ".." in text:
        return Period(*map(date.fromisoformat, text.split("..")))
    return Period.month_of(date.fromisoformat(f"{text}-01"))


def conditions(text: str) -> dict[str, CodeRange]:
    """Parse named ICD-10 code ranges, e.g. ``diabetes=E10-E14,asthma=J45-J46``."""
    pairs = (part.split("=") for part in text.split(","))
    return {name: CodeRange(*codes.upper().split("-")) for name, codes in pairs}


def databases(path: str) -> list[FacilityDatabase]:
    """Load ``FacilityDatabase`` configs from a JSON file containing an array of objects."""
    return [
        FacilityDatabase(**fields)
        for fields in json.loads(Path(path).read_text("utf-8"))
    ]


def secret(path: str) -> str:
    return Path(path).read_text("utf-8").strip()


_PARSERS_BY_NAME = {
    "conditions": conditions,
    "databases": databases,
    "facilities": lambda text: text.split(","),
    "commit_at": lambda text: [
        datetime.fromisoformat(part) for part in text.split(",")
    ],
}
_PARSERS_BY_TYPE = {Period: period, date: date.fromisoformat, int: int, float: float}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="visitledger")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="a new folder for the returned rows, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its output to ``--result`` if given; otherwise show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_dir = options.pop("result")
    if "run_time" in options:
        run_time = options.pop("run_time") or datetime.now()
        options["stamp"] = RunStamp(run_time, options.pop("source_version"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("visitledger").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    converter = _PARSERS_BY_NAME.get(parameter.name) or _PARSERS_BY_TYPE.get(
        parameter.annotation, str
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        is_sequence = parameter.annotation == Sequence[str]
        subparser.add_argument(
            parameter.name, type=converter, nargs="+" if is_sequence else None
        )
    elif parameter.name == "secret":
        # Read the secret from a file because other users on the host can see command-line arguments.
        subparser.add_argument(
            "--secret-file", dest="secret", type=secret, metavar="FILE"
        )
    elif parameter.name == "stamp":
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now"
        )
        subparser.add_argument(
            "--source-version", default="unknown", help="of the source database"
        )
    elif parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.name == "output_dir" or parameter.annotation in (Period, date):
        # A scheduled run must never silently fall back to a scratch directory or a default date.
        subparser.add_argument(flag, type=converter, required=True)
    else:
        default = parameter.default
        subparser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
