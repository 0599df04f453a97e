"""CLI entry point: ``python -m caretrail JOB SOURCE [options]``. Options are derived from job parameters."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from caretrail.operators.cohort import CityUnitFilter
from caretrail.operators.roster import RosterFilter
from caretrail.plans.alerts.queries import CareGapThresholds
from caretrail.plans.catalog import discover_jobs
from caretrail.plans.curated.publication import QualityGate
from caretrail.plans.inputs import PublishedSource
from caretrail.session import build_session
from caretrail.sources.exports import ExportFolder

# Option parsers by parameter type. Parameters of unsupported types can be set only from Python.
CONVERTERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    CareGapThresholds: lambda text: CareGapThresholds(**json.loads(text)),
    QualityGate: lambda text: QualityGate(**json.loads(text)),
    RosterFilter: lambda text: RosterFilter(**json.loads(text)),
    CityUnitFilter: lambda text: CityUnitFilter(**json.loads(text)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="caretrail", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("source", help="the folder that holds the input")
        command.add_argument(
            "--published",
            action="store_true",
            help="the source holds published tables, not raw ones",
        )
        destination = command.add_mutually_exclusive_group()
        destination.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        destination.add_argument(
            "--export",
            help="write the result to this export folder as guarded, audited CSV",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    name, output, export = (
        options.pop(option) for option in ("job", "output", "export")
    )
    if options.pop("published"):
        options["source"] = PublishedSource(options["source"])
    spark = build_session()
    result_df = discover_jobs()[name](spark, **options)
    if output:
        result_df.write.parquet(output)
    elif export:
        folder = ExportFolder(spark, export, options.get("requester"))
        folder.export(
            {name: result_df},
            {option: value for option, value in options.items() if option != "secret"},
        )
        print(folder.location(name))
    else:
        result_df.show(truncate=40)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, flag = parameter.annotation, "--" + parameter.name.replace("_", "-")
    kwargs = {
        "default": argparse.SUPPRESS,
        "required": parameter.default is parameter.empty,
    }
    is_optional = isinstance(param_type, UnionType)
    if get_origin(param_type) is Sequence:
        kwargs["nargs"] = "+"
    if is_optional or "nargs" in kwargs:
        param_type = get_args(param_type)[0]

    # argparse includes this function's name in its "invalid value" error message.
    def value(text: str):
        return None if is_optional and text == "none" else CONVERTERS[param_type](text)

    if param_type is bool:
        command.add_argument(flag, action="store_true", **kwargs)
    elif param_type in CONVERTERS and get_origin(parameter.annotation) in (
        None,
        Sequence,
        UnionType,
    ):
        command.add_argument(flag, type=value, **kwargs)


if __name__ == "__main__":
    main()
