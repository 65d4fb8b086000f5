"""Command-line interface for running the full pipeline or a single job, and for inspecting a warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, is_dataclass, replace
from datetime import date, datetime
from importlib import import_module
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from roadtally.evaluation.deployments import DeploymentBlockedError, require_approval
from roadtally.evaluation.gates import as_archived
from roadtally.ml.approval import GATE_REPORT
from roadtally.plans.jobs import full_refresh
from roadtally.plans.stages import StageFailedError
from roadtally.session import build_session
from roadtally.settings import Settings
from roadtally.sources.tables import has_table, read_table
from roadtally.sources.warehouse import MissingTableError, Warehouse

log = logging.getLogger("roadtally")

JOB_PACKAGES = (
    "plans",
    "ingest",
    "marts",
    "quality",
    "reports",
    "ml",
    "evaluation",
    "analysis",
    "feed",
    "streaming",
)

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    type(None): str,
}
_EXPECTED_ERRORS = (
    StageFailedError,
    DeploymentBlockedError,
    MissingTableError,
    FileNotFoundError,
    ValueError,
    AnalysisException,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``jobs`` modules, keyed by name."""
    modules = [import_module(f"roadtally.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadtally", description="Road traffic counts on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    refresh_parser = add_command("refresh", _refresh, "input_dir", "destination")
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last build finished",
    )
    refresh_parser.add_argument("--only", metavar="STAGE", help="run a single stage")
    for setting in fields(Settings):
        _add_option(refresh_parser, setting.name, setting.default)

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        summary = (
            inspect.getdoc(job).partition("\n")[0].replace("%", "%%").replace("``", "")
        )
        subparser = job_subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter.name, parameter.default)

    add_command("check-deployment", _check_deployment, "folder")
    add_command("show", _show, "destination").add_argument("table", nargs="?")
    add_command("sql", _sql, "destination", "query")
    add_command("superseded", _superseded, "destination")
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option whose type is inferred from its default. Dataclass settings are passed as a JSON object."""

    def settings(text: str) -> Any:
        return _apply_override(default, json.loads(text))

    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif is_dataclass(default):
        parser.add_argument(
            flag,
            type=settings,
            default=default,
            metavar="JSON",
            help=json.dumps(asdict(default)),
        )
    else:
        converter = _CONVERTERS.get(type(default), type(default))
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _apply_override(setting: Any, override: Any) -> Any:
    """Return the override or, for a dataclass setting, a copy with the given fields overridden recursively."""
    if not is_dataclass(setting):
        return override
    return replace(
        setting,
        **{
            name: _apply_override(getattr(setting, name, None), value)
            for name, value in override.items()
        },
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Run every stage, from the delivered files to the dashboard tables."""
    settings = Settings(
        **{
            setting.name: getattr(arguments, setting.name)
            for setting in fields(Settings)
        }
    )
    options = {"settings": settings, "resume": arguments.resume, "only": arguments.only}
    full_refresh(
        build_session(), arguments.input_dir, arguments.destination, **options
    ).show(truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    """Run one job and print the first rows of its result."""
    options = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_options(arguments.job)
    }
    arguments.job(build_session(), arguments.data_dir, **options).show(
        arguments.rows, truncate=40
    )


def _check_deployment(arguments: argparse.Namespace) -> None:
    """Fail unless the latest valid gate report in a data directory's archive or a warehouse passed."""
    spark = build_session()
    if has_table(spark, arguments.folder, "gate_reports"):
        reports_df = read_table(spark, arguments.folder, "gate_reports")
    else:
        reports_df = as_archived(
            Warehouse.open(spark, arguments.folder).read(GATE_REPORT)
        )
    print(f"report {require_approval(reports_df)} approves the deployment")


def _show(arguments: argparse.Namespace) -> None:
    """List the contents of a warehouse, or print a table's schema and first row."""
    warehouse = Warehouse.open(build_session(), arguments.destination)
    if arguments.table is None:
        print("\n".join(warehouse.names()))
    else:
        table_df = warehouse.read(arguments.table)
        table_df.printSchema()
        table_df.show(1, truncate=False, vertical=True)


def _sql(arguments: argparse.Namespace) -> None:
    """Run a SQL query against a warehouse's tables, such as mart.predictions."""
    spark = build_session()
    Warehouse.open(spark, arguments.destination).register_all()
    spark.sql(arguments.query).show(arguments.rows, truncate=False)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the directories of superseded versions, for a retention job to delete."""
    print(
        "\n".join(
            Warehouse.open(build_session(), arguments.destination).superseded_paths()
        )
    )
