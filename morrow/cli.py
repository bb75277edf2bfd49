"""The command line: ``python -m morrow JOB DATA_DIR [--output-dir DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

import morrow
from morrow.plans import (
    archive,
    arma,
    articles,
    boosted,
    collection,
    comparison,
    daily,
    features,
    macro,
    panels,
    prices,
    screening,
    sentiment,
    tailored,
    trend,
)
from morrow.session import get_session
from morrow.sources.folders import resolve_output_folder
from morrow.sources.tables import save
from morrow.streaming import archive as archive_stream
from morrow.streaming import macro as macro_stream
from morrow.streaming import news as news_streams
from morrow.streaming import panel as panel_stream
from morrow.streaming import prices as price_streams

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    daily,
    prices,
    macro,
    collection,
    articles,
    sentiment,
    panels,
    features,
    screening,
)
_STUDY_MODULES = (trend, arma, boosted, tailored, comparison, archive)
_STREAMING_MODULES = (
    price_streams,
    news_streams,
    macro_stream,
    panel_stream,
    archive_stream,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take a ``data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        if function.__module__ == module.__name__
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STUDY_MODULES, *_STREAMING_MODULES)


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] = JOBS,
    package: ModuleType = morrow,
) -> None:
    """Run one job, save its result to the output folder and show the first rows."""
    parser = _build_parser(jobs, package)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = parse_settings(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("morrow").setLevel(logging.INFO)
    spark = get_session()
    output_folder = resolve_output_folder(spark, args.output_dir)
    if "output_dir" in job.__annotations__:
        result = job(spark, args.data_dir, output_folder.path, **settings)
    else:
        result = save(job(spark, args.data_dir, **settings), output_folder / args.job)
    result.show()


def parse_settings(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse assignments such as ``window=252``, ``order=1,0,1`` or ``settings.depth=3`` into job keyword arguments."""
    parameters, settings = _get_job_settings(job), {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting '{name}'; it has: {', '.join(parameters) or 'none'}"
            )
        if not field:
            settings[name] = _parse_value(raw_value, parameters[name].annotation)
            continue
        config = settings.get(name, parameters[name].default)
        field_types = (
            {member.name: member.type for member in fields(config)}
            if is_dataclass(config)
            else {}
        )
        if field not in field_types:
            raise ValueError(f"'{name}' has no field '{field}'")
        settings[name] = replace(
            config, **{field: _parse_value(raw_value, field_types[field])}
        )
    return settings


def _build_parser(jobs: dict[str, Job], package: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=package.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        defaults = [
            f"  {setting.name}={setting.default}"
            for setting in _get_job_settings(job).values()
        ]
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog="\n".join(["settings:", *defaults]) if defaults else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        job_parser.add_argument(
            "--output-dir", help="default: a new folder under spark.checkpoint.dir"
        )
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
    return parser


def _get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: p
        for name, p in inspect.signature(job).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    }


def _parse_value(text: str, value_type: type) -> object:
    if isinstance(value_type, UnionType):
        sequence_types = [
            member for member in typing.get_args(value_type) if typing.get_args(member)
        ]
        return _parse_value(
            text,
            (
                sequence_types[0]
                if sequence_types and "," in text
                else typing.get_args(value_type)[0]
            ),
        )
    if typing.get_args(value_type):
        return tuple(
            _parse_value(part, typing.get_args(value_type)[0])
            for part in text.split(",")
            if part
        )
    if is_dataclass(value_type):
        return value_type(
            *(
                _parse_value(part, member.type)
                for part, member in zip(text.split(":"), fields(value_type))
            )
        )
    if value_type is datetime:
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if value_type is bool:
        if text not in ("true", "false"):
            raise ValueError(f"expected true or false, got '{text}'")
        return text == "true"
    return date.fromisoformat(text) if value_type is date else value_type(text)
