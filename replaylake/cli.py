"""Command-line interface: ``replaylake <job> <data_dir> [options]``. Options are derived from the job's parameters."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from replaylake import streaming
from replaylake.plans import (
    camps,
    discovery,
    economy,
    ingest,
    inspection,
    landing,
    learning,
    maintenance,
    players,
    playoffs,
    publishing,
    quality,
    raw,
    replays,
    spatial,
    strategy,
)
from replaylake.session import build_session
from replaylake.sources.tables import PlayerNotFound

JOB_MODULES = (
    *(
        landing,
        discovery,
        raw,
        ingest,
        playoffs,
        publishing,
        replays,
        maintenance,
        quality,
        inspection,
    ),
    *(players, economy, spatial, camps, strategy, learning, streaming),
)

OPTIONS = {
    "output_dir": {
        "help": "folder for the report; by default a new one under spark.checkpoint.dir"
    },
    "lake_dir": {
        "help": "the lake to update; by default a new one under spark.checkpoint.dir"
    },
    "league_id": {"type": int, "help": "only this league"},
    "day": {"type": date.fromisoformat, "help": "only this UTC date, like 2026-08-20"},
    "ingest": {"action": "store_true", "help": "ingest the pending matches too"},
    "match_id": {"type": int, "help": "only this match"},
    "match_ids": {"type": int, "nargs": "+", "help": "one or more matches"},
    "player_name": {"help": "only the player of this name"},
    "statement": {"help": "the SQL to run"},
    "inches": {"type": float, "help": "the side of each picture"},
    "dpi": {"type": int, "help": "pixels per inch"},
    "full_colour": {
        "action": "store_true",
        "help": "store exact colours instead of a palette, in larger files",
    },
    "file_bytes": {"type": int, "help": "the size to aim for in each file"},
    "api_url": {"help": "base URL of the match API"},
    "parser": {
        "help": "the replay parser as module:function, installed on the executors"
    },
    "connections": {"type": int, "help": "how many requests may be open at once"},
    "schemes": {"nargs": "+", "help": "the URL schemes that may be opened"},
    "files_per_batch": {
        "type": int,
        "help": "the most input files that one micro-batch takes",
    },
    "poll_seconds": {
        "type": int,
        "help": "keep running, and look for new files this often",
    },
    "compact_every": {
        "type": int,
        "help": "drop a live table's outdated rows after this many micro-batches",
    },
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public ``(spark, data_dir, ...)`` functions defined in the job modules."""
    return {
        name.replace("_", "-"): func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__.startswith(module.__name__)
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_defaults(job: Callable) -> dict[str, object]:
    return {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }


def _get_configurable_fields(config) -> list[str]:
    """Return the fields of a config dataclass (e.g. streaming rate settings) that are exposed as CLI options."""
    return [field.name for field in fields(config) if field.name in OPTIONS]


def _add_option(subparser: argparse.ArgumentParser, name: str, default) -> None:
    if is_dataclass(default):
        for field in _get_configurable_fields(default):
            _add_option(subparser, field, getattr(default, field))
    else:
        kwargs = {
            "default": default,
            "required": default is inspect.Parameter.empty,
            **OPTIONS.get(name, {}),
        }
        subparser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _get_option_value(args: argparse.Namespace, name: str, default):
    if is_dataclass(default):
        return replace(
            default,
            **{
                field: getattr(args, field)
                for field in _get_configurable_fields(default)
            }
        )
    return getattr(args, name)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="replaylake", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for option, default in _get_job_defaults(job).items():
            _add_option(subparser, option, default)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder instead"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    args = build_parser(modules).parse_args(argv)
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_defaults(args.job).items()
    }
    try:
        result_df = args.job(build_session(), args.data_dir, **options)
    except (PlayerNotFound, FileNotFoundError, ConnectionError) as exc:
        print(exc, file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)
    return 0
