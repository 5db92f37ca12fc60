"""The command line: list the jobs, describe one, or run one."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from tallyfold.config import DEFAULTS, Settings
from tallyfold.errors import ConfigError, DataError
from tallyfold.registry import get_all_jobs
from tallyfold.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 for a data error, 2 for a configuration error."""
    jobs = get_all_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job_fn in jobs.items():
            print(f"{name:32}{inspect.getdoc(job_fn).splitlines()[0]}")
    elif args.command == "describe":
        job_fn = jobs[args.job]
        print(inspect.getdoc(job_fn), "\nOptions:", sep="\n")
        for name, param in _get_job_parameters(job_fn).items():
            print(f"    {name}" + _format_default(param))
    else:
        try:
            _run(jobs[args.job], args)
        except (ConfigError, DataError) as error:
            print(f"{args.job}: {error}", file=sys.stderr)
            return 2 if isinstance(error, ConfigError) else 1
    return 0


def parse_options(job_fn: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job arguments. ``@file`` reads the value from a file."""
    params = _get_job_parameters(job_fn)
    values = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in params:
            raise ConfigError(
                f"unknown option {name!r}; there are: {', '.join(params) or 'none'}"
            )
        kind = _unwrap_optional(params[name].annotation)
        try:
            text = (
                Path(text[1:]).read_text(encoding="utf-8")
                if text.startswith("@")
                else text
            )
            values[name] = _convert_value(
                text if kind in (str, date) else json.loads(text), kind
            )
        except (OSError, TypeError, ValueError) as error:
            raise ConfigError(f"cannot use the value of {name}: {error}") from error
    required = [name for name, param in params.items() if param.default is param.empty]
    if missing := [name for name in required if name not in values]:
        raise ConfigError(f"options needed: {', '.join(missing)}")
    return values


def _build_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    describe = commands.add_parser(
        "describe", help="tell what a job does and which options it has"
    )
    run = commands.add_parser("run", help="run a job")
    for command in (describe, run):
        command.add_argument("job", choices=names, metavar="JOB")
    run.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="text, a date, JSON or @file"
    )
    run.add_argument(
        "--result", metavar="DIR", help="write the result to this new Parquet folder"
    )
    return parser


def _run(job_fn: Callable, args: argparse.Namespace) -> None:
    options = parse_options(job_fn, args.options)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    result_df = job_fn(start_session(f"tallyfold {args.job}"), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


def _get_job_parameters(job_fn: Callable) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job_fn).parameters.items())[2:])


def _format_default(param: inspect.Parameter) -> str:
    if param.default is param.empty:
        return " (needed)"
    return (
        ""
        if param.default is None or param.default is DEFAULTS
        else f" = {param.default}"
    )


def _unwrap_optional(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _convert_value(value: Any, kind: Any) -> Any:
    if kind is date:
        return date.fromisoformat(value)
    if kind is Settings:
        return DEFAULTS.override(**value)
    if is_dataclass(kind):
        return kind(**value)
    if get_origin(kind) is Sequence:
        return [_convert_value(item, get_args(kind)[0]) for item in value]
    return value
