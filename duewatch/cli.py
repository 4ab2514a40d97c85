"""Command-line interface: `python -m duewatch JOB --data-dir FOLDER [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import get_type_hints

from duewatch.jobs import JOBS, Job, get_job_description
from duewatch.params import SEND_MODES, RunParams
from duewatch.plans import daily_run
from duewatch.session import build_session
from duewatch.sources.webhook import URL_ENV_VAR

# `add_argument` keyword arguments for each supported job parameter type.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="duewatch", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_description(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            allow_abbrev=False,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the tables, or catalog:SCHEMA"
        )
        subparser.add_argument(
            "--output", help="new folder to save the whole result in, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.set_defaults(function=job)
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if type_hints[name] is RunParams:
            _add_run_options(subparser, job, parameter.default)
        elif type_hints[name] in _OPTION_KWARGS_BY_TYPE:
            help_text = f"default: {parameter.default}" if parameter.default else None
            option_kwargs = _OPTION_KWARGS_BY_TYPE[type_hints[name]]
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=help_text,
                **option_kwargs,
            )


def _add_run_options(
    subparser: argparse.ArgumentParser, job: Job, defaults: RunParams
) -> None:
    """Add the `RunParams` options. Notice options are added only for jobs that generate notices."""
    run_group = subparser.add_argument_group("settings of the run")
    run_group.add_argument(
        "--run-date",
        default=date.today(),
        help="default: today",
        **_OPTION_KWARGS_BY_TYPE[date],
    )
    run_group.add_argument(
        "--sla-days", type=int, default=defaults.sla_days, help="default: %(default)s"
    )
    run_group.add_argument(
        "--exempt",
        dest="exempt_ids",
        nargs="*",
        metavar="ID",
        help="default: the table sla_exemptions",
    )
    mapping_kwargs = _OPTION_KWARGS_BY_TYPE[Mapping[str, str] | None]
    run_group.add_argument(
        "--delivery-columns",
        help="our name for each differently named delivery column",
        **mapping_kwargs,
    )
    if inspect.getmodule(job) is daily_run:
        run_group.add_argument(
            "--send-mode",
            choices=SEND_MODES,
            default=defaults.send_mode,
            help="default: %(default)s",
        )
        run_group.add_argument(
            "--test-email", default=defaults.test_email, help="default: %(default)s"
        )
        run_group.add_argument(
            "--skip",
            dest="skip_ids",
            nargs="+",
            default=(),
            metavar="ID",
            help="partners to leave alone",
        )
        run_group.add_argument(
            "--run-name",
            default="",
            help="names a deliberate second run of the same date",
        )
    if job in (daily_run.daily_sla_run, daily_run.daily_run_report):
        run_group.add_argument(
            "--send",
            dest="simulate",
            action="store_false",
            help=f"really post to {URL_ENV_VAR}",
        )


def get_job_kwargs(args: argparse.Namespace) -> dict:
    """Build the selected job's keyword arguments from the parsed command-line arguments."""
    arg_values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }
    parameters = inspect.signature(args.function).parameters
    job_kwargs = {name: arg_values[name] for name in parameters if name in arg_values}
    if "params" in parameters:
        field_names = (field.name for field in fields(RunParams))
        job_kwargs["params"] = RunParams(
            **{name: arg_values[name] for name in field_names if name in arg_values}
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(args)
    except ValueError as exc:
        parser.error(str(exc))
    result_df = args.function(build_session(), **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
