"""CLI entry point: ``python -m forecourt JOB --data DIR [--out DIR] [job options]``."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from forecourt.plans.index import Job, get_all_jobs
from forecourt.session import build_session


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the argparse options for a job parameter's type annotation."""
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        return _get_argparse_options(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_options(typing.get_args(annotation)[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _parse_utc_datetime if annotation is datetime else annotation}


def _add_job_subparser(subparsers: Any, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--data", dest="data_dir", required=True, help="folder of the input"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name == "out_dir":
            subparser.add_argument(
                "--out", dest="out_dir", help="folder for tables and state"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argparse_options(parameter.annotation),
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )


def run_command(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job, save_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the pricing service's jobs."""
    run_command("forecourt", get_all_jobs(), argv)


if __name__ == "__main__":
    main()
