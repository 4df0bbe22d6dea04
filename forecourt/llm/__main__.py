"""CLI entry point: ``python -m forecourt.llm JOB --data DIR [--save PATH] [job options]``."""

from collections.abc import Sequence

from forecourt.__main__ import run_command
from forecourt.llm import jobs
from forecourt.plans.index import get_module_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    run_command("forecourt.llm", get_module_jobs(jobs), argv)


if __name__ == "__main__":
    main()
