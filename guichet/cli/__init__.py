"""The ``guichet`` command, with one subcommand for each job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

import guichet
from guichet.cli import batch, producers, reports, streams
from guichet.errors import JobError
from guichet.session import get_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="guichet", description=guichet.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, streams, producers, reports):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    return run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run the selected subcommand. Errors the user can fix are printed without a traceback."""
    args = parser.parse_args(argv)
    job_name = f"{parser.prog} {args.command}"
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("guichet").setLevel(logging.INFO)
    try:
        args.run(get_session(job_name), args)
    except (JobError, AnalysisException) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0
