"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from roomtide.cli import batch, learning, streams
from roomtide.cli.options import OPTIONS, Job

log = logging.getLogger("roomtide")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each function decorated with ``@command``."""
    parser = argparse.ArgumentParser(prog="roomtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (streams, batch, learning):
        for name, handler in vars(module).items():
            if inspect.isfunction(handler) and hasattr(handler, "options"):
                help_text = inspect.getdoc(handler)
                subparser = subparsers.add_parser(
                    name.replace("_", "-"), help=help_text, description=help_text
                )
                subparser.set_defaults(run=handler)
                for option in handler.options:
                    subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    job = build_parser().parse_args(argv, Job())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        job.run(job)
    except Exception:
        log.exception("%s failed", job.command)
        return 1
    log.info("%s succeeded", job.command)
    return 0
