"""Write a corpus report: ``python -m roomtide.llm REPORT --data ... --output ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roomtide.llm import queries
from roomtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named report on a directory of input tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="roomtide.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="REPORT", required=True)
    for name, report_fn in vars(queries).items():
        if name.endswith("_report"):
            subparser = subparsers.add_parser(name, help=report_fn.__doc__)
            subparser.add_argument(
                "--data", required=True, help="folder of input tables"
            )
            subparser.add_argument("--output", required=True, help="new Parquet folder")
            subparser.set_defaults(report=report_fn)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("roomtide corpus report")
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
