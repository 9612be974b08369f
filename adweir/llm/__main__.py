"""Run one report on a corpus directory and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adweir.llm.queries import REPORTS
from adweir.session import create_session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report in the active Spark session, creating a session if needed."""
    parser = ArgumentParser(prog="python -m adweir.llm", description=__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder with documents.parquet and others"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        summary = inspect.getdoc(report).splitlines()[0]
        subparsers.add_parser(report.__name__, help=summary).set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    args.report(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
