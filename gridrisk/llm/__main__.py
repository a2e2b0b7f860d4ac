"""Run a predefined text query: ``python -m gridrisk.llm NAME --data FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridrisk.llm import queries
from gridrisk.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and write the full result as Parquet, or show the first rows."""
    parser = ArgumentParser(
        prog="gridrisk.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", help="new folder for the result (default: show it)"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
