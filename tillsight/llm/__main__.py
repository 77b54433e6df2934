"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillsight.llm import queries
from tillsight.session import build_session
from tillsight.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(prog="tillsight.llm", description=__doc__)
    parser.add_argument("query", choices=jobs)
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with documents.parquet, and labels or benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that the result is written in"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_table(jobs[args.query](spark, args.input), f"{args.output}/{args.query}")


if __name__ == "__main__":
    main()
