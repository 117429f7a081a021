"""CLI entry point. Run ``python -m wakeline.llm <query> <tables> <output>`` or pass this file to ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.llm import queries
from wakeline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and function is not queries.read_documents
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a ready-made corpus query and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser("wakeline.llm", description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[4]; leave out under spark-submit"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents.parquet or conversations.parquet",
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
