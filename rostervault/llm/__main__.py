"""Run a corpus query on a data directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rostervault.llm import queries
from rostervault.session import build_session
from rostervault.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser("rostervault.llm", description=__doc__)
    parser.add_argument("query", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope():
        jobs[args.query](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
