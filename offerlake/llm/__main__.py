"""Run a predefined corpus query over a folder of tables and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from offerlake.llm.queries import QUERIES
from offerlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="offerlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.name](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
