"""Run one corpus query on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from carbonframe.llm import queries
from carbonframe.session import build_session


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name:24} {query.__doc__}" for name, query in available_queries().items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m carbonframe.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=list(available_queries()), metavar="name")
    parser.add_argument("tables_dir")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    query = available_queries()[args.name]
    result_df = query(build_session(args.master), args.tables_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
