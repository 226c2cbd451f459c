"""Run a corpus operator on its input table: ``python -m rollbook.llm page_texts <data_dir> <result>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rollbook.llm import queries
from rollbook.session import build_session
from rollbook.sinks.files import write_files


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rollbook.llm", description=inspect.getdoc(queries)
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and query.__annotations__["return"] == "DataFrame"
        ):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "data_dir", help="folder that holds the corpus tables as <name>.parquet"
            )
            subparser.add_argument(
                "result", help="new folder for the result as Parquet"
            )
            subparser.add_argument(
                "--cores", type=int, help="run on this many local threads"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_files(
        args.query(build_session(args.cores), args.data_dir), args.result, "parquet"
    )


if __name__ == "__main__":
    main()
