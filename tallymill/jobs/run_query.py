"""Run any query over a directory of Parquet input tables. Use QUERY --help for query-specific options."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    start_session,
)
from tallymill.plans.catalog import discover_queries

OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


def main(argv: list[str] | None = None) -> None:
    queries = discover_queries()
    parser = create_job_parser(__doc__)
    subparsers = parser.add_subparsers(
        title="queries", dest="query", metavar="QUERY", required=True
    )
    for name, query in queries.items():
        # Escape percent signs, which argparse treats as format specifiers in help text.
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder with one <name>.parquet per input table",
        )
        add_result_arguments(subparser)
        _add_query_options(subparser, query)
    args = parser.parse_args(argv)

    query = queries[args.query]
    options = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(query).parameters
    }
    write_or_show_result(
        query(start_session(args.query), args.tables, **options), args.query, args
    )


def _add_query_options(parser: ArgumentParser, query: Callable) -> None:
    """Add ``--store`` if the query takes an ``output_dir``, plus one option per keyword-only parameter."""
    for name, parameter in inspect.signature(query).parameters.items():
        if name == "output_dir":
            parser.add_argument(
                "--store",
                dest=name,
                help="folder for the tables and files that the query keeps",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=OPTION_TYPES[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )


if __name__ == "__main__":
    main()
