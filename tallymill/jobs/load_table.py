"""Load a full table from a relational database."""

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    read_connection_config,
    start_session,
)
from tallymill.sources.database import read_database_table


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument(
        "--connection",
        required=True,
        help="file with the url, driver and login of the database",
    )
    parser.add_argument(
        "--table", required=True, help="table name, such as raw_data.session_timestamp"
    )
    parser.add_argument(
        "--split-on",
        nargs="+",
        help="number, date, time or text column that divides the read; a further one divides the rows of one value "
        "(default: all number, date and time columns)",
    )
    parser.add_argument(
        "--bounds",
        type=int,
        nargs=2,
        metavar=("LOW", "HIGH"),
        help="range that holds most ids",
    )
    add_result_arguments(parser)
    args = parser.parse_args(argv)

    database = read_connection_config(args.connection)
    df = read_database_table(
        start_session("load table"), database, args.table, args.split_on, args.bounds
    )
    write_or_show_result(df, "rows", args)


if __name__ == "__main__":
    main()
