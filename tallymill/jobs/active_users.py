"""Count monthly active users, or sessions or users per channel, from Parquet or a database."""

from functools import partial

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    read_connection_config,
    start_session,
)
from tallymill.plans.sessions import activity, channels, inputs, views

REPORTS = {
    "monthly-users": activity.monthly_users,
    "monthly-users-newest-first": partial(
        views.ask, query=views.MONTHLY_USERS_NEWEST_FIRST
    ),
    "channel-sessions": channels.log_rows_per_channel,
    "channel-users": partial(views.ask, query=views.USERS_PER_CHANNEL),
}


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables",
        help="folder with user_session_channel.parquet and session_timestamp.parquet",
    )
    source_group.add_argument(
        "--connection", help="file with the url, driver and login of a database"
    )
    parser.add_argument(
        "--schema",
        default=inputs.DATABASE_SCHEMA,
        help="database schema that holds both tables",
    )
    parser.add_argument("--report", choices=list(REPORTS), default="monthly-users")
    add_result_arguments(parser)
    args = parser.parse_args(argv)

    spark = start_session("active users")
    if args.connection:
        tables = inputs.load_from_database(
            spark, read_connection_config(args.connection), args.schema
        )
    else:
        tables = inputs.from_folder(spark, args.tables)
    write_or_show_result(
        REPORTS[args.report](*tables), args.report.replace("-", "_"), args
    )


if __name__ == "__main__":
    main()
