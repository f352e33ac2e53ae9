"""Export the joined session log from a database and publish the channel and monthly reports from the export."""

from tallymill.jobs.common import (
    create_job_parser,
    read_connection_config,
    start_session,
)
from tallymill.plans.sessions import inputs, log


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument(
        "--connection",
        required=True,
        help="file with the url, driver and login of a database",
    )
    parser.add_argument(
        "--schema",
        default=inputs.DATABASE_SCHEMA,
        help="database schema that holds both tables",
    )
    parser.add_argument(
        "--channel-table",
        default=inputs.CHANNEL_TABLE,
        help="table of userid, sessionid and channel",
    )
    parser.add_argument(
        "--timestamp-table",
        default=inputs.TIMESTAMP_TABLE,
        help="table of sessionid and ts",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the log and its three reports are replaced",
    )
    args = parser.parse_args(argv)

    database = read_connection_config(args.connection)
    tables = inputs.load_from_database(
        start_session("session log"),
        database,
        args.schema,
        args.channel_table,
        args.timestamp_table,
    )
    log.publish_log(*tables.copied(), args.output)


if __name__ == "__main__":
    main()
