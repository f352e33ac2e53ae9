"""Run a streaming job that updates its result as files arrive in a directory. Restarts resume from the checkpoint.

station-minimums    weather CSV files
customer-spend      order CSV files
freight-files       freight text files, appended to extracted.csv and extracted.json
rate-card           freight text files
language-rankings   Parquet files of survey responses
monthly-users       Parquet files of session timestamps; --channels is also read as a stream
hourly-sessions     Parquet files of session timestamps; --channels is a static table
user-visits         Parquet files of session timestamps; --channels is a static table
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.common import create_job_parser, start_session
from tallymill.plans.orders.deliveries import parse_orders
from tallymill.sources.lines import stream_lines
from tallymill.sources.tables import read_parquet, stream_parquet
from tallymill.streaming.freight_files import append_records
from tallymill.streaming.job import await_all
from tallymill.streaming.sessions import HourlySessions, MonthlyUsers, UserVisits
from tallymill.streaming.totals import (
    CustomerSpend,
    LanguageRankings,
    RateCard,
    StationMinimums,
)

AGGREGATE_STREAMS = {
    "station-minimums": StationMinimums,
    "customer-spend": CustomerSpend,
    "rate-card": RateCard,
    "language-rankings": LanguageRankings,
}
SESSION_STREAMS = {
    "monthly-users": MonthlyUsers,
    "hourly-sessions": HourlySessions,
    "user-visits": UserVisits,
}


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument(
        "stream", choices=["freight-files", *AGGREGATE_STREAMS, *SESSION_STREAMS]
    )
    parser.add_argument(
        "--input", required=True, help="folder in which the files arrive"
    )
    parser.add_argument(
        "--folder", required=True, help="folder for the job's checkpoint and tables"
    )
    parser.add_argument(
        "--channels", help="Parquet table of each session's user and channel"
    )
    parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )
    args = parser.parse_args(argv)
    if args.stream in SESSION_STREAMS and not args.channels:
        parser.error(f"{args.stream} needs --channels")

    spark = start_session(args.stream)
    inputs = _read_input_streams(spark, args)
    if args.stream == "freight-files":
        await_all(append_records(*inputs, args.folder, args.every))
    else:
        job = (AGGREGATE_STREAMS | SESSION_STREAMS)[args.stream](spark, args.folder)
        await_all([job.start(*inputs, interval=args.every)])


def _read_input_streams(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    match args.stream:
        case "station-minimums":
            return [stream_lines(spark, args.input)]
        case "customer-spend":
            return [parse_orders(stream_lines(spark, args.input))]
        case "freight-files" | "rate-card":
            return [stream_lines(spark, args.input, "text")]
        case "language-rankings":
            return [stream_parquet(spark, args.input, "survey_responses")]
        case _:
            read_channels = (
                stream_parquet if args.stream == "monthly-users" else read_parquet
            )
            channels = read_channels(spark, args.channels, "user_session_channel")
            return [channels, stream_parquet(spark, args.input, "session_timestamp")]


if __name__ == "__main__":
    main()
