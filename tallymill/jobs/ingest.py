"""Ingest raw input files. Every task is idempotent and can be rerun with the same files.

merge-weather   upsert readings into the weather archive in --table
refresh-spend   add new order files to the customer statistics in --table
check-orders    validate orders and overwrite the typed and quarantined rows in --table
check-quotes    validate freight quotes and overwrite the typed and quarantined rows in --table
merge-rates     upsert quotes into the freight rate history in --table
"""

from pyspark.sql import DataFrame

from tallymill.jobs.common import create_job_parser, start_session
from tallymill.plans.freight.quotes import parse_priced_quotes, write_validated_quotes
from tallymill.plans.freight.rate_history import RateHistory
from tallymill.plans.orders.deliveries import write_validated_orders
from tallymill.plans.orders.ledger import SpendLedger
from tallymill.plans.weather.archive import WeatherArchive
from tallymill.sources.lines import read_file_lines, read_lines, read_numbered_lines


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument(
        "task",
        choices=(
            "merge-weather",
            "refresh-spend",
            "check-orders",
            "check-quotes",
            "merge-rates",
        ),
    )
    parser.add_argument(
        "--input", required=True, help="delivered file, folder or pattern"
    )
    parser.add_argument("--table", required=True, help="folder of the stored table")
    parser.add_argument(
        "--history",
        help="Parquet table of earlier rows, read only if --table is still empty",
    )
    args = parser.parse_args(argv)

    spark = start_session(args.task)
    if args.task == "check-quotes":
        _print_status_summary(
            write_validated_quotes(read_lines(spark, args.input, "text"), args.table)
        )
    elif args.task == "merge-rates":
        RateHistory(spark, args.table).merge(
            parse_priced_quotes(read_lines(spark, args.input, "text"))
        )
    elif args.task == "check-orders":
        _print_status_summary(
            write_validated_orders(read_numbered_lines(spark, args.input), args.table)
        )
    elif args.task == "merge-weather":
        _merge(
            WeatherArchive(spark, args.table),
            read_numbered_lines(spark, args.input),
            args.history,
        )
    else:
        _merge(
            SpendLedger(spark, args.table),
            read_file_lines(spark, args.input),
            args.history,
        )


def _print_status_summary(validation_results: DataFrame) -> None:
    validation_results.groupBy("status").count().show()


def _merge(
    table: WeatherArchive | SpendLedger, lines: DataFrame, history_path: str | None
) -> None:
    if history_path and not table.exists():
        table.create(lines.sparkSession.read.parquet(history_path))
    table.merge(lines)


if __name__ == "__main__":
    main()
