"""Compute each weather station's minimum reading from headerless CSV files."""

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    start_session,
)
from tallymill.plans.weather import deliveries
from tallymill.sources.delimited import read_csv


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument("--input", required=True, help="CSV file, folder or pattern")
    parser.add_argument(
        "--where",
        default=deliveries.TMIN_CONDITION,
        help="SQL condition that picks the readings; default: %(default)s",
    )
    parser.add_argument(
        "--report", action="store_true", help="add a printable report line"
    )
    add_result_arguments(parser)
    args = parser.parse_args(argv)

    readings = read_csv(
        start_session("station minimums"), args.input, deliveries.READING_SCHEMA
    )
    minimums = deliveries.compute_station_minimums(readings.filter(args.where))
    write_or_show_result(
        deliveries.with_report_line(minimums) if args.report else minimums,
        "station_minimums",
        args,
    )


if __name__ == "__main__":
    main()
