"""Compute each customer's total, maximum and mean spend from headerless order CSV files."""

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    start_session,
)
from tallymill.plans.orders.deliveries import ORDER_SCHEMA
from tallymill.plans.orders.spend import compute_spend_stats
from tallymill.sources.delimited import read_csv


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument("--input", required=True, help="CSV file, folder or pattern")
    add_result_arguments(parser)
    args = parser.parse_args(argv)

    orders = read_csv(start_session("customer spend"), args.input, ORDER_SCHEMA)
    write_or_show_result(compute_spend_stats(orders), "customer_spend", args)


if __name__ == "__main__":
    main()
