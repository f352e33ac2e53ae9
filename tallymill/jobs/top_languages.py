"""Rank the most used and most wanted languages from survey CSV files with a header row."""

from tallymill.jobs.common import create_job_parser, start_session
from tallymill.plans.survey.mentions import (
    ANSWER_COLUMNS,
    DEFAULT_TOP_K,
    publish_top_languages,
    get_ranking_path,
)
from tallymill.sources.delimited import read_csv_with_header
from tallymill.storage.files import data_files


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument("--input", required=True, help="CSV file, folder or pattern")
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the ranking folders are replaced",
    )
    parser.add_argument(
        "--question", choices=list(ANSWER_COLUMNS), help="rank only this question"
    )
    parser.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="length of a ranking"
    )
    parser.add_argument(
        "--no-answer",
        default="",
        help="text of a cell that stands for no answer, such as NA",
    )
    args = parser.parse_args(argv)

    spark = start_session("top languages")
    responses = read_csv_with_header(spark, args.input, nullValue=args.no_answer)
    for question in [args.question] if args.question else ANSWER_COLUMNS:
        publish_top_languages(responses, question, args.output, args.top).show(
            10, truncate=False
        )
        print(
            *data_files(spark, get_ranking_path(args.output, question, args.top)),
            sep="\n"
        )


if __name__ == "__main__":
    main()
