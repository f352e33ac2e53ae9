"""Turn freight quote sentences into the folders extracted.csv and extracted.json."""

from tallymill.jobs.common import create_job_parser, start_session
from tallymill.plans.freight import sentences
from tallymill.sources.lines import read_lines


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument("--input", required=True, help="text file, folder or pattern")
    parser.add_argument(
        "--output", required=True, help="folder in which both outputs are replaced"
    )
    parser.add_argument(
        "--audit",
        action="store_true",
        help="read both outputs back and count their records",
    )
    args = parser.parse_args(argv)

    spark = start_session("transfer costs")
    sentences.write_outputs(
        sentences.extract_fields(read_lines(spark, args.input, "text")), args.output
    )
    print(sentences.describe_outputs(spark, args.output))
    if args.audit:
        sentences.audit_outputs(spark, args.output).show()
        print(f"The counts of each data file are in {args.output}/audit")


if __name__ == "__main__":
    main()
