"""Run a training-data operator over a directory of Parquet corpus tables."""

import inspect

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    start_session,
)
from tallymill.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_embeddings,
        queries.document_languages,
        queries.packed_pieces,
        queries.chat_transcripts,
        queries.document_token_counts,
        queries.exact_copies,
        queries.document_toxicity,
        queries.page_main_texts,
        queries.source_mix,
        queries.near_copies,
        queries.benchmark_leaks,
        queries.decontaminated_documents,
        queries.repaired_conversations,
        queries.document_manifest,
        queries.document_changes,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    subparsers = parser.add_subparsers(
        title="queries", dest="query", metavar="QUERY", required=True
    )
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="folder with one <name>.parquet per corpus table",
        )
        for option in inspect.getfullargspec(query).kwonlyargs:
            subparser.add_argument(f"--{option.replace('_', '-')}", required=True)
        add_result_arguments(subparser)
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    options = {
        option: getattr(args, option)
        for option in inspect.getfullargspec(query).kwonlyargs
    }
    write_or_show_result(
        query(start_session(args.query), args.tables, **options), args.query, args
    )


if __name__ == "__main__":
    main()
