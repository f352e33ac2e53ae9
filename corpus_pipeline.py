"""Pipeline from raw documents to packed training sequences. Each stage is materialized before the next runs.

Every stage processes whole texts, so each text must fit in a task's memory. Empty input gives empty output.
All stages but the last preserve their input columns and values, including any extra columns.
"""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.common import (
    add_result_arguments,
    write_or_show_result,
    create_job_parser,
    start_session,
)
from tallymill.llm import exact_dedup, language, queries, simhash
from tallymill.storage.scratch import ScratchTable


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Filter out documents with no dominant known language, including all null and empty texts.

    If ``model`` is not given, one is trained on the documents. Rows with a null ``lang`` are excluded from
    training but scored like any other. If there is no usable training data, the stage warns and drops only
    texts that contain no letters. Duplicate rows are either all kept or all dropped.
    """
    if model is None and not (model := language.train_language_model(docs)).languages:
        if not docs.isEmpty():
            warnings.warn(
                "No document has a language label, so none is rejected for its language.",
                stacklevel=2,
            )
        return docs.filter(language.has_letter())
    return language.filter_by_language_score(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash fingerprints linked by a Hamming distance of at most 3.

    Texts with no words form one cluster, and duplicate rows are either all kept or all dropped. A text
    with a null or non-unique id is evaluated independently.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    A null source is its own group, and a null text has zero words. Copies keep their id, and rows that
    share an id get the same number of copies. Rows with a null id are sampled by their text.
    """
    return queries.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a training sequence. A null text is one token."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed position of each document chunk."""
    return _apply_stages(spark, sf_dir, STAGES)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, model: language.LanguageModel | None = None
) -> DataFrame:
    """Run the same pipeline as :func:`run`, but return one row of token ids per sequence.

    Language filtering is mandatory here: an unlabeled corpus raises an error unless ``model`` is given.
    """
    model = model or language.train_language_model(
        queries.read_corpus_table(spark, sf_dir, "documents")
    )
    (name, language_filter), *middle_stages, _ = STAGES
    return queries.build_token_sequences(
        _apply_stages(
            spark,
            sf_dir,
            [(name, partial(language_filter, model=model)), *middle_stages],
        )
    )


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages in order, releasing each intermediate table once the next one is written."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch_table = ScratchTable(spark, "corpus")
    for _, stage in stages:
        docs = scratch_table.save(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = create_job_parser(__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--language-examples",
        help="Parquet table of doc_id, text and lang; default: the documents",
    )
    add_result_arguments(parser)
    args = parser.parse_args(argv)

    spark = start_session("training_sequences")
    model = (
        language.train_language_model(spark.read.parquet(args.language_examples))
        if args.language_examples
        else None
    )
    write_or_show_result(
        build_training_sequences(spark, args.tables, model), "training_sequences", args
    )


if __name__ == "__main__":
    main()
