from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm import queries
from tallymill.llm.__main__ import QUERIES, main
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tallymill.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows
from tests.test_lost_executors import losing_shuffle_files


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_consumes_output_of_previous_stage(spark):
    original = prose(1, 200_000)
    texts = [
        None,
        "12 345",
        original,
        original,
        original.upper(),
        *(prose(seed, 50) for seed in range(2, 30)),
    ]
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 7 else "en",
            None if doc_id % 2 else "web",
            None,
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_extra_columns(
        make_df(spark, rows, queries.SCHEMAS["documents"]),
        "language",
        "hash",
        "bits",
        "mix",
        "length",
    )
    input_columns = docs_df.columns
    counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, "unused"), "stage")
        counts_by_stage.append(
            Counter(
                row.doc_id
                for row in docs_df.collect()
                if "piece" not in row or row.piece == 0
            )
        )
    unique_doc_ids = list(range(5, len(texts)))
    assert [sorted(counts.elements()) for counts in counts_by_stage[:3]] == [
        [2, 3, 4, *unique_doc_ids],
        [3, 4, *unique_doc_ids],
        [3, *unique_doc_ids],
    ]
    assert (
        set(counts_by_stage[3].values()) == {1, 2}
        and counts_by_stage[4] == counts_by_stage[3]
    )


def test_pipeline_handles_edge_case_and_duplicate_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    docs_df.union(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {3, 5, 6, 7, 8}


def test_unlabelled_corpus_is_never_silently_dropped(spark, tmp_path):
    labelled_df = make_documents_df(
        spark, [prose(1, 50), None, "12", "日本語のテキスト"]
    )
    labelled_df.limit(1).write.parquet(f"{tmp_path}/examples")
    unlabelled_df = labelled_df.replace("en", None, "lang")
    unlabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.warns(UserWarning, match="language label"):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, "unused"
        )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 3]

    cli_args = ["--tables", str(tmp_path), "--output", str(tmp_path)]
    with pytest.raises(ValueError, match="No language was learned"):
        corpus_pipeline.main(cli_args)
    corpus_pipeline.main([*cli_args, "--language-examples", f"{tmp_path}/examples"])
    sequences = spark.read.parquet(f"{tmp_path}/training_sequences").collect()
    assert {piece.doc_id for sequence in sequences for piece in sequence.pieces} == {0}


@pytest.mark.parametrize(
    "query", [*QUERIES.values(), corpus_pipeline.run], ids=[*QUERIES, "pipeline"]
)
def test_empty_tables_return_empty_results(spark, empty_corpus, tmp_path, query):
    options = {}
    if query is queries.document_changes:
        options = {"manifest_dir": f"{tmp_path}/manifest", "root": None}
        queries.document_manifest(spark, empty_corpus).write.parquet(
            options["manifest_dir"]
        )
    assert query(spark, empty_corpus, **options).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.packed_pieces,
        queries.repaired_conversations,
        queries.document_manifest,
    ],
)
def test_query_recovers_from_lost_shuffle_files(spark, typical_dir, as_if_large, query):
    expected = collect_rows(query(spark, typical_dir))
    with losing_shuffle_files(spark):
        assert_same_rows(query(spark, typical_dir), expected)


def test_cli_writes_query_output(spark, typical_dir, tmp_path):
    main(["page_main_texts", "--tables", typical_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/page_main_texts").columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


def test_job_writes_sequences_containing_tokens_of_retained_documents(spark, tmp_path):
    texts = [prose(seed, 150 * seed) for seed in range(1, 13)]
    make_documents_df(spark, [texts[0], None, *texts], first_id=-2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main(["--tables", str(tmp_path), "--output", str(tmp_path)])

    pieces_by_doc = {}
    for sequence in spark.read.parquet(f"{tmp_path}/training_sequences").collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= queries.SEQUENCE_TOKENS
        for piece, chunk in zip(
            sequence.pieces,
            np.split(token_ids, [piece.offset for piece in sequence.pieces[1:]]),
        ):
            pieces_by_doc.setdefault(piece.doc_id, {})[piece.piece] = chunk.tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    assert {
        doc_id: sum((chunk for _, chunk in sorted(pieces.items())), [])
        for doc_id, pieces in pieces_by_doc.items()
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in enumerate(texts)
    }
