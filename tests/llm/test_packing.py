import functools
import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    lower_bound,
    pack_pieces,
)
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read,
    with_extra_columns,
)
from tests.support import make_df

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def tokenize_and_chunk(texts: list[str | None], capacity: int) -> list[list[list[int]]]:
    encodings = Tokenizer.from_file(TOKENIZER).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids_by_doc = [[*encoding.ids, 0] for encoding in encodings]
    return [
        [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
        for ids in ids_by_doc
    ]


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def brute_force_min_sequences(lengths: list[int], capacity: int) -> int:
    @functools.cache
    def search(remaining: tuple[int, ...], free_space: int) -> int:
        choices = (
            (length, remaining[:i] + remaining[i + 1 :])
            for i, length in enumerate(remaining)
        )
        sequence_counts = (
            (
                search(rest, free_space - n)
                if n <= free_space
                else 1 + search(rest, capacity - n)
            )
            for n, rest in choices
        )
        return min(sequence_counts, default=0)

    return search(tuple(sorted(lengths)), 0)


def test_packed_pieces_covers_all_tokens_with_near_optimal_sequence_count(
    spark, typical_dir
):
    docs = read(typical_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            piece_idx,
            2048 * piece_idx,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc, pieces in zip(
            docs, tokenize_and_chunk([doc["text"] for doc in docs], 2048)
        )
        for piece_idx, ids in enumerate(pieces)
    ]
    rows = queries.packed_pieces(spark, typical_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        rows[0].lower_bound
        <= count_sequences(rows, 2048)
        <= 1.005 * rows[0].lower_bound
    )


def test_edge_case_and_duplicate_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join("a" * 63), " ".join("a" * 64), prose(1, 3_000)]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "key", "length", "ids"
    )
    packed_df = pack_pieces(
        with_extra_columns(
            split_into_pieces(docs_df.union(docs_df), TOKENIZER, 64),
            "offset",
            "row",
            "partition",
        ),
        64,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"),
            [piece.offset for piece in sequence.pieces[1:]],
        )
        actual += [
            (piece.doc_id, piece.piece, ids.tolist())
            for piece, ids in zip(sequence.pieces, chunks)
        ]
    expected = [
        (doc_id, piece_idx, ids)
        for doc_id, pieces in enumerate(tokenize_and_chunk(texts, 64))
        for piece_idx, ids in enumerate(pieces)
    ]
    assert sorted(actual) == sorted(expected * 2)


def test_lower_bound_never_exceeds_optimum_and_is_tighter_than_volume_bound():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.choice([7, 10, 25, 64])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        num_sequences = len(set(best_fit_decreasing(lengths, capacity)[0]))
        volume_bound = math.ceil(lengths.sum() / capacity)
        assert (
            volume_bound
            <= lower_bound(lengths, capacity)
            <= brute_force_min_sequences(lengths.tolist(), capacity)
            <= num_sequences
        )
    assert lower_bound(np.full(30, 35), 100) == 15


def test_best_fit_picks_sequence_with_least_remaining_capacity():
    first_piece_indices, offsets = best_fit_decreasing(np.array([2, 12, 10, 9, 1]), 20)
    assert (first_piece_indices.tolist(), offsets.tolist()) == (
        [1, 1, 2, 2, 2],
        [12, 0, 0, 10, 19],
    )


def test_exchanging_pieces_between_suboptimal_partitions_reduces_sequence_count(spark):
    rng = random.Random(5)
    pieces_df = make_df(
        spark, [(rng.randint(18, 48),) for _ in range(3_000)], "length bigint"
    )
    baseline_rows, exchanged_rows = (
        pack_pieces(pieces_df, 100, partition_pieces=100, exchanges=n).collect()
        for n in (0, 3)
    )
    assert len(exchanged_rows) == 3_000 and count_sequences(
        exchanged_rows, 100
    ) < count_sequences(baseline_rows, 100)
    assert all(
        row.certificate.lower_bound <= row.certificate.sequences
        for row in exchanged_rows
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(make_df(spark, [(length,)], "length bigint"), 10)
