"""Bin-pack documents into as few training sequences as possible, with an optimality certificate.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. Dual feasible
functions (Fekete and Schepers, "New classes of fast lower bounds for bin packing problems", 2001)
give a lower bound on each partition's sequence count. Partitions that exceed their bound exchange
the pieces of their unfilled sequences in a shuffle, and those pieces are repacked.
"""

import itertools
import logging
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.columns import unused_column_name
from tallymill.llm.tokenizing import broadcast_encoder
from tallymill.llm.workers import (
    lengths_to_offsets,
    unflatten_bytes,
    offsets_to_segment_ids,
    prepare_workers,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tallymill.storage.scratch import materialize, materialize_and_count

log = logging.getLogger(__name__)

PIECES_PER_PARTITION = 50_000
_DUAL_FEASIBLE_PARAMS = range(1, 21)
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, filled boolean, "
    "partition bigint, sequences bigint, lower_bound bigint"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``(key, piece, start, length, ids)``. Every piece except a document's last has exactly
    ``capacity`` tokens. ``start`` is the piece's token offset in the document, and ``ids`` holds its
    token ids as little-endian 32-bit integers. Null or empty text yields a single one-token piece.
    Duplicate rows yield duplicate pieces, other columns are ignored, and empty input yields no rows.
    A task needs memory for roughly 30 times the size of a text.
    """
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    split_batches = partial(
        _tokenize_and_split,
        encoder=broadcast_encoder(docs.sparkSession, tokenizer_path),
        capacity=capacity,
        end_id=end_id,
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(split_batches, schema).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int | None = None,
) -> DataFrame:
    """Pack pieces by ``length``, adding or replacing ``sequence_id``, ``offset`` and ``certificate``.

    Every row, including duplicates, is placed exactly once, and offsets are contiguous from 0. A
    length that is null or not between 1 and ``capacity`` raises an error. Ties in length are broken
    by row order.

    ``certificate`` holds the ``partition`` that last packed the piece, the number of ``sequences``
    that partition used and its ``lower_bound``; if the two are equal, the partition's packing is
    optimal. Exchange rounds continue until no optimality gap remains or a round saves no sequences,
    up to ``exchanges`` rounds if given. Empty input yields no rows.
    """
    prepare_workers(pieces.sparkSession)
    row_id_col = unused_column_name(pieces)
    indexed, piece_count = materialize_and_count(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    length = col("length").cast("bigint")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error("A piece does not fit a sequence.")
    )
    # Start with each piece in its own sequence.
    pending = indexed.select(
        indexed[row_id_col].alias("row"), validated_length.alias("length")
    ).selectExpr("row", "length", "row AS sequence_id", "0L AS offset")
    placements = _pack_and_exchange(
        pending, piece_count, capacity, partition_pieces, exchanges
    )
    placement_col = row_id_col + "place"
    certificate = struct("partition", "sequences", "lower_bound").alias("certificate")
    lookup = placements.select(
        col("row").alias(row_id_col),
        struct("sequence_id", "offset", certificate).alias(placement_col),
    )
    output_columns = {
        name: col(placement_col)[name]
        for name in ("sequence_id", "offset", "certificate")
    }
    return (
        indexed.join(lookup, row_id_col)
        .withColumns(output_columns)
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate each sequence's token ids in offset order.

    Returns ``(sequence_id, ids, pieces)``, where ``pieces`` lists each piece's ``offset``, ``key`` and ``piece``.
    """
    parts = array_sort(collect_list(struct("offset", key, "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts", lit(b""), lambda acc, part: concat(acc, part["ids"])
            ).alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces and return each one's sequence (as the index of that sequence's first piece) and offset."""
    first_pieces = [0] * len(lengths)
    offsets = [0] * len(lengths)
    sequences_by_free_space: dict[int, list[int]] = {}
    # Bit n is set while some sequence has exactly n tokens of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, sequence = capacity, piece
        first_pieces[piece], offsets[piece] = sequence, capacity - free_space
        sequences_by_free_space.setdefault(free_space - length, []).append(sequence)
        free_space_mask |= 1 << free_space - length
    return np.array(first_pieces, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual feasible function transforms lengths so that pieces that fit together still do, so the
    sum of the transformed lengths bounds the sequence count. The functions used here drop pieces
    below a threshold, round pieces that leave less free space than the threshold up to full
    capacity, and then round down with a step function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    # Sizes below index `low` are dropped; those from index `high` on count as a full sequence.
    thresholds = np.unique(np.concatenate([[0], sizes, capacity - sizes + 1]))
    thresholds = thresholds[2 * thresholds <= capacity + 1]
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    full_sequence_counts = counts.sum() - lengths_to_offsets(counts)[high]

    def compute_bound(transformed_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(transformed_sizes * counts)
        return int(
            (
                full_sequence_counts
                - (prefix_sums[low] - prefix_sums[high]) // scaled_capacity
            ).max()
        )

    best = compute_bound(sizes, capacity)
    for steps in _DUAL_FEASIBLE_PARAMS:
        scaled = sizes * (steps + 1)
        rounded = np.where(
            scaled % capacity, scaled // capacity * capacity, sizes * steps
        )
        best = max(best, compute_bound(rounded, capacity * steps))
    return best


def _pack_and_exchange(
    pending: DataFrame,
    pending_count: int,
    capacity: int,
    partition_pieces: int,
    exchanges: int | None,
) -> DataFrame:
    """Pack the pending pieces over successive exchange rounds and return their placements.

    Sequences move between partitions whole, so an exchange never increases the sequence count.
    """

    def pack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    needs_repacking = expr("sequences > lower_bound AND NOT filled")
    is_first_piece = col("offset") == 0
    finalized = []
    first_partition_id = 0
    previous_sequence_count = pending_count
    for exchange in itertools.count():
        num_partitions = max(1, math.ceil(pending_count / partition_pieces))
        partition_id = (
            pmod(xxhash64("sequence_id", lit(exchange)), lit(num_partitions))
            + first_partition_id
        )
        packed = (
            pending.withColumn("partition", partition_id)
            .groupBy("partition")
            .applyInArrow(pack, _PLACEMENT_SCHEMA)
        )
        placements = materialize(packed, "places")
        pending_count, sequence_count, pending_sequence_count = placements.agg(
            count_if(needs_repacking),
            count_if(is_first_piece),
            count_if(is_first_piece & needs_repacking),
        ).first()
        log.info(
            "Packing pass %d: %d sequences, of which %d may be improved.",
            exchange,
            sequence_count,
            pending_sequence_count,
        )
        if (
            not pending_count
            or exchange == exchanges
            or num_partitions == 1
            or sequence_count == previous_sequence_count
        ):
            break
        finalized.append(placements.filter(~needs_repacking))
        pending = placements.filter(needs_repacking).select(
            "row", "length", "sequence_id", "offset"
        )
        first_partition_id = first_partition_id + num_partitions
        previous_sequence_count = pending_sequence_count
    return reduce(DataFrame.union, finalized, placements)


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keeping the existing packing if it uses fewer sequences.

    A sequence's id is the row id of its first piece.
    """
    pieces = pieces.sort_by("row")
    row_ids, lengths, sequence_ids, offsets = (
        pieces[name].to_numpy() for name in ("row", "length", "sequence_id", "offset")
    )
    first_pieces, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        sequence_ids = row_ids[first_pieces]
        offsets = new_offsets
    unique_sequence_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "filled": np.bincount(sequence_indices, lengths)[sequence_indices]
            == capacity,
            "partition": pieces["partition"],
            "sequences": np.full(len(row_ids), len(unique_sequence_ids)),
            "lower_bound": np.full(len(row_ids), lower_bound(lengths, capacity)),
        }
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(pc.binary_length(batch["text"])):
            ids, doc_offsets = encoder.value.encode(batch["text"][row_slice])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(doc_offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            piece_token_ids = unflatten_bytes(
                ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            columns = [
                batch["key"][row_slice].take(doc_indices),
                piece_indices.astype(np.int32),
                piece_indices * capacity,
                lengths,
                piece_token_ids,
            ]
            yield pa.record_batch(columns, ["key", "piece", "start", "length", "ids"])
