"""SimHash near-duplicate detection: link fingerprints by Hamming distance and find connected components."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct, xxhash64

from tallymill.llm.trie_join import NODE_PAIR_ROWS, find_hamming_edges
from tallymill.llm.workers import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    make_text_udf,
    sanitize_text,
)
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_lookup
from tallymill.storage.scratch import materialize

SEED = 42
_SHINGLES_PER_STEP = 2**17
_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
    node_pair_rows: int = NODE_PAIR_ROWS,
) -> DataFrame:
    """Return ``(key, fingerprint, component_id)`` for every row, with the fingerprint as 16 hex digits.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum key in the row's connected component, and is null only if all of its keys are null.
    Null texts and texts without words have fingerprint zero and are linked like any other.
    Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)),
        "bigint",
    )
    fingerprints = materialize(
        docs.select(
            col(key).alias("id"), fingerprint_udf(sanitize_text(text)).alias("bits")
        ),
        "simhashes",
    )
    # Deduplicate fingerprints before the trie join, so large groups of exact copies generate no pairs.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("bits").agg(F.min("id").alias("first_id")),
        "different-simhashes",
    )
    roots = connected_components(
        find_hamming_edges(
            distinct_fingerprints.select("bits"), max_distance, node_pair_rows
        )
    )
    components = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "bits"), "bits", "left"
        ).select("bits", coalesce("root", "bits").alias("root"), "first_id"),
        "simhash-groups",
    )
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = join_lookup(components, component_ids, "root").select(
        "bits", "component_id"
    )
    return join_lookup(fingerprints, groups, "bits").select(
        col("id").alias(key),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each near-duplicate group, preserving all columns.

    Rows are identified by key and text, so each text is evaluated separately even if its key is null
    or not unique. Ties on the key are broken by text hash, and exact duplicate rows are kept or
    dropped together.
    """
    key_col = docs[f"`{key}`"]
    text_col = docs[f"`{text}`"]
    row_id = struct(
        key_col.isNull().alias("last"),
        key_col.alias("key"),
        xxhash64(text_col).alias("hash"),
    )
    texts = docs.select(row_id.alias("id"), text_col.alias("text"))
    groups = near_duplicate_groups(texts, "text", "id", shingle_words, max_distance)
    duplicate_ids = materialize(
        groups.filter("id != component_id").select("id").distinct(), "near-duplicates"
    )
    return docs.join(duplicate_ids, row_id == duplicate_ids["id"], "left_anti")


def compute_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all the words of a shorter text. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates.
    """
    data, word_starts, text_offsets = _normalize_words(texts)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_ids = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = (
        word_starts[np.minimum(first_words + shingle_words, text_offsets[1:][text_ids])]
        - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(first_words), _SHINGLES_PER_STEP):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_STEP)
        shingles = map(
            data.__getitem__, map(slice, starts[batch].tolist(), ends[batch].tolist())
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        # Sum eight one-byte counters per uint64, capping runs at 255 shingles to avoid overflow.
        run_starts = np.flatnonzero(
            (np.diff(text_ids[batch], prepend=-1) != 0)
            | (np.arange(len(hashes)) % 255 == 0)
        )
        np.add.at(
            bit_counts,
            text_ids[batch][run_starts],
            np.add.reduceat(bits.view(np.uint64), run_starts)
            .view(np.uint8)
            .astype(np.int64),
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _normalize_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased, space-terminated words, their byte offsets, and each text's word offsets."""
    raw, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_word_byte = data != ord(" ")
    follows_word_byte = np.roll(is_word_byte, 1)
    packed = data[is_word_byte | follows_word_byte]
    word_starts = np.append(0, np.flatnonzero(packed == ord(" ")) + 1)
    return (
        packed.tobytes(),
        word_starts,
        np.searchsorted(
            np.flatnonzero(is_word_byte & ~follows_word_byte), byte_offsets
        ),
    )
