"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are runs of whole pre-tokens and whose nodes hold
subtree character and token counts. An edit locates the affected leaves by character count,
re-encodes only their text, and updates their ancestors' sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, sort_array, struct

from tallymill.llm.columns import unused_column_name
from tallymill.llm.tokenizing import Encoder, broadcast_encoder
from tallymill.llm.words import split_into_chunks
from tallymill.llm.workers import (
    SLICE_BYTES,
    flatten_bytes,
    iter_slices,
    make_text_udf,
    sanitize_text,
)
from tallymill.operators.joins import join_nullable_keys

CHUNKS_PER_LEAF = 32
# A leaf boundary depends on one character before it and two after it.
CONTEXT_BEFORE, CONTEXT_AFTER = 2, 1
TOKEN_COUNT_TYPE = "count bigint, tree binary, encoded_chars bigint"
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text: str = "text", output: str = "tokens"
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of ``count``, ``tree`` and ``encoded_chars``.

    ``count`` exactly matches the tokenizer's count for the full text without special tokens, and is 0
    for null. Persist the result to update counts incrementally later. Rows are processed independently,
    including duplicates, and empty input returns no rows. A task needs memory for roughly 30 times the
    size of a text.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        trees = [
            SegmentTree.over(
                _build_leaves(prefix_sums, _num_leaves(prefix_sums, CHUNKS_PER_LEAF))
            )
            for prefix_sums in _chunk_prefix_sums(texts, encoder.value)
        ]
        return _build_count_structs(
            trees,
            _compute_checksums(texts, encoder.value),
            [tree.characters for tree in trees],
        )

    return docs.withColumn(
        output,
        make_text_udf(docs.sparkSession, count_batch, TOKEN_COUNT_TYPE, SLICE_BYTES)(
            sanitize_text(text)
        ),
    )


def attach_edits(
    docs: DataFrame, edit_log: DataFrame, key: str = "doc_id", output: str = "edits"
) -> DataFrame:
    """Collect ``(key, start, end, replacement)`` log rows into an array per document for :func:`apply_edits`.

    Log rows are deduplicated, with partial aggregation before the shuffle. Edits to the same range are
    ordered by replacement. A document's distinct edits must fit in a task's memory, as must its text.
    Documents without edits get null and edits without a document are ignored, so either input may be empty.
    """
    edits = sort_array(collect_set(struct("start", "end", "replacement")))
    return join_nullable_keys(
        docs.drop(output), edit_log.groupBy(key).agg(edits.alias(output)), [key], "left"
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str,
    edits: str = "edits",
    text: str = "text",
    tokens: str = "tokens",
) -> DataFrame:
    """Apply edits to ``text`` and update ``tokens`` with the new count, tree and number of re-encoded characters.

    ``edits`` is an array of ``(start, end, replacement)``, with code point offsets into the unedited text
    and ``end`` exclusive. Offsets past the end of the text are clamped. An edit that overlaps an earlier
    one starts where that one ends, and edits with the same start are applied in array order. Edits with
    a null start or end are ignored, a null replacement deletes the range, and a null text becomes empty.
    The tree is rebuilt if it is null or was built for a different text or tokenizer. Rows are processed
    independently, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def edit_batch(texts: pa.Array, trees: pa.Array, edit_lists: pa.Array) -> pa.Array:
        slices = iter_slices(pc.binary_length(texts))
        return pa.concat_arrays(
            [
                _edit_texts(texts[rows], trees[rows], edit_lists[rows], encoder.value)
                for rows in slices
            ]
        )

    temp_name = unused_column_name(docs)
    edit_udf = arrow_udf(edit_batch, f"text string, {TOKEN_COUNT_TYPE}")
    edited = docs.withColumn(
        temp_name,
        edit_udf(sanitize_text(text), col(tokens)["tree"], col(edits).cast(EDITS_TYPE)),
    )
    result_col = edited[temp_name]
    return edited.withColumns(
        {text: result_col["text"], tokens: result_col.dropFields("text")}
    ).drop(temp_name)


class SegmentTree:
    """Character and token counts per node, in heap order: node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), "<i4")
        sums[width : width + len(leaves)] = leaves
        tree = cls(sums)
        tree._add_up(width, 2 * width - 1)
        return tree

    @classmethod
    def load(cls, serialized: bytes) -> "SegmentTree":
        return cls(np.frombuffer(serialized, "<i4").reshape(-1, 2).copy())

    def dump(self, checksum: bytes) -> bytes:
        """Serialize the tree, storing ``checksum`` in the eight bytes of the unused node 0."""
        return checksum + self.sums[1:].tobytes()

    @property
    def characters(self) -> int:
        return self.sums.item(1, 0)

    @property
    def tokens(self) -> int:
        return self.sums.item(1, 1)

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return ``(node, start, end)`` for the leaf containing ``offset``, which is clamped to the text."""
        offset = max(0, min(offset, self.characters - 1))
        node = 1
        start = 0
        while 2 * node < len(self.sums):
            left_chars = self.sums.item(2 * node, 0)
            node, start = (
                (2 * node, start)
                if offset < start + left_chars
                else (2 * node + 1, start + left_chars)
            )
        return node, start, start + self.sums.item(node, 0)

    def replace(self, updates: list[tuple[int, int, np.ndarray]]) -> None:
        """Replace ranges of leaves, given as sorted ``(first node, last node, new leaves)`` tuples."""
        if all(len(leaves) == last - first + 1 for first, last, leaves in updates):
            for first, last, leaves in updates:
                self.sums[first : last + 1] = leaves
                self._add_up(first, last)
            return
        parts, node = [], len(self.sums) // 2
        for first, last, leaves in updates:
            parts += [self.sums[node:first], leaves]
            node = last + 1
        leaves = np.concatenate([*parts, self.sums[node:]])
        self.sums = SegmentTree.over(leaves[leaves[:, 0] > 0]).sums

    def _add_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[2 * first : 2 * last + 2]
            self.sums[first : last + 1] = children[::2] + children[1::2]


@dataclass
class _EditRegion:
    """A run of adjacent leaves affected by edits, with its character range and the fragments of its new text."""

    first: int
    last: int
    start: int
    end: int
    pieces: list[str]


def _edit_texts(
    texts: pa.Array, serialized_trees: pa.Array, edit_lists: pa.Array, encoder: Encoder
) -> pa.Array:
    trees = []
    edited_texts = []
    regions_per_doc = []
    region_texts = []
    rows = zip(
        texts.to_pylist(),
        _compute_checksums(texts, encoder),
        serialized_trees.to_pylist(),
        edit_lists.to_pylist(),
    )
    for text, checksum, serialized, edits in rows:
        edits = edits or []
        if serialized and serialized.startswith(checksum):
            tree = SegmentTree.load(serialized)
        else:
            # A no-op edit on a single-leaf tree forces the whole text to be re-encoded.
            tree = SegmentTree.over(np.array([[len(text), 0]]))
            edits = [{"start": 0, "end": 0, "replacement": ""}, *edits]
        regions = _build_edit_regions(text, tree, edits)
        fragments, cursor = [], 0
        for region in regions:
            region_texts.append("".join(region.pieces))
            fragments += [text[cursor : region.start], region_texts[-1]]
            cursor = region.end
        trees.append(tree)
        regions_per_doc.append(regions)
        edited_texts.append("".join([*fragments, text[cursor:]]))

    region_prefix_sums = _chunk_prefix_sums(
        pa.array(region_texts, pa.large_string()), encoder
    )
    encoded_chars = []
    for tree, regions in zip(trees, regions_per_doc):
        updates = []
        for region, prefix_sums in zip(regions, region_prefix_sums):
            # Let leaves grow to twice their target size before adding more leaves to the tree.
            leaf_count = max(
                region.last - region.first + 1,
                _num_leaves(prefix_sums, 2 * CHUNKS_PER_LEAF),
            )
            updates.append(
                (region.first, region.last, _build_leaves(prefix_sums, leaf_count))
            )
        tree.replace(updates)
        encoded_chars.append(sum(int(leaves[:, 0].sum()) for _, _, leaves in updates))
    edited_texts = pa.array(edited_texts, pa.string())
    count_structs = _build_count_structs(
        trees, _compute_checksums(edited_texts, encoder), encoded_chars
    )
    return pa.StructArray.from_arrays(
        [edited_texts, *count_structs.flatten()], ["text", *count_structs.type.names]
    )


def _build_edit_regions(
    text: str, tree: SegmentTree, edits: list[dict | None]
) -> list[_EditRegion]:
    valid_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    regions: list[_EditRegion] = []
    cursor = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["end"], start), len(text))
        first_leaf, region_start, _ = tree.locate(start - CONTEXT_BEFORE)
        last_leaf, _, region_end = tree.locate(end + CONTEXT_AFTER - 1)
        if regions and first_leaf <= regions[-1].last:
            region = regions[-1]
            region.last, region.end = last_leaf, region_end
        else:
            if regions:
                regions[-1].pieces.append(text[cursor : regions[-1].end])
            regions.append(
                region := _EditRegion(
                    first_leaf, last_leaf, region_start, region_end, []
                )
            )
            cursor = region_start
        region.pieces += [text[cursor:start], edit["replacement"] or ""]
        cursor = end
    if regions:
        regions[-1].pieces.append(text[cursor : regions[-1].end])
    return regions


def _chunk_prefix_sums(texts: pa.Array, encoder: Encoder) -> Iterator[np.ndarray]:
    """Yield, for each text, the cumulative character and token counts at its chunk boundaries."""
    chunks = split_into_chunks(texts)
    prefix_sums = np.column_stack(
        [chunks.character_bounds(), encoder.token_bounds(chunks)]
    )
    offsets = chunks.bounds.tolist()
    return (prefix_sums[start : end + 1] for start, end in zip(offsets, offsets[1:]))


def _num_leaves(prefix_sums: np.ndarray, chunks_per_leaf: int) -> int:
    return max(1, -(-(len(prefix_sums) - 1) // chunks_per_leaf))


def _build_leaves(prefix_sums: np.ndarray, leaf_count: int) -> np.ndarray:
    boundaries = prefix_sums[
        np.arange(leaf_count + 1) * (len(prefix_sums) - 1) // leaf_count
    ]
    return boundaries[1:] - boundaries[:-1]


def _compute_checksums(texts: pa.Array, encoder: Encoder) -> list[bytes]:
    """Compute the checksums used to verify that a stored tree matches its text and tokenizer."""
    data, offsets = flatten_bytes(texts)
    return [
        xxhash.xxh64_digest(data[start:end], encoder.fingerprint)
        for start, end in pairwise(offsets.tolist())
    ]


def _build_count_structs(
    trees: list[SegmentTree], checksums: list[bytes], encoded_chars: list[int]
) -> pa.Array:
    columns = [
        pa.array([tree.tokens for tree in trees], pa.int64()),
        pa.array(
            [tree.dump(checksum) for tree, checksum in zip(trees, checksums)],
            pa.binary(),
        ),
        pa.array(encoded_chars, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["count", "tree", "encoded_chars"])
