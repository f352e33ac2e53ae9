"""Benchmark decontamination: find training documents that contain benchmark text.

A word-level suffix array is built for each document shard, and every suffix of every benchmark item
is searched in every shard. Documents are processed in their input partitions, so they are never
shuffled and a passage shared by many documents cannot become a hot key.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from tallymill.llm.columns import unused_column_name
from tallymill.llm.suffix_arrays import SuffixArray, SuffixSearch
from tallymill.llm.workers import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    offsets_to_segment_ids,
    prepare_workers,
    concat_ranges,
    iter_slices,
    sanitize_text,
)
from tallymill.operators.ordering import add_global_row_number
from tallymill.storage.scratch import ScratchTable, materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2**21
BLOCK_BYTES = 2**23

_EVIDENCE_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, spans: array<struct<word: bigint, words: bigint, start: bigint, "
    "end: bigint>>, matches: array<struct<item_id: {}, item_word: bigint, word: bigint, words: bigint>>>"
)
_MATCHES_PER_STEP = 2**19
# Words consist of ASCII letters, digits and any non-ASCII bytes. All other bytes map to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(256)
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    output: str = "contamination",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the ``output`` column, a struct of ``n_words``, ``n_hit``, ``spans`` and ``matches``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows
    are its n-grams of ``window`` words, or the whole item if it is shorter. A document word is a hit if
    an occurrence of a window covers it, and ``spans`` lists the runs of hits by word and code point offset.
    ``matches`` holds the longest verbatim match for each item that has a window in the document: its
    word offsets in the item and in the document, and its length. Ties go to the earliest match.

    Null or empty text has no words in either table, and an empty benchmark produces no hits. Duplicate
    items count once, and null is a valid item id. Documents are processed independently, so duplicates
    get identical results and empty input gives empty output. A text larger than ``shard_bytes`` gets its
    own shard and needs roughly 30 times its size in task memory.

    At most ``block_bytes`` of items, plus one item, are broadcast at a time. A larger benchmark takes
    one pass per block, and the documents are materialized between passes.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.select(
        col(item_key).alias("id"), sanitize_text(item_text).alias("text")
    ).distinct()
    evidence_type = _EVIDENCE_TYPE.format(items.schema["id"].dataType.simpleString())
    temp_col = unused_column_name(docs)
    scratch = ScratchTable(spark, "contamination")
    items_bc = None
    marked_df = docs.withColumn(temp_col, lit(None).cast(evidence_type))
    for block in _blocks(items, block_bytes):
        if items_bc is not None:
            marked_df = scratch.save(marked_df)
            items_bc.destroy()
        items_bc = spark.sparkContext.broadcast(_Items.of(block, window))
        marked_df = marked_df.withColumn(
            temp_col,
            _search_benchmark_block(
                sanitize_text(text), col(temp_col), items_bc, evidence_type, shard_bytes
            ),
        )
    evidence = col(temp_col).withField("matches", sort_array(col(temp_col)["matches"]))
    return marked_df.withColumn(output, evidence).drop(temp_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`mark_contamination` finds no hits."""
    temp_col = unused_column_name(docs) + "found"
    marked_df = mark_contamination(docs, benchmark, output=temp_col, **options)
    return marked_df.filter(marked_df[temp_col]["n_hit"] == 0).drop(temp_col)


def longest_matches(
    marked_df: DataFrame, key: str = "doc_id", evidence: str = "contamination"
) -> DataFrame:
    """Return each leaked item's match count, and the length and location of its longest match across all shards.

    Ties go to the smallest ``key``.
    """
    matches = marked_df.select(col(key).alias("key"), inline(col(evidence)["matches"]))
    longest = matches.groupBy("item_id").agg(
        expr("count(*) AS matches"),
        expr("min(struct(-words, key, item_word, word, words)) AS best"),
    )
    return longest.selectExpr(
        "item_id",
        "matches",
        "best.words",
        "best.item_word",
        f"best.key AS `{key}`",
        "best.word",
    )


class _TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[numbers[bounds[i]:bounds[i + 1]]]``."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = flatten_bytes(texts)
        folded = np.frombuffer(
            self._data.tobytes().translate(_CASE_FOLD_TABLE.lower()), np.uint8
        )
        is_word_byte = folded > 0
        mid_word = np.zeros(len(is_word_byte) + 1, bool)
        mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        mid_word[self._text_bounds] = False
        self._starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1
        encoded = unflatten_bytes(
            folded[is_word_byte], lengths_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.bounds = self._starts.searchsorted(self._text_bounds)

    def code_points(
        self, text: np.ndarray, first_word: np.ndarray, num_words: np.ndarray
    ) -> list[np.ndarray]:
        """Convert word spans to start and end code point offsets within their texts."""
        first_word = self.bounds[text] + first_word
        continuation_bytes = np.flatnonzero(self._data & 0xC0 == 0x80)
        byte_offsets = (
            self._text_bounds[text],
            self._starts[first_word],
            self._ends[first_word + num_words - 1],
        )
        text_start, start, end = (
            offset - continuation_bytes.searchsorted(offset) for offset in byte_offsets
        )
        return [start - text_start, end - text_start]


@dataclass(frozen=True)
class _Items:
    """A block of tokenized benchmark items.

    ``numbers`` holds the token ids, with -1 terminating each item. ``windows`` holds the window length
    of the item at each token position.
    """

    ids: pa.Array
    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Items":
        tokens = _TokenizedTexts(block["text"].combine_chunks())
        starts = tokens.bounds + np.arange(len(tokens.bounds))
        lengths = np.diff(tokens.bounds)
        window_lengths = np.repeat(
            lengths.clip(1, window).astype(np.int32), lengths + 1
        )
        token_ids = np.insert(tokens.numbers, tokens.bounds[1:], -1)
        return cls(
            block["id"].combine_chunks(),
            tokens.vocabulary,
            token_ids,
            starts,
            window_lengths,
        )

    def in_numbers_of(self, tokens: _TokenizedTexts) -> np.ndarray:
        id_map = (
            pc.index_in(self.vocabulary, tokens.vocabulary).fill_null(-1).to_numpy()
        )
        return np.append(id_map, -1)[self.numbers]


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the items in blocks of about ``block_bytes``, or a single empty block if there are no items."""
    # Add a fixed overhead, since an item with no text still takes up space.
    sized_df = items.withColumn(
        "bytes", expr("octet_length(text) + coalesce(octet_length(string(id)), 0) + 16")
    )
    cumulative_df = add_global_row_number(
        sized_df, [xxhash64("id", "text")], "number", running_sums={"so_far": "bytes"}
    )
    blocks_df = materialize(
        cumulative_df.selectExpr(
            "id", "text", f"(so_far - bytes) div {block_bytes} AS block"
        ),
        "items",
    )
    for block_id in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        yield blocks_df.filter(col("block") == block_id).toArrow()


def _search_benchmark_block(
    text: Column,
    prev_evidence: Column,
    items_bc: Broadcast,
    evidence_type: str,
    shard_bytes: int,
) -> Column:
    def search_shards(texts: pa.Array, evidence: pa.Array) -> pa.Array:
        shards = iter_slices(pc.binary_length(texts), shard_bytes)
        return pa.concat_arrays(
            [
                _search_shard(texts[shard], evidence[shard], items_bc.value)
                for shard in shards
            ]
        )

    return arrow_udf(search_shards, evidence_type)(text, prev_evidence)


def _search_shard(texts: pa.Array, prev_evidence: pa.Array, items: _Items) -> pa.Array:
    """Search one shard for ``items`` and merge the results with the evidence from previous blocks."""
    tokens = _TokenizedTexts(texts)
    suffix_array = SuffixArray(tokens.numbers, tokens.bounds)
    search = SuffixSearch(suffix_array, items.in_numbers_of(tokens))
    lengths, low, high = search.longest(np.arange(len(items.numbers)), items.windows)
    match_positions = np.flatnonzero(lengths == items.windows)

    # Deduplicate windows within and across items so that each one's occurrences are expanded only once.
    windows, window_ids = np.unique(
        np.stack([low, high, lengths])[:, match_positions], axis=1, return_inverse=True
    )
    occurrences = windows[1] - windows[0]
    ranks = concat_ranges(windows[0], occurrences)
    window = offsets_to_segment_ids(lengths_to_offsets(occurrences))

    text_idx, (prev_starts, prev_counts, *_) = _flatten_evidence_list(
        prev_evidence, "spans"
    )
    starts = np.concatenate(
        [
            suffix_array.order[ranks],
            suffix_array.starts[text_idx] + prev_starts.to_numpy(),
        ]
    )
    starts, counts = _merge_ranges(
        starts, np.concatenate([windows[2][window], prev_counts.to_numpy()])
    )
    text_idx = suffix_array.starts.searchsorted(starts, "right") - 1
    first_word = starts - suffix_array.starts[text_idx]
    spans = _listed(
        prev_evidence,
        "spans",
        text_idx,
        [first_word, counts, *tokens.code_points(text_idx, first_word, counts)],
    )
    n_hit = np.bincount(text_idx, counts, len(texts)).astype(np.int64)

    text_idx, item_idx, *match_fields = _longest_match_per_text_and_item(
        suffix_array, search, items, match_positions, window_ids.ravel(), ranks, window
    )
    prev_text_idx, prev_fields = _flatten_evidence_list(prev_evidence, "matches")
    fields = [
        pa.concat_arrays(pair)
        for pair in zip(
            prev_fields, [items.ids.take(item_idx), *map(pa.array, match_fields)]
        )
    ]
    matches = _listed(
        prev_evidence, "matches", np.concatenate([prev_text_idx, text_idx]), fields
    )
    return pa.StructArray.from_arrays(
        [np.diff(tokens.bounds), n_hit, spans, matches], prev_evidence.type.names
    )


def _longest_match_per_text_and_item(
    suffix_array: SuffixArray,
    search: SuffixSearch,
    items: _Items,
    match_positions: np.ndarray,
    window_ids: np.ndarray,
    ranks: np.ndarray,
    window: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return arrays of text index, item index, word offset in the item, word offset in the text, and length.

    The item suffix at ``match_positions[i]`` starts with window ``window_ids[i]``, and the text suffix
    with rank ``ranks[i]`` starts with window ``window[i]``.
    """
    num_suffixes = len(suffix_array.order)
    item_index = offsets_to_segment_ids(items.starts)
    text_rank_keys = np.unique(
        suffix_array.text_of_suffix[ranks] * num_suffixes + ranks
    )
    window_text_keys = np.unique(
        window * suffix_array.texts + suffix_array.text_of_suffix[ranks]
    )
    # Deduplicate an item's suffixes by their longest match in the shard, since they match every text identically.
    lengths, low, _ = search.longest(match_positions)
    _, unique_idx = np.unique(
        np.stack([item_index[match_positions], low, lengths]), axis=1, return_index=True
    )
    match_positions, window_ids = match_positions[unique_idx], window_ids[unique_idx]
    key_start, key_end = (
        window_text_keys.searchsorted((window_ids + step) * suffix_array.texts)
        for step in (0, 1)
    )

    best = np.zeros((5, 0), np.int64)
    for batch in iter_slices(key_end - key_start, _MATCHES_PER_STEP):
        text_counts = key_end[batch] - key_start[batch]
        text_idx, item_pos = window_text_keys[
            concat_ranges(key_start[batch], text_counts)
        ] % suffix_array.texts, np.repeat(match_positions[batch], text_counts)

        def restrict_to_text(
            *interval: np.ndarray, offset: np.ndarray = text_idx * num_suffixes
        ) -> list[np.ndarray]:
            return [text_rank_keys.searchsorted(offset + rank) for rank in interval]

        lengths, *interval = search.longest(
            item_pos, counts=lambda low, high: np.less(*restrict_to_text(low, high))
        )
        best = np.concatenate(
            [best, [text_idx, item_pos, lengths, *restrict_to_text(*interval)]], axis=1
        )
        best = best[:, np.lexsort((best[1], -best[2]))]
        best = best[
            :,
            np.unique(
                best[0] * len(items.ids) + item_index[best[1]], return_index=True
            )[1],
        ]

    text_idx, item_pos, lengths, low, high = best
    starts = np.append(suffix_array.order[text_rank_keys % num_suffixes], 0)
    earliest = np.minimum.reduceat(starts, np.stack([low, high], axis=1).ravel())[::2]
    return (
        text_idx,
        item_index[item_pos],
        item_pos - items.starts[item_index[item_pos]],
        earliest - suffix_array.starts[text_idx],
        lengths,
    )


def _merge_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return the resulting starts and lengths."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]] - starts[is_boundary[:-1]]


def _flatten_evidence_list(
    evidence: pa.Array, field_name: str
) -> tuple[np.ndarray, list[pa.Array]]:
    """Flatten a list field of ``evidence`` into each entry's text index and one array per entry field."""
    lists = pc.struct_field(evidence, field_name)
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).flatten()


def _listed(
    evidence: pa.Array, field_name: str, text: np.ndarray, fields: list
) -> pa.Array:
    """Group flat entries into one list per text. Inverse of :func:`_flatten_evidence_list`."""
    entries = pa.StructArray.from_arrays(
        fields, evidence.type[field_name].type.value_type.names
    )
    offsets = lengths_to_offsets(np.bincount(text, minlength=len(evidence))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, entries.take(np.argsort(text, kind="stable"))
    )
