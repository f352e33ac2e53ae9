"""Batch tokenization with a per-worker cache, so each distinct word is encoded only once."""

import os
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.words import Chunks, split_into_chunks
from tallymill.llm.workers import lengths_to_offsets, flatten_bytes, prepare_workers

CHUNK_CACHE_SIZE = 600_000
_CHUNKS_PER_CALL = 250
# Tokenized as a standalone word, and very rare in real text.
_SEPARATOR = " \x7f"
_PROBE_TEXT = "It's  a test:\n\n\t(naïve) 12,345.6 words, ΟΔΟΣ   and e.g. snake_case... <|endoftext|>!\r\nEnd.  "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Caching encoder that returns the same IDs as a ``tokenizers`` file, without added special tokens, but much faster.

    Requires a tokenizer that pre-tokenizes text into words, numbers and punctuation before merging
    bytes. :meth:`check` rejects tokenizers whose chunked and whole-text encodings of a probe text differ.
    """

    def __init__(self, tokenizer_json: str):
        self.fingerprint = xxhash.xxh64_intdigest(tokenizer_json.encode())
        self._definition = tokenizer_json
        self._tokenizer = None
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return Encoder, (self._definition,)

    def check(self) -> None:
        ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if (
            ids.tolist()
            != self._load().encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer's tokens depend on neighbouring words, so it cannot be used."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        chunks = split_into_chunks(texts)
        data, byte_offsets = flatten_bytes(
            self._ids_of(chunks.distinct).take(chunks.ids)
        )
        return data.view(np.uint32), byte_offsets[chunks.bounds] // 4

    def token_bounds(self, chunks: Chunks) -> np.ndarray:
        """Return each chunk's token offset, relative to the start of the first text."""
        return lengths_to_offsets(
            (np.diff(flatten_bytes(self._ids_of(chunks.distinct))[1]) // 4)[chunks.ids]
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        words = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        if len(cache) > CHUNK_CACHE_SIZE:
            self._known = cache = {word: cache[word] for word in words if word in cache}
        token_ids = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            batch = [words[index] for index in indices]
            new_entries = dict(
                self._encode_as_one(
                    [word for word in batch if word[0] in " \n" and word[1:2].isalnum()]
                )
            )
            remaining = [word for word in batch if word not in new_entries]
            encodings = self._load().encode_batch_fast(
                remaining, add_special_tokens=False
            )
            new_entries.update(
                zip(
                    remaining,
                    (array("I", encoding.ids).tobytes() for encoding in encodings),
                )
            )
            cache.update(new_entries)
            for index, word in zip(indices, batch):
                token_ids[index] = new_entries[word]
        return pa.array(token_ids, pa.large_binary())

    def _encode_as_one(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Encode whitespace-prefixed words as one joined text to amortize the per-text overhead.

        Returns an empty iterable if the token IDs cannot be split back into words.
        """
        texts = [_SEPARATOR, _SEPARATOR.join([*words, ""])]
        separator_ids, joined_ids = (
            encoding.ids
            for encoding in self._load().encode_batch_fast(
                texts, add_special_tokens=False
            )
        )
        ids = np.array(joined_ids, np.uint32)
        ends = 4 * np.flatnonzero(np.isin(ids, separator_ids[-1:])) + 4
        if len(ends) != len(words):
            return ()
        byte_slices = map(
            slice, [0, *ends.tolist()], (ends - 4 * len(separator_ids)).tolist()
        )
        return zip(words, map(ids.tobytes().__getitem__, byte_slices))

    def _load(self) -> Tokenizer:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Load, validate and broadcast a tokenizer file. Each worker reuses its :class:`Encoder` across tasks."""
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoder.check()
    prepare_workers(spark)
    return spark.sparkContext.broadcast(encoder)
