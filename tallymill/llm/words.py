"""Vectorized word tokenization, with dictionary encoding to avoid hashing, scoring or encoding repeated words."""

import functools
import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.workers import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
)

# Unicode blocks per script, as inclusive code point ranges. All other letters are treated as one script.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
MARK = len(SCRIPT_RANGES) + 2
_LETTER_CODE_POINT_LIMIT = 0x34000

_SPACE = 1
_SOLID = 2
_ALPHANUMERIC = 4
_PUNCTUATION = 8
# Control characters sometimes treated as whitespace, and the UTF-8 lead bytes of non-ASCII spaces.
_POSSIBLE_WHITESPACE_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in string.whitespace:
        return _SPACE
    if character in string.ascii_letters + string.digits:
        return _SOLID | _ALPHANUMERIC
    # Exclude "|" because it closes special tokens, which must not be split.
    if character in string.punctuation and character != "|":
        return _SOLID | _PUNCTUATION
    return 0 if byte in _POSSIBLE_WHITESPACE_BYTES else _SOLID


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks. Text ``i`` is the concatenation of ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def character_bounds(self) -> np.ndarray:
        """Return the chunk offsets, in code points from the start of the first text."""
        return lengths_to_offsets(pc.utf8_length(self.distinct).to_numpy()[self.ids])


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts before the last whitespace character preceding a word, and before punctuation following a word.

    No word or BPE pre-token crosses a chunk boundary. Whether a position is a boundary depends
    only on the preceding character and the next two.
    """
    data, text_offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] & _SOLID > 0)
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] & _ALPHANUMERIC > 0) & (
        byte_classes[1:] & _PUNCTUATION > 0
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = unflatten_bytes(data, chunk_offsets).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return Chunks(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class Words:
    """The lowercased words in a batch of texts, where a word is a run of letters in a single script.

    Text ``i`` contains the words ``ids[bounds[i]:bounds[i + 1]]``. Word ``w`` has script ``scripts[w]``
    and consists of the code points ``letters[letter_bounds[w]:letter_bounds[w + 1]]``.
    """

    def __init__(self, texts: pa.Array):
        self._chunks = chunks = split_into_chunks(texts)
        lowercased = pc.utf8_lower(chunks.distinct)
        code_points = np.frombuffer(
            flatten_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        self._point_bounds = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        scripts = _assign_scripts(code_points, self._point_bounds[:-1])

        boundaries = np.ones(len(code_points) + 1, bool)
        boundaries[1:-1] = scripts[1:] != scripts[:-1]
        boundaries[self._point_bounds] = True
        boundaries = np.flatnonzero(boundaries)
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        self._starts = boundaries[:-1][is_word]
        self.scripts = scripts[self._starts]
        self.letters = code_points[scripts != NO_LETTER]
        self.letter_bounds = lengths_to_offsets(np.diff(boundaries)[is_word])

        first_word_ids = np.searchsorted(self._starts, self._point_bounds)
        words_per_chunk = np.diff(first_word_ids)[chunks.ids]
        self._words_before_chunk = lengths_to_offsets(words_per_chunk)
        self.ids = concat_ranges(first_word_ids[chunks.ids], words_per_chunk)
        self.bounds = self._words_before_chunk[chunks.bounds]

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the code point offset, within its own text, of the word at each of these positions in ``ids``."""
        chunk_indices = (
            np.searchsorted(self._words_before_chunk, positions, "right") - 1
        )
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        chunk_offsets = self._chunks.character_bounds()
        offset_in_chunk = (
            self._starts[self.ids[positions]]
            - self._point_bounds[self._chunks.ids[chunk_indices]]
        )
        return (
            chunk_offsets[chunk_indices]
            - chunk_offsets[self._chunks.bounds[text_indices]]
            + offset_in_chunk
        )

    def hashes(self, prefix_lengths: tuple[int, ...] = ()) -> list[np.ndarray]:
        """Return 64-bit hashes of the full words, followed by one array of prefix hashes per prefix length."""
        starts = self.letter_bounds[:-1]
        ends = self.letter_bounds[1:]
        positions = (
            np.arange(len(self.letters))
            - starts[offsets_to_segment_ids(self.letter_bounds)]
        )
        cumulative = np.zeros(len(self.letters) + 1, np.uint64)
        np.cumsum(
            splitmix64(positions.astype(np.uint64) << 32 | self.letters),
            out=cumulative[1:],
        )
        prefix_hashes = [
            cumulative[np.minimum(starts + length, ends)] - cumulative[starts] + length
            for length in prefix_lengths
        ]
        return [
            splitmix64(hashes)
            for hashes in (cumulative[ends] - cumulative[starts], *prefix_hashes)
        ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes every input bit into all 64 output bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _assign_scripts(code_points: np.ndarray, chunk_starts: np.ndarray) -> np.ndarray:
    """Return each code point's script. A combining mark inherits the script of the preceding character in its chunk."""
    scripts = _build_script_table().take(code_points, mode="clip")
    is_mark = scripts == MARK
    if is_mark.any():
        is_mark[chunk_starts] = False
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(scripts))))
        ]
        scripts[scripts == MARK] = NO_LETTER
    return scripts


@functools.cache
def _build_script_table() -> np.ndarray:
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(_LETTER_CODE_POINT_LIMIT)
    )
    classes = np.frombuffer(categories.encode(), "S1")
    table = np.full(_LETTER_CODE_POINT_LIMIT, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[classes != b"L"] = NO_LETTER
    table[classes == b"M"] = MARK
    return table
