import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymill.llm.tokenizing import Encoder, resolve_tokenizer_path
from tallymill.llm.words import Words
from tallymill.llm.workers import iter_slices
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

TEXT_FRAGMENTS = [
    *"ab Zé'.,|<>9 \n\t  　\x85\x1ć̸Σ中😀",
    "\x7f",
    "'s",
    "<|endoftext|>",
    "  ",
    " word",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    reference = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return reference, Encoder(reference.to_str())


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
def test_chunked_encoding_matches_full_text_encoding(tokenizers, texts):
    reference, encoder = tokenizers
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_batched_word_encoding_matches_reference_tokenizer(tokenizers):
    reference, _ = tokenizers
    for text in (
        prose(1, 2_000).replace("a ", "é  \n").replace("o ", "'s\u00a0 "),
        "one two\x7f three \x7f four",
    ):
        ids, _ = Encoder(reference.to_str()).encode(pa.array([text]))
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


def test_rejects_tokenizer_that_does_not_split_words():
    line_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    line_tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
    with pytest.raises(ValueError, match="neighbouring words"):
        Encoder(line_tokenizer.to_str()).check()


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("aBé ,\n9Яж中-", max_size=20), min_size=1, max_size=4))
def test_words_are_single_script_runs_with_offsets(texts):
    words = Words(pa.array(texts))
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        decoded = [
            "".join(map(chr, words.letters[slice(*words.letter_bounds[i : i + 2])]))
            for i in words.ids[start:end]
        ]
        offsets = words.offsets(
            pa.array(range(start, end), pa.int64()).to_numpy()
        ).tolist()
        matches = regex.finditer(r"\p{Latin}+|\p{Cyrillic}+|\p{Han}+", text)
        assert list(zip(decoded, offsets)) == [
            (match[0].lower(), match.start()) for match in matches
        ]


def test_slices_cover_all_items_without_splitting_any():
    assert list(iter_slices([3, 3, 50, 0, 1], size=5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(iter_slices([], size=5)) == []
