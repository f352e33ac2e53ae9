import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.language import (
    MAX_LOG_ODDS_PER_WORD,
    MAX_NGRAM_ORDER,
    SMOOTHING,
    identify_languages,
    filter_by_language_score,
    train_language_model,
    viterbi,
)
from tallymill.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read,
    with_extra_columns,
)
from tests.support import make_df

VOCABULARY = {
    "de": "der die und nicht schön zwischen über durch zeitung mädchen".split(),
    "en": "the and with would through thing should where which night".split(),
    "ru": "это был она как для что город время жизнь слово".split(),
}


def generate_sentence(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY[language], k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (language, generate_sentence(language, 40, seed))
        for language in VOCABULARY
        for seed in range(5)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*examples, (None, "the and"), ("xx", None), ("yy", "123")]
        )
    ]
    return train_language_model(
        make_df(spark, rows, "doc_id bigint, lang string, text string")
    )


def predict_languages(spark, model, texts):
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "language", "score", "spans"
    )
    return [
        row.language
        for row in identify_languages(docs_df, model).orderBy("doc_id").collect()
    ]


def test_predicts_language_of_held_out_documents(spark, typical_dir):
    labels = {row["doc_id"]: row["lang"] for row in read(typical_dir, "documents")}
    rows = queries.document_languages(spark, typical_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_spans_segment_long_passages_and_ignore_single_foreign_word(spark, model):
    parts = [
        f"¡{generate_sentence('en', 15)} mädchen {generate_sentence('en', 15)}, ",
        f"{generate_sentence('de', 12)}.\n",
        "город ",
        generate_sentence("en", 9),
    ]
    (prediction,) = predict_languages(spark, model, ["".join(parts)])
    end_offsets = list(itertools.accumulate(map(len, parts)))
    assert list(map(tuple, prediction.spans)) == list(
        zip([0, *end_offsets], end_offsets, ["en", "de", "ru", "en"])
    )
    assert prediction.lang == "en" and 0.6 < prediction.score < 0.85


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["de", "en", "ru"]
    texts = [*EDGE_CASE_TEXTS * 2, "ab", "\u0301\u0301"]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in model.languages and prediction.spans[
                -1
            ].end == len(text)
        else:
            assert tuple(prediction) == ("und", 0.0, [])


def test_word_scores_match_reference_ngram_naive_bayes(model):
    def extract_features(word: str) -> list:
        padded = f" {word} "
        windows = (
            (start, size)
            for size in range(1, MAX_NGRAM_ORDER + 1)
            for start in range(len(word) + 1)
        )
        return [
            (word,),
            *(
                padded[start : start + size]
                for start, size in windows
                if start + size <= len(padded)
            ),
        ]

    texts = [
        " ".join(generate_sentence(language, 40, seed) for seed in range(5))
        for language in model.languages
    ]
    feature_counts = [
        Counter(feature for word in text.split() for feature in extract_features(word))
        for text in texts
    ]

    def score_feature(feature) -> np.ndarray:
        total = sum(counts[feature] for counts in feature_counts)
        freqs = np.array(
            [counts[feature] / counts.total() for counts in feature_counts]
        )
        return (
            np.log(SMOOTHING + (1 - SMOOTHING) * freqs / freqs.mean())
            * total
            / (total + 2)
            if total
            else freqs
        )

    for word in ["schön", "the", "thing", "und", "nigh", "dur", "chat", "q"]:
        de_score, en_score, ru_score = model.word_scores(Words(pa.array([word])))[0]
        latin_scores = (
            sum(map(score_feature, extract_features(word)))[:2] / MAX_NGRAM_ORDER
        )
        assert [de_score, en_score] == pytest.approx(
            np.maximum(latin_scores - latin_scores.max(), -MAX_LOG_ODDS_PER_WORD),
            abs=1e-4,
        )
        assert ru_score < -1_000


def test_filter_raises_when_empty_model_would_drop_every_text(spark):
    docs_df = make_documents_df(spark, ["words", "42", None])
    empty_model = train_language_model(docs_df.filter("doc_id > 0"))
    assert (
        filter_by_language_score(docs_df.filter("doc_id > 0"), empty_model).collect()
        == []
    )
    with pytest.raises(ValueError, match="No language was learned"):
        filter_by_language_score(docs_df, empty_model)


def test_very_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [f"{generate_sentence('en', 20_000)} {generate_sentence('de', 30_000)}"],
    )
    assert [span.lang for span in prediction.spans] == [
        "en",
        "de",
    ] and prediction.lang == "de"


def test_filter_drops_unknown_scripts_and_preserves_columns(spark, model):
    texts = [
        generate_sentence("de", 9),
        None,
        "42",
        "日本語のテキスト",
        f"{generate_sentence('en', 20)} {generate_sentence('de', 20)}",
    ]
    docs_df = with_extra_columns(make_documents_df(spark, texts), "language", "a.b")
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 4]


def test_empty_model_predicts_undetermined(spark):
    assert (
        predict_languages(
            spark, train_language_model(make_documents_df(spark, [])), ["some words"]
        )[0].lang
        == "und"
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 5, 0, 1, 7, 3, 7])
    for penalty in (0.0, 0.7, 3.0):
        scores = rng.normal(size=(offsets[-1], 3))
        path = viterbi(scores, np.arange(offsets[-1]), offsets, penalty)
        for start, end in zip(offsets, offsets[1:]):

            def score_path(states):
                return scores[
                    np.arange(start, end), list(states)
                ].sum() - penalty * np.count_nonzero(np.diff(states))

            if end > start:
                assert score_path(path[start:end]) == pytest.approx(
                    max(
                        map(score_path, itertools.product(range(3), repeat=end - start))
                    )
                )
