"""Language identification with span-level labels for multilingual texts.

A word's script restricts its candidate languages. Naive Bayes over character n-grams scores the
candidates, and Viterbi decoding finds the best language sequence, with a penalty for each switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tallymill.llm.columns import unused_column_name
from tallymill.llm.words import MARK, Words, splitmix64
from tallymill.llm.workers import (
    SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    prepare_workers,
    iter_slices,
    sanitize_text,
)

UNDETERMINED = "und"
RESULT_TYPE = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"

MAX_NGRAM_ORDER = 4
NUM_BUCKETS = 2**18
# The model takes 1 MB per language, so this limits the size of the collect and the broadcast.
MAX_LANGUAGES = 300
# A language uses a script if at least this fraction of its words is written in it.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the cross-language mean in each language's n-gram probabilities.
SMOOTHING = 0.02
# In nats. Keeps a single outlier word, such as a name or a key, from outweighing a sentence.
MAX_LOG_ODDS_PER_WORD = 6.0
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    ngram_scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the log odds of each language for each distinct word, relative to the word's best language."""
        scores = np.zeros((len(words.scripts), len(self.languages)), np.float32)
        for buckets, offsets in _ngram_buckets(words):
            scores += np.add.reduceat(
                self.ngram_scores.take(buckets, axis=0), offsets[:-1]
            )
        candidates = self.uses_script[words.scripts]
        # Each letter appears in n-grams of every order, so the raw sum overstates the evidence.
        scores = np.where(candidates, scores / MAX_NGRAM_ORDER, -np.inf)
        scores[~candidates.any(axis=1)] = 0
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(
            np.isinf(scores),
            _EXCLUDED_SCORE,
            np.maximum(scores, -MAX_LOG_ODDS_PER_WORD),
        )


def train_language_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 3_000,
) -> LanguageModel:
    """Train a model on n-gram and script counts from the full text of about ``sample_rows`` examples per language.

    Sampling uses a hash of ``key``, so it is deterministic. Unlabelled rows and labels with no words
    are ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels. Empty input
    produces a model with no languages.
    """
    labelled_df = examples.filter(isnotnull(label)).select(
        col(label).cast("string").alias("label"),
        xxhash64(key).alias("draw"),
        sanitize_text(text).alias("text"),
    )
    label_counts = dict(
        sorted(labelled_df.groupBy("label").count().take(MAX_LANGUAGES + 1))
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages."
        )
    counts = np.zeros((NUM_BUCKETS + MARK, len(label_counts)), np.float32)
    if label_counts:
        prepare_workers(examples.sparkSession)
        label_index = (
            array_position(lit(list(label_counts)), col("label")).cast("int") - 1
        )
        sample_fraction = get(
            lit([sample_rows / num_rows for num_rows in label_counts.values()]),
            label_index,
        )
        features = (
            labelled_df.filter(pmod("draw", lit(2**53)) < sample_fraction * 2**53)
            .select(label_index.alias("language"), "text")
            .mapInArrow(_count_features, "language int, feature int, count double")
            .groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[features["feature"].to_numpy(), features["language"].to_numpy()] = (
            features["count"].to_numpy()
        )
    return _build_model(list(label_counts), counts)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    output: str = "language",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add or replace the ``output`` column with a struct of ``lang``, ``score`` and ``spans``.

    Spans cover the whole text and use end-exclusive code point offsets. ``lang`` is the language with
    the most letters, with ties broken by code point order. ``score`` is that language's fraction of the
    letters times its probability on those letters; letters in a script that no language uses lower it.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as does every text if
    the model has no languages. Rows are scored independently, so duplicates get identical results and
    empty input gives empty output. A task needs memory for roughly 30 times the size of a text.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = SLICE_BYTES * 4 // max(4, len(model.languages))

    def identify_batch(texts: pa.Array) -> pa.Array:
        # Viterbi advances all texts of a slice in lockstep, so group texts of similar length.
        order = np.argsort(pc.binary_length(texts).to_numpy())
        sorted_lengths = pc.binary_length(texts).take(order)
        results = [
            label_texts(texts.take(order[chunk]), broadcast_model.value, switch_penalty)
            for chunk in iter_slices(sorted_lengths, slice_bytes)
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    return docs.withColumn(
        output, arrow_udf(identify_batch, RESULT_TYPE)(sanitize_text(text))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows that score above ``min_score``. The default keeps a text that is half in one language.

    A model with no languages would reject every row, so it raises ``ValueError`` if any text contains a letter.
    """
    if not model.languages and not docs.filter(has_letter(text)).isEmpty():
        raise ValueError(
            "No language was learned. Give examples that have both a label and a text."
        )
    temp_col = unused_column_name(docs)
    scored_df = identify_languages(docs, model, text, temp_col)
    return scored_df.filter(scored_df[temp_col]["score"] > min_score).drop(temp_col)


def has_letter(text: str = "text") -> Column:
    return sanitize_text(text).rlike(r"\p{L}")


def label_texts(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    """Compute the :func:`identify_languages` result for an in-memory array of texts."""
    num_texts = len(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    words = Words(texts if model.languages else pa.array([""] * num_texts))
    primary_language = np.full(num_texts, len(model.languages))
    score = np.zeros(num_texts)
    span_text_id = span_language = start = end = np.zeros(0, np.int64)
    if len(words.ids):
        word_scores = model.word_scores(words)
        path = viterbi(word_scores, words.ids, words.bounds, switch_penalty)
        is_span_start = np.diff(path, prepend=-1) != 0
        is_span_start[words.bounds[words.bounds < len(path)]] = True
        first_word = np.flatnonzero(is_span_start)
        span_text_id = np.searchsorted(words.bounds, first_word, "right") - 1
        span_language = path[first_word]
        is_first_span = np.diff(span_text_id, prepend=-1) != 0
        start = np.where(is_first_span, 0, words.offsets(first_word))
        end = np.where(
            np.roll(is_first_span, -1),
            pc.utf8_length(texts).to_numpy()[span_text_id],
            np.roll(start, -1),
        )

        word_lengths = np.diff(words.letter_bounds)
        known_script_lengths = word_lengths * model.uses_script[words.scripts].any(
            axis=1
        )
        letter_counts = np.zeros((num_texts, len(model.languages)))
        np.add.at(
            letter_counts,
            (span_text_id, span_language),
            np.add.reduceat(known_script_lengths[words.ids], first_word),
        )
        total_letters = np.bincount(
            span_text_id,
            np.add.reduceat(word_lengths[words.ids], first_word),
            num_texts,
        )
        top_language = letter_counts.argmax(axis=1)
        log_odds = np.zeros_like(letter_counts)
        in_top_language = span_language == top_language[span_text_id]
        np.add.at(
            log_odds,
            span_text_id[in_top_language],
            np.add.reduceat(word_scores.take(words.ids, axis=0), first_word)[
                in_top_language
            ],
        )
        odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
        score = (
            letter_counts.max(axis=1)
            / np.maximum(total_letters, 1)
            * odds[np.arange(num_texts), top_language]
            / odds.sum(axis=1)
        )
        primary_language = np.where(total_letters > 0, top_language, primary_language)

    spans = pa.StructArray.from_arrays(
        [start, end, labels.take(span_language)], ["start", "end", "lang"]
    )
    span_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(span_text_id, minlength=num_texts)).astype(
            np.int32
        ),
        spans,
    )
    return pa.StructArray.from_arrays(
        [labels.take(primary_language), score, span_lists], ["lang", "score", "spans"]
    )


def viterbi(
    scores: np.ndarray, ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best state at each position of the sequences ``ids[offsets[i]:offsets[i + 1]]``.

    ``scores[id, state]`` is the emission score, and ``penalty`` is subtracted for each state change.
    Sequences are decoded in lockstep, sorted longest first, so the active ones always form a prefix.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    step_offsets = lengths_to_offsets(active_counts)
    step = offsets_to_segment_ids(step_offsets)
    position = offsets[order][np.arange(len(ids)) - step_offsets[step]] + step
    steps = list(zip(step_offsets.tolist(), active_counts.tolist()))

    # Forward pass: trellis[state, cell] is the score of the best path into that state, relative to the best path overall.
    trellis = np.ascontiguousarray(scores.T).take(ids[position], axis=1)
    previous = None
    for start, num_active in steps:
        current = trellis[:, start : start + num_active]
        if previous is not None:
            current += np.maximum(previous[:, :num_active], -penalty)
        current -= current.max(axis=0)
        previous = current

    # Backtrack: a state that trailed by more than the penalty was reached by switching from the best state.
    states = trellis.argmax(axis=0)
    sequence_indices = np.arange(len(order))
    next_states = np.zeros(0, np.int64)
    for start, num_active in reversed(steps):
        current = states[start : start + num_active]
        num_continuing = len(next_states)
        np.copyto(
            current[:num_continuing],
            next_states,
            where=trellis[next_states, sequence_indices[:num_continuing] + start]
            >= -penalty,
        )
        next_states = current
    path = np.empty_like(states)
    path[position] = states
    return path


def _ngram_buckets(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash buckets of the padded words' n-grams and each word's offsets into them.

    N-grams that would cross into the next word map to bucket 0, which has a score of zero.
    """
    padded = np.insert(words.letters, words.letter_bounds[:-1], 0).astype(np.uint64)
    offsets = words.letter_bounds + np.arange(len(words.letter_bounds))
    extended = np.append(padded, np.zeros(MAX_NGRAM_ORDER, np.uint64))
    hashes = np.zeros(len(padded), np.uint64)
    within_word = np.ones(len(padded), bool)
    for order in range(MAX_NGRAM_ORDER):
        next_letters = extended[order : order + len(padded)]
        hashes = (hashes + next_letters + 1) * 0x9E3779B97F4A7C15
        yield np.where(
            within_word,
            (hashes >> 64 - NUM_BUCKETS.bit_length() + 1).astype(np.int64),
            0,
        ), offsets
        if order:
            within_word &= next_letters != 0
    yield (splitmix64(words.hashes()[0]) % NUM_BUCKETS).astype(np.int64), np.arange(
        len(offsets)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per language: n-gram buckets first, then scripts."""
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.zeros(NUM_BUCKETS + MARK)
            for chunk in iter_slices(pc.binary_length(texts)):
                words = Words(texts[chunk])
                word_counts = np.bincount(words.ids, minlength=len(words.scripts))
                counts[NUM_BUCKETS:] += np.bincount(words.scripts, word_counts, MARK)
                for buckets, offsets in _ngram_buckets(words):
                    counts[:NUM_BUCKETS] += np.bincount(
                        buckets, np.repeat(word_counts, np.diff(offsets)), NUM_BUCKETS
                    )
            features = np.flatnonzero(counts).astype(np.int32)
            languages = np.full(len(features), language, np.int32)
            yield pa.record_batch(
                [languages, features, counts[features]],
                ["language", "feature", "count"],
            )


def _build_model(labels: list[str], counts: np.ndarray) -> LanguageModel:
    is_trained = counts[NUM_BUCKETS:].any(axis=0)
    ngram_counts = counts[:NUM_BUCKETS, is_trained]
    script_counts = counts[NUM_BUCKETS:, is_trained]
    ngram_counts[0] = 0
    probs = ngram_counts / ngram_counts.sum(axis=0)
    mean_probs = probs.sum(axis=1, keepdims=True) / max(1, probs.shape[1])
    ratios = np.divide(probs, mean_probs, out=np.ones_like(probs), where=mean_probs > 0)
    # Shrink the scores of rare n-grams, since one or two occurrences are weak evidence.
    total_counts = ngram_counts.sum(axis=1, keepdims=True)
    scores = (
        np.log(SMOOTHING + (1 - SMOOTHING) * ratios) * total_counts / (total_counts + 2)
    )
    languages = [label for label, has_words in zip(labels, is_trained) if has_words]
    return LanguageModel(
        languages,
        np.ascontiguousarray(scores),
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )
