"""Toxicity scoring with a factorization machine over hashed term features.

The model includes pairwise interactions, so two terms can be toxic together even if neither is toxic
alone, e.g. an insult alongside the name of a group. Terms are words and their prefixes, so inflections
of the same word share features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, first, lit, xxhash64

from tallymill.llm.factorization import FitConfig, SparseRows, fit, sigmoid
from tallymill.llm.words import Words
from tallymill.llm.workers import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_text_udf,
    sanitize_text,
)
from tallymill.storage.scratch import materialize

PREFIX_LENGTHS = (4, 5, 7)
HASH_BITS = 26
TYPICAL_WORDS = 250
# Reserved term that is present in every text and encodes its length.
LENGTH_TERM = 2**HASH_BITS
_TERMS_TYPE = "words bigint, terms array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Sampling stops for each label at ``sample_rows`` examples or once ``sample_words`` is reached."""

    sample_rows: int = 5_000
    sample_words: int = 3_000_000
    fitting: FitConfig = FitConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with one ``parameters`` column per entry of the sorted ``terms``. Omitted terms have zero weights."""

    terms: np.ndarray
    bias: float
    parameters: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = compute_term_features(Words(texts), self.terms)
        rows = SparseRows(
            features.bounds,
            self.terms.searchsorted(features.columns),
            features.values.astype(np.float64),
        )
        return sigmoid(self.bias + rows.logits(self.parameters)[0])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the model on a sample of the documents labeled 0 or 1 in ``labels``.

    Spark samples by a hash of ``key`` and extracts hashed features from the full texts. The sample size
    is capped but the vocabulary is not: every sampled term gets a weight and a latent vector.

    Other labels, including null, are ignored. A key with both labels is treated as toxic, and duplicate
    texts are weighted by the square root of their count. With no examples (e.g. an empty table), the
    model scores every text as 0.
    """
    labeled_keys = (
        labels.filter(col(label).cast("int").isin(0, 1))
        .groupBy(col(key).alias("key"))
        .agg(F.max(col(label).cast("int")).alias("label"))
        .join(docs.select(col(key).alias("key")), "key", "left_semi")
    )
    labeled_keys = materialize(labeled_keys, "toxicity-labels")
    label_counts = dict(labeled_keys.groupBy("label").count().collect())
    if not label_counts:
        return ToxicityModel(
            np.array([LENGTH_TERM]),
            -np.inf,
            np.zeros((1 + training.fitting.factors, 1)),
        )

    examples = _sample_examples(
        docs.select(col(key).alias("key"), sanitize_text(text).alias("text")),
        labeled_keys,
        training,
    )
    # Upweight the examples of a downsampled label to account for the dropped rows.
    class_weights = np.ones(2)
    in_sample = lit(False)
    for label_value, total in label_counts.items():
        label_examples = (
            examples.filter(col("label") == label_value)
            .select("example", "words")
            .orderBy("example")
        )
        example_ids, word_counts = zip(*label_examples.take(training.sample_rows))
        sample_size = int(
            np.searchsorted(lengths_to_offsets(word_counts)[:-1], training.sample_words)
        )
        class_weights[label_value] = (
            max(1, total / training.sample_rows) * len(example_ids) / sample_size
        )
        in_sample |= (col("label") == label_value) & (
            col("example") <= example_ids[sample_size - 1]
        )

    terms, features, targets = _collect_sample(examples.filter(in_sample))
    pa.default_memory_pool().release_unused()
    bias, parameters = fit(features, targets, class_weights[targets], training.fitting)
    is_active = parameters.any(axis=0) | (terms == LENGTH_TERM)
    return ToxicityModel(
        terms[is_active], bias, parameters[:, is_active].astype(np.float64, order="C")
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add or replace the ``output`` column with the probability (0 to 1) that the full text is toxic.

    Null text is scored as an empty string. Rows are scored independently, so duplicates get the same
    score and empty input gives empty output. A task needs memory for about 30 times the size of a text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return docs.withColumn(output, score_udf(sanitize_text(text)))


def compute_term_features(
    words: Words, vocabulary: np.ndarray | None = None
) -> SparseRows:
    """Return each text's hashed term features, restricted to ``vocabulary`` if given, followed by ``LENGTH_TERM``.

    Values are normalized by only the square root of the text length, so an insult in a long text still counts.
    """
    terms = (np.stack(words.hashes(PREFIX_LENGTHS), axis=1) >> 64 - HASH_BITS).astype(
        np.int64
    )
    term_mask = np.diff(words.letter_bounds)[:, None] > np.array([0, *PREFIX_LENGTHS])
    if vocabulary is not None:
        term_mask &= vocabulary[vocabulary.searchsorted(terms)] == terms
    term_offsets = lengths_to_offsets(term_mask.sum(axis=1))
    terms_per_word = np.diff(term_offsets)[words.ids]
    occurrences = terms[term_mask][
        concat_ranges(term_offsets[words.ids], terms_per_word)
    ]
    text_term_keys, counts = np.unique(
        offsets_to_segment_ids(lengths_to_offsets(terms_per_word)[words.bounds])
        << HASH_BITS
        | occurrences,
        return_counts=True,
    )

    text_ids = text_term_keys >> HASH_BITS
    relative_lengths = np.diff(words.bounds) / TYPICAL_WORDS
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(relative_lengths)))
    columns = np.insert(text_term_keys % LENGTH_TERM, offsets[1:], LENGTH_TERM).astype(
        np.int32
    )
    values = np.insert(
        np.log1p(counts) / np.sqrt(1 + relative_lengths[text_ids]),
        offsets[1:],
        np.log1p(relative_lengths),
    )
    return SparseRows(
        offsets + np.arange(len(offsets)), columns, values.astype(np.float32)
    )


def _sample_examples(
    texts: DataFrame, labeled_keys: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return ``(example, label, words, terms, values)`` for sampled keys. ``example`` is a hash, so it sorts randomly."""
    non_toxic, toxic = (
        labeled_keys.filter(col("label") == value).orderBy(xxhash64("key"), "key")
        for value in (0, 1)
    )
    sampled_keys = non_toxic.limit(training.sample_rows).union(
        toxic.limit(training.sample_rows)
    )
    extract_terms_udf = make_text_udf(texts.sparkSession, _extract_terms, _TERMS_TYPE)
    return materialize(
        texts.join(broadcast(sampled_keys), "key")
        .select(
            xxhash64("text", "label").alias("example"),
            "label",
            extract_terms_udf("text").alias("found"),
        )
        .groupBy("example", "label")
        .agg(
            first("found").alias("found"),
            expr("sequence(1L, floor(sqrt(count(*)))) AS times"),
        )
        .withColumn("time", explode("times"))
        .select(xxhash64("example", "time").alias("example"), "label", "found.*"),
        "toxicity-examples",
    )


def _collect_sample(sample: DataFrame) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the sample to the driver as sorted terms, a feature matrix with one column per term, and labels."""
    table = sample.orderBy("example").toArrow()
    hashes, values = (pc.list_flatten(table[name]) for name in ("terms", "values"))
    terms = pc.unique(hashes).sort()
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    features = SparseRows(
        offsets, pc.index_in(hashes, terms).to_numpy(), values.to_numpy()
    )
    return terms.to_numpy(), features, table["label"].to_numpy()


def _extract_terms(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    features = compute_term_features(words)
    list_arrays = [
        pa.ListArray.from_arrays(features.bounds.astype(np.int32), data)
        for data in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), *list_arrays], ["words", "terms", "values"]
    )
