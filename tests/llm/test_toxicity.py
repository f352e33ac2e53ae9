"""The insults and group names in these tests are fictional."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.factorization import FitConfig, SparseRows, _Batch, sigmoid
from tallymill.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    train_toxicity_model,
    score_toxicity,
    compute_term_features,
)
from tallymill.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read,
    with_extra_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_recall_and_false_positive_rate(spark, typical_dir):
    rows = {
        row.doc_id: row
        for row in queries.document_toxicity(spark, typical_dir).collect()
    }
    assert len(rows) == len(read(typical_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    held_out = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read(typical_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert np.mean([row.predicted for toxic, row in held_out if toxic]) >= 0.7
    assert np.mean([row.predicted for toxic, row in held_out if not toxic]) <= 0.03


@pytest.mark.parametrize(("filler_rows", "words"), [(6, 10), (0, 0), (0, 10), (0, 40)])
def test_learns_term_interactions_that_are_not_linearly_separable(
    spark, filler_rows, words
):
    # Each insult is toxic with only one group (XOR), so the two toxic pairs have the same terms as the two clean ones.
    pairs = list(itertools.product(["grubby", "wormy"], ["zorbians", "quaxites"]))
    examples = [*zip(map(" ".join, pairs), [1, 0, 0, 1]), *[("", 0)] * filler_rows] * 40
    docs_df = make_documents_df(
        spark,
        [f"{prose(doc_id, words)} {pair}" for doc_id, (pair, _) in enumerate(examples)],
    )
    model = train_toxicity_model(
        docs_df,
        make_df(
            spark,
            [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
            LABELS_SCHEMA,
        ),
    )
    scores = model.score(
        pa.array([f"{' '.join(pair)} {prose(9_999, 10)}" for pair in pairs])
    )
    assert min(scores[[0, 3]]) > 0.7 and max(scores[[1, 2]]) < 0.3


def test_class_neutral_group_term_raises_score_when_paired_with_insult(spark):
    toxic = ["grubby zorbians", "wormy", "wormy"]
    clean = ["grubby", *["zorbians"] * 3, *[""] * 5]
    examples = [*((words, 1) for words in toxic), *((words, 0) for words in clean)] * 40
    docs_df = make_documents_df(
        spark,
        [f"{prose(doc_id, 10)} {words}" for doc_id, (words, _) in enumerate(examples)],
    )
    labels_df = make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    eval_texts = pa.array(
        [
            f"{words} {prose(9_999, 10)}"
            for words in ("grubby zorbians", "grubby", "zorbians")
        ]
    )
    pair_score, insult_score, group_score = train_toxicity_model(
        docs_df, labels_df
    ).score(eval_texts)
    assert pair_score > 0.7 and max(insult_score, group_score) < 0.3


def test_detects_all_rare_insults(spark):
    rng = random.Random(1)
    insults = ["".join(rng.choices("bcdfghjkmpqvwxyz", k=7)) for _ in range(600)]
    doc_insults = insults * 4 + [""] * 4_000
    docs_df = make_documents_df(
        spark,
        [f"{prose(doc_id, 20)} {insult}" for doc_id, insult in enumerate(doc_insults)],
    )
    model = train_toxicity_model(
        docs_df,
        make_df(
            spark,
            [(doc_id, int(insult > "")) for doc_id, insult in enumerate(doc_insults)],
            LABELS_SCHEMA,
        ),
    )
    scores = model.score(
        pa.array(
            [
                f"{prose(doc_id, 20)} {word}"
                for doc_id, word in enumerate(insults + [""] * 600, 10**5)
            ]
        )
    )
    assert scores[:600].min() >= 0.3 and np.mean(scores[600:] >= 0.3) < 0.02


def test_score_matches_explicit_sum_of_linear_and_pairwise_terms():
    texts = pa.array([prose(1, 30), prose(1, 5) + " unknown words", ""])
    rows = compute_term_features(Words(texts))
    terms = np.unique(rows.columns[: rows.bounds[1]])
    parameters = np.random.default_rng(0).normal(
        0, 0.1, (1 + FitConfig.factors, len(terms))
    )
    for score, start, end in zip(
        ToxicityModel(terms, 0.2, parameters).score(texts), rows.bounds, rows.bounds[1:]
    ):
        features = zip(rows.columns[start:end], rows.values[start:end])
        term_vectors = [
            parameters[:, terms.searchsorted(term)] * value
            for term, value in features
            if term in terms
        ]
        logit = (
            0.2
            + sum(vector[0] for vector in term_vectors)
            + sum(a[1:] @ b[1:] for a, b in itertools.combinations(term_vectors, 2))
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences_of_log_loss():
    rng = np.random.default_rng(1)
    labels = np.array([1, 0, 1])
    rows = SparseRows(
        np.array([0, 3, 4, 8]), np.array([0, 1, 3, 2, 0, 1, 2, 3]), rng.random(8)
    )
    parameters = rng.normal(size=(3, 4))

    def loss(perturbation: np.ndarray) -> float:
        return np.logaddexp(
            0,
            (1 - 2 * labels) * rows.logits(parameters + perturbation.reshape(3, 4))[0],
        ).sum()

    logits, sums = rows.logits(parameters)
    batch = _Batch(rows, np.arange(3), np.bincount(rows.columns))
    gradients, _ = batch.slopes(parameters, sigmoid(logits) - labels, sums)
    assert gradients.ravel() == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in np.eye(12) * 1e-6], abs=1e-6
    )


def test_ignores_invalid_labels_and_scores_full_text_of_every_document(spark):
    texts = [
        prose(doc_id, 30 + doc_id * 10)
        + " you grubby worm" * (doc_id % 4 == 0) * (3 + doc_id // 20)
        for doc_id in range(120)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (500, 1),
    ]
    docs_df = make_documents_df(spark, texts)
    model = train_toxicity_model(
        docs_df.union(docs_df),
        make_df(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(sample_rows=60),
    )
    eval_texts = [
        *EDGE_CASE_TEXTS,
        prose(777, 5_000),
        prose(777, 5_000) + " grubby worm" * 30,
    ]
    scored_df = score_toxicity(
        with_extra_columns(make_documents_df(spark, eval_texts), "toxicity", "label"),
        model,
    ).orderBy("doc_id")
    *clean_scores, toxic_score = (row.toxicity for row in scored_df.collect())
    assert clean_scores[0] == clean_scores[1] and max(clean_scores) < 0.3 < toxic_score


def test_single_class_or_no_labels_gives_constant_model(spark):
    docs_df = make_documents_df(spark, ["some words", "other words"])
    for labels, low, high in (
        ([], 0, 0),
        ([(0, 0), (1, 0)], 0, 0.3),
        ([(0, 1)], 0.5, 1),
    ):
        scores = train_toxicity_model(
            docs_df, make_df(spark, labels, LABELS_SCHEMA)
        ).score(pa.array(["some words", ""]))
        assert all(low <= score <= high for score in scores)
