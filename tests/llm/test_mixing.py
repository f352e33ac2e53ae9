import math
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql.functions import col

from tallymill.llm import queries
from tallymill.llm.mixing import (
    NUM_CANDIDATE_SEEDS,
    sample_copy_counts,
    mix_sources,
    compute_sampling_rates,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def test_word_count_splits_on_ascii_whitespace(spark):
    rows = (
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .orderBy("doc_id")
        .select(word_count())
        .collect()
    )
    assert [row[0] for row in rows] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_excess_budget_is_redistributed_until_no_source_exceeds_max_rate(spark):
    docs_df = make_df(
        spark,
        [(0, "Z", 10), (1, "a", 100), (2, "é", 60), (3, None, 230), (4, "😀", None)],
        SIZED_DOCS_SCHEMA,
    )
    rates_df = compute_sampling_rates(
        docs_df, col("size"), (3, 1, 2), budget=1.5, max_rate=2
    )
    assert_same_rows(
        rates_df,
        [
            ("Z", 10, 3.0, 20.0, 2.0),
            ("a", 100, 1.0, 200.0, 2.0),
            ("é", 60, 2.0, 120.0, 2.0),
            ("😀", 0, 3.0, 0.0, 0.0),
            (None, 230, 1.0, 260.0, 260 / 230),
        ],
    )


def test_named_weights_with_infeasible_budget(spark):
    docs_df = make_df(
        spark, [(0, "a", 10), (1, "b", 10), (2, None, 20)], SIZED_DOCS_SCHEMA
    )
    rates_df = compute_sampling_rates(
        docs_df, col("size"), {"a": 1, None: 5}, budget=9, max_rate=3
    )
    assert {row.source: row.rate for row in rates_df.collect()} == {
        "a": 3,
        "b": 0,
        None: 3,
    }
    with pytest.raises(ValueError):
        compute_sampling_rates(docs_df, col("size"), {"a": -1})


def test_copy_counts_use_stochastic_rounding_and_are_independent_of_partitioning(
    spark, as_if_large
):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', NULL) AS source", "1L AS size"
    )
    docs_df = with_extra_columns(docs_df, "mix", "rate", "target", "copies")
    rates_df = compute_sampling_rates(docs_df, col("size"), {"hot": 23, None: 7})
    copy_counts = {
        row.doc_id: row.mix.copies
        for row in sample_copy_counts(docs_df, rates_df).collect()
    }
    hot_counts, other_counts = (
        [
            copies
            for doc_id, copies in copy_counts.items()
            if (doc_id % 3 == 0) == is_hot
        ]
        for is_hot in (True, False)
    )
    assert (set(hot_counts), set(other_counts)) == ({2, 3}, {0, 1})
    assert (sum(hot_counts), sum(other_counts)) == pytest.approx(
        (6_900, 2_100), abs=120
    )
    mixed_df = mix_sources(docs_df.repartition(7), rates_df)
    assert mixed_df.columns == docs_df.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == +Counter(copy_counts)


def test_documents_with_null_ids_are_sampled_independently(spark):
    rows = [(None, f"text {i}", "web") for i in range(2_000)]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, source string")
    assert queries.mix_documents(docs_df).count() == pytest.approx(3_000, abs=90)


def test_source_mix_samples_each_source_close_to_target_size(spark, typical_dir):
    docs_by_id = {row["doc_id"]: row for row in read(typical_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, typical_dir).collect():
        assert (
            row.size == len(re.findall(r"[^ \t-\r]+", docs_by_id[row.doc_id]["text"]))
            and row.taken <= 2 * row.size
        )
        rows_by_source[docs_by_id[row.doc_id]["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == len(docs_by_id)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(rows[0].source_size for rows in rows_by_source.values())
    )
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)


def test_source_mix_targets_and_samples_match_reference_implementation(
    spark, typical_dir
):
    doc_sizes_by_source = defaultdict(dict)
    for row in read(typical_dir, "documents"):
        doc_sizes_by_source[row["source"]][row["doc_id"]] = len(
            row["text"].encode().split()
        )
    source_sizes = {
        source: sum(doc_sizes_by_source[source].values())
        for source in sorted(doc_sizes_by_source)
    }
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(source_sizes)
    }, {}
    while weights:
        budget_per_weight = (
            Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * budget_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    def compute_copy_count(doc_id: int, rate: Fraction, seed: int) -> int:
        hash_value = xxhash.xxh64_intdigest(
            struct.pack("<q", doc_id),
            xxhash.xxh64_intdigest(struct.pack("<i", seed), 42),
        )
        return math.floor(rate) + (hash_value / 2**64 < rate % 1)

    expected = []
    for source, doc_sizes in doc_sizes_by_source.items():
        rate = Fraction(targets[source]) / source_sizes[source]
        trials = [
            {
                doc_id: size * compute_copy_count(doc_id, rate, seed)
                for doc_id, size in doc_sizes.items()
            }
            for seed in range(NUM_CANDIDATE_SEEDS)
        ]
        best_trial = min(
            trials, key=lambda trial: abs(sum(trial.values()) - targets[source])
        )
        expected += [
            (
                doc_id,
                size,
                source_sizes[source],
                float(targets[source]),
                best_trial[doc_id],
            )
            for doc_id, size in doc_sizes.items()
        ]
    assert_same_rows(queries.source_mix(spark, typical_dir).drop("copies"), expected)
