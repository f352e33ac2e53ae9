import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallymill.llm import queries
from tallymill.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
)
from tallymill.llm.trie_join import Trie, find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read,
    with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def close_pairs(fingerprints: list[int], max_distance: int) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.uint64)
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
            ).tolist(),
        )
    )


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def compute_expected_rows(texts: list[str | None]) -> list[tuple]:
    fingerprints = list(map(fingerprint, texts))
    return list(
        zip(
            range(len(texts)),
            (f"{bits:016x}" for bits in fingerprints),
            label_connected_components(len(texts), close_pairs(fingerprints, 3)),
        )
    )


def generate_fingerprint_clusters(seed: int, count: int) -> list[int]:
    """Generate sorted, distinct fingerprints that form chains of values a small Hamming distance apart."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
            )
        )
    return sorted(set(fingerprints))


def test_fingerprints_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\vwords",
        "ÉA b c d",
        "a a a " * 400,
        prose(1, 140_000),
        "last",
    ]
    assert compute_fingerprints(pa.array([text or "" for text in texts])).view(
        np.uint64
    ).tolist() == list(map(fingerprint, texts))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_traversal_finds_each_pair_within_hamming_distance_once(distance):
    fingerprints = generate_fingerprint_clusters(1, 1_500)
    trie = Trie(np.array(fingerprints, np.uint64), np.array([0]))
    left_children = trie.left[trie.left >= 0]
    actual = [
        tuple(sorted(pair))
        for pairs in trie.close_pairs(left_children, left_children + 1, distance)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == close_pairs(fingerprints, distance)


@pytest.mark.parametrize(
    "distance, node_pair_rows", [(3, 10_000), (4, 10_000), (3, 50)]
)
def test_hamming_edges_preserve_connected_components_at_any_spark_traversal_depth(
    spark, distance, node_pair_rows
):
    fingerprints = generate_fingerprint_clusters(2, 500)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = find_hamming_edges(
        make_df(spark, [(value,) for value in signed_fingerprints], "bits bigint"),
        distance,
        node_pair_rows,
    )
    node_index = {value: i for i, value in enumerate(signed_fingerprints)}
    actual = label_connected_components(
        len(fingerprints),
        [(node_index[src], node_index[dst]) for src, dst in collect_rows(edges_df)],
    )
    assert actual == label_connected_components(
        len(fingerprints), close_pairs(fingerprints, distance)
    )


def test_near_duplicate_query_matches_brute_force(spark, typical_dir):
    texts = [
        row["text"]
        for row in sorted(read(typical_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    assert_same_rows(
        queries.near_copies(spark, typical_dir), compute_expected_rows(texts)
    )


def test_handles_edge_case_rows_and_large_near_duplicate_group(spark, as_if_large):
    base_text = prose(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {prose(seed, seed % 9)}" for seed in range(200)),
        base_text.upper(),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, texts), "id", "bits", "fingerprint", "component_id"
    )
    expected = compute_expected_rows(texts)
    assert_same_rows(
        near_duplicate_groups(docs_df.union(docs_df.filter("doc_id < 2"))),
        expected + expected[:2],
    )
    canonical_ids = [
        doc_id for doc_id, _, component_id in expected if doc_id == component_id
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df),
        collect_rows(docs_df.filter(docs_df.doc_id.isin(canonical_ids))),
    )


def test_rows_with_null_or_duplicate_keys_are_deduplicated_by_text(spark, as_if_large):
    duplicate_text, null_key_text, shared_key_text, case_variant_text = (
        prose(seed, 40) for seed in range(4)
    )
    rows = [
        (1, duplicate_text),
        (None, duplicate_text),
        (5, duplicate_text),
        (None, null_key_text),
        (5, shared_key_text),
        (9, case_variant_text),
        (9, case_variant_text.upper()),
    ]
    deduplicated_rows = collect_rows(
        drop_near_duplicates(make_df(spark, rows, "doc_id bigint, text string"))
    )
    assert sorted(
        (text.lower(), doc_id) for doc_id, text in deduplicated_rows
    ) == sorted(
        [
            (duplicate_text, 1),
            (null_key_text, None),
            (shared_key_text, 5),
            (case_variant_text, 9),
        ]
    )
