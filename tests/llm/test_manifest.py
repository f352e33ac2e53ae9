import hashlib
import itertools

import pytest

from tallymill.llm import queries
from tallymill.llm.__main__ import main
from tallymill.llm.manifest import (
    MerkleTreeConfig,
    build_manifest,
    compare_with_manifest,
    compute_root_from_proof,
    is_complete_tree,
    leaf_digest,
    verify_copy,
)
from tallymill.storage.scratch import write_and_reload
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = queries.SCHEMAS["documents"]


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_merkle_root_and_proof(
    nodes: list[str], index: int
) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling hashes on the path from the leaf at `index` to the root."""
    siblings = []
    while len(nodes) > 1:
        siblings.append("".join(nodes[index ^ 1 : (index ^ 1) + 1]))
        nodes, index = [
            sha256_hex(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], index // 2
    return nodes[0], siblings


def brute_force_audit(rows: list[tuple], get_copied_row) -> list[tuple]:
    """Return the expected audit rows, recomputing each root by rebuilding the trees with the copied row's leaf."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        ),
    )
    groups = [
        list(group) for _, group in itertools.groupby(sorted_rows, lambda row: row[2])
    ]
    leaves_by_group = [[compute_leaf_hash(row) for row in group] for group in groups]
    subroots = [
        compute_merkle_root_and_proof(leaves, 0)[0] for leaves in leaves_by_group
    ]
    audit_rows = []
    for group_idx, (group, leaves) in enumerate(zip(groups, leaves_by_group)):
        root, subroot_proof = compute_merkle_root_and_proof(subroots, group_idx)
        for leaf_idx, row in enumerate(group):
            recomputed_root = None
            if copied_row := get_copied_row(row):
                new_subroot, _ = compute_merkle_root_and_proof(
                    [
                        *leaves[:leaf_idx],
                        compute_leaf_hash(copied_row),
                        *leaves[leaf_idx + 1 :],
                    ],
                    leaf_idx,
                )
                recomputed_root, _ = compute_merkle_root_and_proof(
                    [*subroots[:group_idx], new_subroot, *subroots[group_idx + 1 :]],
                    group_idx,
                )
            siblings = (
                compute_merkle_root_and_proof(leaves, leaf_idx)[1] + subroot_proof
            )
            audit_rows.append(
                (
                    row[0],
                    leaves[leaf_idx],
                    subroots[group_idx],
                    root,
                    siblings,
                    recomputed_root,
                    recomputed_root == root,
                )
            )
    return audit_rows


def make_edge_case_documents() -> list[tuple]:
    counts_by_lang = {
        None: 3,
        "": 1,
        "Z": 2,
        "de": 4,
        "en": 37,
        "es": 5,
        "fr": 16,
        "\uffff": 17,
        "😀": 1,
    }
    doc_ids = itertools.count(-5)
    texts = itertools.cycle(EDGE_CASE_TEXTS)
    lang_positions = [
        (lang, i) for lang, count in counts_by_lang.items() for i in range(count)
    ]
    rows = [
        (next(doc_ids), next(texts), lang, "web" if i % 3 else None, i or None)
        for lang, i in lang_positions
    ]
    return [
        *rows,
        rows[9],
        (None, "a", "en", "", 1),
        (2**63 - 1, "é" * 2_000_000, "en", "-", 0),
    ]


@pytest.mark.parametrize("height", [2, 11])
def test_proofs_and_recomputed_roots_match_brute_force(spark, as_if_large, height):
    def get_copied_row(row: tuple) -> tuple | None:
        return {0: (*row[:3], "changed", row[4]), 1: None}.get((row[0] or 0) % 5, row)

    rows = make_edge_case_documents()
    docs_df, copy_df = (
        with_extra_columns(
            make_df(spark, table_rows, SCHEMA),
            "leaf",
            "key",
            "label",
            "position",
            "size",
            "root",
        )
        for table_rows in (rows, filter(None, map(get_copied_row, rows)))
    )
    audit_df = verify_copy(docs_df, copy_df, MerkleTreeConfig(superblock_height=height))
    assert_same_rows(
        audit_df.drop("lang", "position", "sides"),
        brute_force_audit(rows, get_copied_row),
    )


def test_single_leaf_is_the_root(spark):
    row = (7, "é", None, "", 2)
    leaf = sha256_hex("1:7", "0:", "-", "1:2", "2:é")
    assert collect_rows(build_manifest(make_df(spark, [row], SCHEMA))) == [
        (7, None, 0, leaf, leaf, leaf, "", [])
    ]


def test_stored_proof_verifies_only_the_original_row(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    tampered_df = docs_df.join(build_manifest(docs_df).drop("lang"), "doc_id").replace(
        "x", "forged", "text"
    )
    is_verified = (
        compute_root_from_proof(leaf_digest(MerkleTreeConfig.fields))
        == tampered_df["root"]
    )
    assert_same_rows(
        tampered_df.select("doc_id", is_verified),
        [(doc_id, text != "x") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_rows_with_duplicate_keys_are_verified_individually(spark):
    rows = [(1, text, "en", "web", 1) for text in "abc"]
    audit_df = queries.audit_copy(
        make_df(spark, rows, SCHEMA),
        make_df(spark, [*rows[:2], (1, "d", "en", "web", 1)], SCHEMA),
    )
    assert_same_rows(
        audit_df.select("leaf", "verified"),
        [(compute_leaf_hash(row), row[1] != "c") for row in rows],
    )


@pytest.fixture(scope="module")
def stored_manifest(spark, tmp_path_factory):
    """Write the manifest of the edge-case documents and return its DataFrame, directory and Merkle root."""
    manifest_dir = str(tmp_path_factory.mktemp("stored") / "manifest")
    manifest_df = write_and_reload(
        build_manifest(make_df(spark, make_edge_case_documents(), SCHEMA)), manifest_dir
    )
    return manifest_df, manifest_dir, manifest_df.first().root


def test_job_detects_document_changes_using_only_the_manifest(
    spark, stored_manifest, tmp_path
):
    _, manifest_dir, root = stored_manifest
    rows = make_edge_case_documents()
    # doc_id 4 appears twice in the manifest but only once in the copy. The modified rows are synthetic.
    copied_rows = [row for row in rows if row[0] not in (0, 1, 4)]
    copied_rows += [
        (0, "altered", *rows[5][2:]),
        rows[7],
        rows[9],
        (999, None, None, None, None),
    ]
    with_extra_columns(
        make_df(spark, copied_rows, SCHEMA), "leaf", "key"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    cli_args = [
        "--manifest-dir",
        manifest_dir,
        "--root",
        root,
        "--output",
        str(tmp_path),
    ]
    main(["document_changes", "--tables", str(tmp_path), *cli_args])

    expected = {row[0]: (1, 1, "intact") for row in rows}
    expected |= {0: (1, 1, "changed"), 1: (1, 0, "missing"), 4: (2, 1, "missing")}
    expected |= {2: (1, 2, "added"), 999: (0, 1, "added")}
    changes_df = spark.read.parquet(str(tmp_path / "document_changes"))
    assert_same_rows(
        changes_df, [(doc_id, *change) for doc_id, change in expected.items()]
    )


def test_rejects_manifest_with_missing_duplicate_or_tampered_leaf(
    spark, stored_manifest
):
    manifest_df, _, root = stored_manifest
    missing_leaf_df = manifest_df.filter("NOT doc_id <=> 20")
    adjacent_leaf_df = manifest_df.filter("doc_id = 21")
    tampered_df = manifest_df.replace(
        adjacent_leaf_df.first().leaf, sha256_hex("forged"), "leaf"
    )
    assert is_complete_tree(manifest_df, root)
    for invalid_df in (
        missing_leaf_df,
        missing_leaf_df.union(adjacent_leaf_df),
        tampered_df,
        manifest_df.filter("lang IS NOT NULL"),
    ):
        assert not is_complete_tree(invalid_df, root)
    with pytest.raises(ValueError, match="another root"):
        compare_with_manifest(
            make_df(spark, [], SCHEMA), manifest_df, sha256_hex("another")
        )


def test_root_is_null_if_and_only_if_manifest_is_empty(spark, stored_manifest):
    manifest_df, _, root = stored_manifest
    assert not is_complete_tree(manifest_df.limit(0), root) and not is_complete_tree(
        manifest_df, None
    )
    assert (
        collect_rows(
            compare_with_manifest(
                make_df(spark, [], SCHEMA), manifest_df.limit(0), None
            )
        )
        == []
    )
    assert collect_rows(
        compare_with_manifest(
            make_documents_df(spark, ["a"]), manifest_df.limit(0), None
        )
    ) == [(0, 0, 1, "added")]
