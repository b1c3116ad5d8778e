"""Tests for Merkle tree manifests. All documents and their modifications are synthetic."""

from hashlib import sha256
from itertools import batched, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeframe.llm import manifest as manifests
from edgeframe.llm.manifest import (
    Manifest,
    audit_dataset,
    build_manifest,
    folded_root,
    build_inclusion_proofs,
    build_multiproofs,
    find_unlisted_rows,
)
from edgeframe.llm.multiproof import expand_multiproof, required_proof_nodes
from edgeframe.llm.queries import MANIFEST_COLUMNS, manifest_audit
from tests.helpers import bag
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def build_merkle_levels(leaves: list[str], arity: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], arity)])
    return levels


def iter_proof_steps(levels: list[list[str]], index: int, arity: int):
    for level in levels[:-1]:
        start = index - index % arity
        yield "".join(level[start:index]), "".join(level[index + 1 : start + arity])
        index //= arity


def compute_expected_audit(rows, copied_rows, arity: int = 3):
    """Yield the expected ``manifest_audit`` rows, pairing original and copied rows by position."""

    def sort_key(pair):
        doc_id, _, _, source, _ = row = pair[0]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            compute_leaf_hash(row),
        )

    sorted_pairs = sorted(zip(rows, copied_rows), key=sort_key)
    source_groups = [
        list(group) for _, group in groupby(sorted_pairs, lambda pair: pair[0][3])
    ]
    subtrees = [
        build_merkle_levels([compute_leaf_hash(row) for row, _ in group], arity)
        for group in source_groups
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees], arity)
    for source_index, (group, subtree) in enumerate(zip(source_groups, subtrees)):
        for leaf_index, (row, copied_row) in enumerate(group):
            steps = [
                *iter_proof_steps(subtree, leaf_index, arity),
                *iter_proof_steps(top_tree, source_index, arity),
            ]
            computed_hash = compute_leaf_hash(copied_row)
            root = top_tree[-1][0]
            for left, right in steps:
                computed_hash = digest(left, computed_hash, right)
            siblings_hash = digest(*map("".join, steps))
            yield row[0], compute_leaf_hash(row), subtree[-1][
                0
            ], root, siblings_hash, computed_hash, computed_hash == root


@settings(deadline=None, derandomize=True)
@given(st.integers(2, 5), st.sets(st.integers(0, 90), min_size=1), st.integers(1, 30))
def test_multiproof_expands_to_all_proofs_without_redundant_nodes(
    arity, positions, n_extra
):
    n_leaves = max(positions) + n_extra
    levels = build_merkle_levels([digest(str(pos)) for pos in range(n_leaves)], arity)
    leaves = {pos: levels[0][pos] for pos in positions}
    required_nodes = list(required_proof_nodes(positions, n_leaves, arity))
    node_hashes = {
        (level, index): levels[level][index] for level, index in required_nodes
    }
    root, proofs = expand_multiproof(leaves, node_hashes, n_leaves, arity)
    assert root == levels[-1][0] and len(required_nodes) == len(node_hashes)
    assert proofs == {
        pos: tuple(iter_proof_steps(levels, pos, arity)) for pos in positions
    }
    # The proof nodes cover each unselected leaf exactly once.
    covered = [
        pos
        for pos in range(n_leaves)
        for level, i in required_nodes
        if pos // arity**level == i
    ]
    assert covered == [pos for pos in range(n_leaves) if pos not in positions]


def test_audit_matches_reference_trees_on_edge_case_rows(spark, tiny_limits):
    rows = make_edge_case_rows() + [(70, "lone", "en", "\uffff", 4)]
    copied_rows = [
        (i, f"{text}!" if i and i % 7 == 2 else text, *rest) for i, text, *rest in rows
    ]
    audit_df = manifest_audit(
        *(with_conflicting_columns(documents(spark, x)) for x in (rows, copied_rows))
    )
    assert bag(audit_df) == bag(compute_expected_audit(rows, copied_rows))


@pytest.mark.parametrize("rows", [[], make_document_rows([None])], ids=["none", "one"])
def test_audit_handles_empty_and_single_row_datasets(spark, rows):
    docs_df = documents(spark, rows)
    assert bag(manifest_audit(docs_df, docs_df)) == bag(
        compute_expected_audit(rows, rows)
    )


def test_reloaded_manifest_builds_valid_proofs_with_bounded_node_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifests, "_BLOCK_NODES", 16)
    sources = [name for i in range(20) for name in ("hot", f"small {i}")]
    rows = make_document_rows(map(str, range(514)), sources)
    build_manifest(documents(spark, rows), MANIFEST_COLUMNS).save(
        f"{tmp_path}/manifest"
    )
    manifest = Manifest.load(spark, f"{tmp_path}/manifest")
    expected = {row[0]: row for row in compute_expected_audit(rows, rows, arity=2)}
    assert manifest.root == expected[0][3]

    proofs_df = build_inclusion_proofs(
        manifest, manifest.leaves.filter("doc_id % 9 < 2"), part_leaves=50
    )
    roots_df = proofs_df.select(
        "doc_id", "leaf", "subroot", folded_root("leaf", "proof")
    )
    assert bag(roots_df) == bag(
        row[:4] for doc_id, row in expected.items() if doc_id % 9 < 2
    )
    assert (
        build_multiproofs(manifest, manifest.leaves, part_leaves=100).count() <= 6 * 14
    )
    assert build_multiproofs(manifest, manifest.leaves, part_leaves=514).count() == 0


def test_distinguishes_missing_modified_and_added_rows(spark):
    rows = make_document_rows("abcd") + [(0, "same id", "en", "web", 7)]
    manifest = build_manifest(documents(spark, rows), ["doc_id", "text"])
    unlisted_rows = [(0, "changed", "en", "web", 7), (9, "added", "en", "web", 5)]
    modified_df = documents(
        spark, [rows[0], rows[1], (2, "c", "not covered", "web", 1), *unlisted_rows]
    )
    audit_df = audit_dataset(manifest, modified_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    verified_rows = [(doc_id, True, False) for doc_id in range(3)]
    assert bag(audit_df) == bag([*verified_rows, (0, False, False), (3, False, True)])
    assert bag(find_unlisted_rows(manifest, modified_df)) == bag(unlisted_rows)
