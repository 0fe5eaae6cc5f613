"""Tests that the Merkle manifest matches a pure-Python reference and detects all data changes."""

import hashlib
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from pricecast.llm.merkle import (
    FIELDS,
    Manifest,
    build_manifest,
    root_from_proof,
    proof_digest,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    make_edge_case_texts,
    with_conflicting_columns,
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof as (left, right) siblings per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [list(group) for group in batched(nodes, arity)]
        for proof, (group_idx, offset) in zip(
            proofs, (divmod(pos, arity) for pos in positions)
        ):
            proof.append((groups[group_idx][:offset], groups[group_idx][offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // arity for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list, arity: int) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and proof steps."""

    def nulls_first(value):
        return (
            value is not None,
            value.encode() if isinstance(value, str) else value or 0,
        )

    rows = sorted(
        rows,
        key=lambda r: (
            nulls_first(r["source"]),
            nulls_first(r["doc_id"]),
            hash_leaf(r),
        ),
    )
    source_groups = [
        list(group) for _, group in groupby(rows, lambda row: row["source"])
    ]
    trees = [
        reference_tree([hash_leaf(row) for row in source_rows], arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row, hash_leaf(row), subroot, root, steps + subroot_steps)
        for source_rows, (subroot, proofs), subroot_steps in zip(
            source_groups, trees, subroot_proofs
        )
        for row, steps in zip(source_rows, proofs)
    ]


def hash_siblings(steps: list[tuple]) -> str:
    return digest(*(sibling for left, right in steps for sibling in left + right))


def make_docs_with_source_sizes(spark, sizes: dict):
    docs = documents(spark, [(n, f"text {n}") for n in range(sum(sizes.values()))])
    names = [name for name, size in sizes.items() for _ in range(size)]
    return docs.withColumn(
        "source", F.split(F.lit("|".join(names)), r"\|")[F.col("doc_id").cast("int")]
    )


@pytest.mark.parametrize("arity, largest", [(16, 257), (2, 9)])
def test_manifest_matches_reference(spark, request, arity, largest):
    if arity == 2:
        request.getfixturevalue("tiny_limits")
    sizes = {"": 1, "Z": arity, "a": arity + 1, "\uffee": largest, "😀": 2}
    docs = make_docs_with_source_sizes(spark, sizes).unionByName(
        documents(spark, make_edge_case_texts())
    )
    proofs = build_manifest(with_conflicting_columns(docs), arity=arity).proofs()
    proof = F.col("proof")
    actual = proofs.select(
        "*", proof_digest(proof), root_from_proof(F.col("leaf"), proof)
    ).collect()
    assert sort_rows(
        (*row[:5], [tuple(step) for step in row.proof], *row[6:]) for row in actual
    ) == sort_rows(
        (row.doc_id, row.source, leaf, subroot, root, steps, hash_siblings(steps), root)
        for row, leaf, subroot, root, steps in reference_manifest(docs.collect(), arity)
    )
    assert_no_python_udfs(proofs)


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    texts = [(n, f"text {n}") for n in range(20)] + make_edge_case_texts()
    original_manifest = build_manifest(
        documents(spark, texts), str(tmp_path / "manifest")
    )
    texts.remove((906, dict(texts)[906]))
    changes = {1: "Text 1", 900: "", 901: None}
    modified_texts = [(n, changes.get(n, text)) for n, text in texts if n != 2] + [
        (77, "new"),
        (3, "text 3"),
    ]

    manifest = Manifest(spark, str(tmp_path / "manifest"))
    results = manifest.verify(
        with_conflicting_columns(documents(spark, modified_texts))
    ).collect()
    mismatches = [
        (r.doc_id, r.leaf is not None, r.found_leaf is not None)
        for r in results
        if not r.verified
    ]
    changed = (True, True)
    missing = (True, False)
    added = (False, True)
    expected = {
        1: changed,
        900: changed,
        901: changed,
        2: missing,
        906: missing,
        77: added,
        3: added,
    }
    assert sorted(mismatches) == sorted(
        (doc_id, *change_type) for doc_id, change_type in expected.items()
    )
    assert len(results) == len(modified_texts) + 2 and {
        row.root for row in results
    } == {original_manifest.root}
    assert manifest.subroots().count() == 3


def test_release_diff_and_inclusion_proofs_do_not_require_text(spark):
    texts = [(n, f"text {n}") for n in range(9)] + [
        (3, "twin"),
        (6, "text 6"),
        (None, None),
        (None, ""),
    ]
    new_texts = [
        text for text in texts if text not in [(3, "twin"), (None, ""), (2, "text 2")]
    ]
    new_texts += [(3, "Twin"), (6, "text 6"), (11, "new")]
    releases = [documents(spark, rows) for rows in (texts, new_texts)]
    old, new = map(build_manifest, releases)
    before, after = (
        Counter((r.doc_id, r.source, hash_leaf(r)) for r in df.collect())
        for df in releases
    )
    after.subtract(before)
    assert sort_rows(old.changes(new).collect()) == sort_rows(
        (*row, n) for row, n in after.items() if n
    )
    assert old.changes(Manifest(spark, old.path, published_root=old.root)).isEmpty()
    with pytest.raises(ValueError, match="not the published"):
        Manifest(spark, new.path, published_root=old.root)

    proofs = old.proofs(documents(spark, [(None, ""), (4, ""), (4, ""), (99, "")]))
    computed_roots = proofs.select(
        "doc_id", root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    assert sort_rows(computed_roots) == sort_rows(
        (doc_id, old.root) for doc_id in (None, None, 4)
    )


def test_single_row_root_equals_leaf_hash(spark):
    docs = documents(spark, [(1, "only")])
    (row,) = build_manifest(docs).verify(docs).collect()
    assert row.leaf == row.subroot == row.root == hash_leaf(docs.first())
    assert row.proof == [] and row.verified


def test_empty_table_and_invalid_arity(spark):
    docs = documents(spark, [])
    manifest = build_manifest(docs)
    assert manifest.root is None and manifest.verify(docs).isEmpty()
    with pytest.raises(ValueError, match="two children"):
        build_manifest(docs, arity=1)
