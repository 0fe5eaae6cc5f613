"""Merkle manifests: a single root digest for a corpus, and an inclusion proof for each row.

Each source has a Merkle tree over its rows, and the roots of those trees (subroots) are the leaves
of a top-level tree (`crown`). Each level is built for all trees with one self-join: every node maps
its index to that of its first sibling, by XOR in a binary tree and by subtracting its slot
otherwise, and the rows in slot zero emit the parents. Proofs are propagated top-down with one join
per level. No join key has more rows than the tree's arity, so a dominant source causes no skew.
Document text is never shuffled.

Digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated hex digests.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.rows import ID_ROW_BYTES, with_row_number
from pricecast.operators.frames import join_null_safe
from pricecast.operators.series import (
    ROW_NO,
    Series,
    SeriesLookup,
    split_into_overlapping_blocks,
)
from pricecast.sources.files import read_text, write_text
from pricecast.sources.scratch import materialize, new_scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The left and right sibling digests of each node on the path from the leaf to the root.
PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<UTF-8 length>:<value>`, or as `-` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without a manifest. Null if the leaf is null."""

    def hash_parent(node: Column, step: Column) -> Column:
        return _combine_digests(F.concat(step["left"], F.array(node), step["right"]))

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, hash_parent))


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _combine_digests(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        )
    )


@dataclass(frozen=True)
class _MerkleForest:
    """Merkle trees stored as Parquet, partitioned by `level`.

    Each row is one sibling group, with its `tree`, group index (`run`) and digests (`members`).
    """

    spark: SparkSession
    path: str
    arity: int

    def grow(self, nodes_df: DataFrame) -> None:
        """Build and write every level, starting from the leaves (`tree`, `index`, `digest`)."""
        level = 0
        while level == 0 or not nodes_df.isEmpty():
            groups_df = self._runs(nodes_df)
            path = f"{self.path}/level={level}"
            groups_df.write.parquet(path)
            non_root_df = (
                self.spark.read.schema(groups_df.schema)
                .parquet(path)
                .filter(~_is_root())
            )
            parent_digest = _combine_digests(F.col("members")).alias("digest")
            nodes_df = non_root_df.select(
                "tree", F.col("run").alias("index"), parent_digest
            )
            level = level + 1

    def tops(self) -> DataFrame:
        """Return the `tree`, `level` and `digest` of each tree's root."""
        roots_df = self.spark.read.parquet(self.path).filter(_is_root())
        return roots_df.select("tree", "level", F.col("members")[0].alias("digest"))

    def with_proofs(self, leaves_df: DataFrame, roots_df: DataFrame) -> DataFrame:
        """Add each leaf's `proof` and the root of its tree (`top`).

        `roots_df` supplies the rest of each `proof`, from the tree's root upwards.
        """
        levels_df = self.spark.read.parquet(self.path)
        roots_df = materialize(
            roots_df.select("tree", "level", F.col("digest").alias("top"), "proof")
        )
        roots_df = roots_df.withColumn("run", F.lit(0).cast("long"))
        parents_df = roots_df.limit(0).drop("level")
        for level in range(roots_df.agg(F.max("level")).first()[0] or 0, -1, -1):
            at_level = F.col("level") == level
            parents_df = parents_df.unionByName(roots_df.filter(at_level).drop("level"))
            groups_df = (
                levels_df.filter(at_level)
                .drop("level")
                .join(parents_df.hint("merge"), ["tree", "run"])
            )
            members_df = groups_df.withColumn(
                "slot", F.explode(F.sequence(F.lit(0), F.size("members") - 1))
            )
            index = (F.col("run") * self.arity + F.col("slot")).alias("run")
            parents_df = members_df.select(
                "tree", index, "top", _member_proof(F.col("slot")).alias("proof")
            )
        joined_df = leaves_df.withColumn("run", self._run()).join(
            groups_df.hint("merge"), ["tree", "run"], "left"
        )
        slot = (F.col("index") % self.arity).cast("int")
        return joined_df.select(
            *leaves_df.columns, "top", _member_proof(slot).alias("proof")
        )

    def _runs(self, nodes_df: DataFrame) -> DataFrame:
        index = F.col("index")
        slot = F.col("index") % self.arity
        first_sibling = index.bitwiseXOR(1) if self.arity == 2 else index - slot
        siblings_df = nodes_df.filter(slot > 0).select(
            "tree",
            first_sibling.alias("index"),
            F.struct("index", "digest").alias("sibling"),
        )
        sibling_digests = F.sort_array(F.collect_list("sibling"))["digest"]
        return (
            nodes_df.filter(slot == 0)
            .join(siblings_df.hint("merge"), ["tree", "index"], "left")
            .groupBy("tree", "index", "digest")
            .agg(F.concat(F.array("digest"), sibling_digests).alias("members"))
            .select("tree", self._run().alias("run"), "members")
        )

    def _run(self) -> Column:
        return F.expr(f"index div {self.arity}")


class Manifest:
    """A manifest written to `path` by `build_manifest`. `root` is None for an empty corpus.

    Anyone who can modify a corpus may also rebuild its manifest. Pass a trusted `published_root` to
    detect such tampering.
    """

    def __init__(
        self, spark: SparkSession, path: str, published_root: str | None = None
    ):
        self.spark, self.path = spark, path
        header = json.loads(read_text(spark, f"{path}/manifest.json"))
        self.root = header["root"]
        self.fields = header["fields"]
        self.arity = header["arity"]
        if published_root not in (None, self.root):
            raise ValueError(
                f"{path} has the root {self.root}, not the published {published_root}."
            )
        self._trees, self._crown = _open_forests(spark, path, self.arity)

    def subroots(self) -> DataFrame:
        """Return each `source` and its `subroot`. Sources with equal subroots are identical."""
        return self._table("subroots").select(
            "source", F.col("digest").alias("subroot")
        )

    def proofs(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all rows, or only for the ids in `ids_df`.

        The columns are `doc_id`, `source`, `leaf`, `subroot`, `root` and `proof`.
        """
        leaves_df = self._table("leaves")
        if ids_df is not None:
            leaves_df = join_null_safe(
                leaves_df, ids_df.select("doc_id").distinct(), ["doc_id"], "semi"
            )
        return self._with_proofs(leaves_df)

    def changes(self, newer: "Manifest") -> DataFrame:
        """Diff against a newer release: `doc_id`, `source`, `leaf` and row count delta (`gained`).

        Neither corpus is read, and only sources whose subroots differ are compared leaf by leaf. A
        deleted row has `gained` = -1, and an updated row appears with both its old and new leaf.
        The diff is exact even for null and duplicate ids. Identical or empty releases give no rows.
        """
        if newer.fields != self.fields:
            raise ValueError(
                f"Digests of {self.fields} and of {newer.fields} cannot be compared."
            )

        def union_with_sign(table_name: str, *keys: str) -> DataFrame:
            old_df = self._table(table_name).select(
                *keys, "digest", F.lit(-1).alias("gained")
            )
            return old_df.union(
                newer._table(table_name).select(*keys, "digest", F.lit(1))
            )

        def compute_net_changes(df: DataFrame) -> DataFrame:
            deltas_df = df.groupBy(*df.columns[:-1]).agg(
                F.sum("gained").alias("gained")
            )
            return deltas_df.filter("gained != 0")

        sources_df = (
            compute_net_changes(union_with_sign("subroots", "source"))
            .select("source")
            .distinct()
        )
        changed_sources = SeriesLookup(sources_df, ["source"], ID_ROW_BYTES)
        leaves_df = changed_sources.attach(
            union_with_sign("leaves", "doc_id", "source")
        )
        return compute_net_changes(leaves_df).withColumnRenamed("digest", "leaf")

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the corpus row by row.

        Returns the columns of `proofs`, plus `found_leaf`, `folded_root` and `verified`.

        Rows are matched on `doc_id`, including nulls. Rows with the same id are matched in digest
        order, so changing one of them may make the others fail too. A row missing from the copy has
        a null `found_leaf`, an extra row has a null `leaf`, and both fail verification.
        """
        actual_df = _with_occurrence_key(_compute_leaf_digests(copy_df, self.fields))
        actual_df = actual_df.select("key", F.col("digest").alias("found_leaf"))
        joined_df = _with_occurrence_key(self._table("leaves")).join(
            actual_df.hint("merge"), "key", "full"
        )
        # Extra rows have no leaf index. Salt them with a hash to avoid skew in a single task.
        salted_index = F.coalesce("index", F.shiftrightunsigned(F.xxhash64("key"), 1))
        leaves_df = joined_df.withColumns(
            {"doc_id": F.col("key.doc_id"), "index": salted_index}
        )
        computed_root = root_from_proof(F.col("found_leaf"), F.col("proof"))
        is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        proofs_df = self._with_proofs(leaves_df, "found_leaf")
        return proofs_df.withColumn("folded_root", computed_root).withColumn(
            "verified", is_verified
        )

    def _with_proofs(self, leaves_df: DataFrame, *extra_cols: str) -> DataFrame:
        root_df = self._crown.tops().withColumn("proof", F.array().cast(PROOF_SCHEMA))
        subroots_df = self._crown.with_proofs(self._table("subroots"), root_df)
        return self._trees.with_proofs(
            leaves_df, subroots_df.withColumn("tree", _tree_join_key())
        ).select(
            "doc_id",
            "source",
            F.col("digest").alias("leaf"),
            F.col("top").alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    arity: int = 16,
) -> Manifest:
    """Build Merkle trees over the `fields` of all rows and write them to a new `path`.

    `path` defaults to shared scratch storage. Leaves are sorted by `doc_id` within each source.
    Every `arity` consecutive nodes are hashed into a parent until one node remains; a partial last
    group gets a parent too, even if it has a single node. Subroots are sorted bytewise by source.

    Texts are hashed in full, and null hashes differently from an empty value. Null sources and ids
    sort first. Rows with the same id are ordered by digest, and each duplicate row gets its own
    leaf. Other columns are ignored. Empty input has no root and no proofs. The header is written
    last, so any manifest that can be opened is complete.
    """
    if arity < 2:
        raise ValueError(f"A node needs at least two children, not {arity}.")
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "manifest")
    source_trees, top_tree = _open_forests(spark, path, arity)

    def write_and_reload(nodes_df: DataFrame, name: str) -> DataFrame:
        nodes_df.write.parquet(f"{path}/{name}")
        return spark.read.schema(nodes_df.schema).parquet(f"{path}/{name}")

    leaves_df = with_row_number(
        _compute_leaf_digests(docs, fields),
        ["source"],
        ["doc_id", "digest", "serial"],
        "index",
    )
    source_trees.grow(
        write_and_reload(leaves_df.withColumn("tree", _tree_join_key()), "leaves")
    )
    subroots_df = materialize(
        source_trees.tops().select("tree.source", "level", "digest")
    )
    top_tree.grow(
        write_and_reload(
            with_row_number(subroots_df, [], ["source"], "index").withColumn(
                "tree", F.lit(0)
            ),
            "subroots",
        )
    )

    root_row = top_tree.tops().first()
    header = {
        "root": root_row and root_row.digest,
        "fields": list(fields),
        "arity": arity,
    }
    write_text(spark, f"{path}/manifest.json", json.dumps(header))
    return Manifest(spark, path)


def _open_forests(
    spark: SparkSession, path: str, arity: int
) -> tuple[_MerkleForest, _MerkleForest]:
    return _MerkleForest(spark, f"{path}/trees", arity), _MerkleForest(
        spark, f"{path}/crown", arity
    )


def _compute_leaf_digests(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Materialize each row's `doc_id`, `source`, `digest` and `serial`.

    `serial` is the final tiebreaker, so that even identical rows can be split across partitions.
    """
    serial = F.monotonically_increasing_id().alias("serial")
    return materialize(
        docs.select("doc_id", "source", leaf_digest(fields).alias("digest"), serial)
    )


def _with_occurrence_key(df: DataFrame) -> DataFrame:
    """Add a unique `key` made of `doc_id` and the row number within that id."""
    numbered_df = split_into_overlapping_blocks(
        df, Series(("doc_id",), ("digest", "serial")), before=0
    )
    return numbered_df.select(*df.columns, F.struct("doc_id", ROW_NO).alias("key"))


def _tree_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key: null struct fields compare equal."""
    return F.struct("source")


def _is_root() -> Column:
    return (F.col("run") == 0) & (F.size("members") == 1)


def _combine_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _member_proof(slot: Column) -> Column:
    """Build the proof for the node at `slot` in a sibling group from its parent's `proof`."""
    step = F.struct(
        F.slice("members", 1, slot).alias("left"),
        F.slice("members", slot + 2, F.array_size("members")).alias("right"),
    )
    return F.when(_is_root(), F.col("proof")).otherwise(
        F.concat(F.array(step), "proof")
    )
