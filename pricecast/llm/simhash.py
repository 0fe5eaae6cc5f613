"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

Two fingerprints that differ in at most d bits agree on at least one of d + 1 blocks, so only
fingerprints that share a block need comparing (Manku, Jain and Das Sarma, 2007). Oversized buckets
are split recursively in the same way, on the bits that still vary within them. This bounds the
comparisons per fingerprint on any corpus without missing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.rows import identity, repeated
from pricecast.llm.words import expand_group_indices, text_bytes
from pricecast.operators.frames import union_all
from pricecast.sources.scratch import materialize

SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `identity`, `fingerprint` (long), `component_id` and `keeper` for each row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the smallest
    id in the connected component, and `keeper` is the `identity` of its representative document.
    `bucket_size` caps the number of fingerprints compared per bucket and never affects the result.

    Texts are not truncated, and A-Z is lower-cased. A null or empty text has fingerprint zero and is
    clustered like any other. Duplicate rows each produce an output row. A null id is used as the
    `component_id` only if the cluster has no other id. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 <= max_distance < 64 or bucket_size < 2**max_distance or shingle_words < 1:
        raise ValueError(
            "Needs 0 <= max_distance < 64, bucket_size >= 2**max_distance and a word."
        )
    fingerprints = materialize(
        docs.select(identity().alias("identity"), _fingerprint(shingle_words))
    )
    rank = F.struct(F.col("identity.doc_id").isNull().alias("unnamed"), "identity")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )

    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = materialize(distinct.join(labels, "fingerprint"))
    min_ranks = materialize(
        clustered.groupBy("label").agg(F.min("rank").alias("leader"))
    )
    with_min_rank = clustered.join(min_ranks, "label").select("fingerprint", "leader")
    representative = F.coalesce("leader", "rank")["identity"].alias("keeper")
    representatives = materialize(
        distinct.join(with_min_rank, "fingerprint", "left").select(
            "fingerprint", representative
        )
    )

    # Both sides are materialized, so AQE can split partitions skewed by a frequent fingerprint.
    return fingerprints.join(representatives, "fingerprint").select(
        "identity.doc_id",
        "identity",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "keeper",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    See `cluster_near_duplicates` for how clusters are formed.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    representatives = (
        clusters.filter(F.col("identity") == F.col("keeper"))
        .select("identity")
        .distinct()
    )
    return repeated(docs, representatives.withColumn("copies", F.lit(1)))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (a, b) that span each cluster of distinct `fingerprint` values.

    The connected components are the same as for all pairs within `max_distance`, but each bucket
    emits at most one edge per member.
    """
    n_blocks = max_distance + 1
    masks = [
        _to_signed_int64(sum(1 << bit for bit in range(block, 64, n_blocks)))
        for block in range(n_blocks)
    ]
    members = _assign_buckets(
        fingerprints, F.array(*(F.lit(mask).cast("long") for mask in masks))
    )
    final_members = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        sizes = members.groupBy("mask", "key").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = materialize(sizes.filter(F.col("size") > bucket_size))
        if oversized.isEmpty():
            final_members.append(members)
            break
        final_members.append(members.join(oversized, ["mask", "key"], "anti"))
        to_split = members.join(oversized, ["mask", "key"])
        members = materialize(
            _assign_buckets(
                to_split, _refine_masks(F.col("varying"), n_blocks)
            ).distinct()
        )

    buckets = union_all(final_members).groupBy("mask", "key")
    buckets = buckets.agg(F.collect_set("fingerprint").alias("members"))
    candidates = buckets.filter(F.size("members") > 1).select("members")
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a long, b long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _fingerprint(shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text_bytes()).alias("fingerprint")


def _to_signed_int64(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode to one row per fingerprint and mask. Rows with equal `mask` and `key` form a bucket."""
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return masked.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Build masks that each cover a bucket's constant bits and one block of its varying bits."""
    single_bits = F.array(
        *(F.lit(_to_signed_int64(1 << bit)).cast("long") for bit in range(64))
    )
    varying_single_bits = F.filter(
        single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter(varying_single_bits, lambda _, i: i % n_blocks == block)
        return F.aggregate(
            block_bits, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(n_blocks)))


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit edges to each member's union-find root."""
    for batch in batches:
        sizes = batch[0].value_lengths().to_numpy()
        fingerprints = batch[0].flatten().to_numpy()
        bits = fingerprints.view(np.uint64)
        bucket, position = expand_group_indices(sizes)
        n_following = sizes[bucket] - position - 1
        roots = np.arange(len(fingerprints))
        left, offset = np.flatnonzero(n_following), 1
        while len(left):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            _union_sets(roots, matches, matches + offset)
            left = left[n_following[left] > offset]
            offset = offset + 1
        roots = _find_roots(roots, roots.copy())
        non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
        yield pa.record_batch(
            [fingerprints[non_roots], fingerprints[roots[non_roots]]], ["a", "b"]
        )


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(next_nodes := parents[nodes], nodes):
        parents[nodes] = parents[next_nodes]
        nodes = next_nodes
    return nodes
