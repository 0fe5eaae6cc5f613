"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

The mix is a sequence of shards, each with the same number of blocks. Blocks are allocated one at a
time to the source with the highest quotient target / (2 * allocated blocks + 1). Allocations never
decrease as the total grows, so every shard gets integer quotas that track the targets. A source's
documents are split into blocks in a seeded random order, and each quota consumes the next blocks.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.rows import identity, repeated, row_key, with_offsets
from pricecast.llm.words import whole_text, words
from pricecast.operators.series import SeriesLookup
from pricecast.sources.scratch import materialize

# Limits the plan (one quota per source and shard), which is built on the driver and broadcast.
MAX_QUOTAS = 2_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_PLAN_SCHEMA = "source string, source_no int, source_size long, target double, shard_ends array<long>"


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 64,
    n_shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Compute the word ranges that each document contributes to the mix.

    Returns each row's id, source and `size`, its source's size and `target`, `pieces` (the sampled
    word ranges as shard, start, end) and `taken` (their total length).

    `weights` is either a mapping from source to weight, defaulting to 0, or a function that returns
    weights for the sources sorted by code point, nulls last. The word budget is `share` of all
    words, split by weight. Each source is read at most `max_repeats` times, and any shortfall is
    redistributed to the other sources by weight.

    Sizes are word counts of the full text, so null or empty texts are never sampled. A null source
    is treated as its own source. Duplicate rows count as separate documents. Tied quotients favour
    the earlier source, and null ids are preserved. Other columns are ignored. Empty input gives no
    rows.
    """
    spark = docs.sparkSession
    size = F.size(words(whole_text())).cast("long").alias("size")
    source = F.col("source").cast("string").alias("source")
    sizes_df = materialize(
        docs.select(identity("source").alias("identity"), source, size)
    )

    max_sources = MAX_QUOTAS // n_shards
    totals = sizes_df.groupBy("source").agg(F.sum("size"), F.count("*"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(max_sources + 1).collect()
    if len(totals) > max_sources:
        raise ValueError(f"{n_shards} shards can mix at most {max_sources} sources.")
    names, sizes, row_counts = ([row[field] for row in totals] for field in range(3))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        source_weights, [max_repeats * size for size in sizes], share * sum(sizes)
    )
    boundaries = shard_ends(
        targets, [max_repeats * size for size in sizes], block_words, n_shards
    )
    plan_df = spark.createDataFrame(
        list(zip(names, range(len(names)), sizes, targets, boundaries)), _PLAN_SCHEMA
    )
    plan_df = F.broadcast(plan_df.withColumnRenamed("source", "planned"))

    joined_df = sizes_df.join(plan_df, F.col("source").eqNullSafe(F.col("planned")))
    joined_df = joined_df.withColumn("draw", F.xxhash64(F.lit(seed), "identity"))
    ranges_df = with_offsets(
        joined_df,
        joined_df,
        "offset",
        group="source_no",
        draw="draw",
        ties=[F.col("identity")],
        weight=F.col("size"),
        group_rows=row_counts,
    ).withColumn("pieces", _shard_overlaps(max_repeats, n_shards))
    zero = F.lit(0).cast("long")
    sampled_words = F.aggregate(
        "pieces", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    output_cols = (
        "identity.doc_id",
        "identity",
        "source",
        "size",
        "source_size",
        "target",
    )
    return ranges_df.select(*output_cols, sampled_words.alias("taken"), "pieces")


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return whole rows, each repeated as many times as `mix_sources` samples it.

    A source's last block may end mid-document. That copy is included if at least half is sampled.
    """
    mix_df = mix_sources(docs, weights, **options).filter(F.col("size") > 0)
    n_copies = (
        F.round(F.sum(F.col("taken") / F.col("size"))).cast("int").alias("copies")
    )
    return repeated(docs, mix_df.groupBy("identity").agg(n_copies), "source")


def compute_mix_positions(docs: DataFrame, **metrics: Column) -> DataFrame:
    """Return `row_key`, `doc_id`, `position` and any `metrics` for each row of a mix.

    `position` is the row's word offset within its source, normalised from 0 to 1. Any range of
    positions covers the same fraction of every source, to within one document, so shards that are
    range-partitioned on it meet the mix's quotas. Duplicate rows are numbered and evenly spaced. A
    text with no words counts as one word, and a null source is treated as its own source.
    """
    columns = {
        "row_key": row_key(docs),
        "group": F.xxhash64("source"),
        "n_words": F.greatest(F.size(words(whole_text())), F.lit(1)).cast("long"),
        **metrics,
    }
    projected_df = docs.select(*(value.alias(name) for name, value in columns.items()))
    counts_df = projected_df.groupBy(*columns).count()
    copies_df = counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    quantile = (F.col("copy") + F.xxhash64("row_key") / 2.0**64 + 0.5) / F.col("count")
    keyed_df = materialize(
        copies_df.withColumn("draw", ((quantile - 0.5) * 2.0**63).cast("long"))
    )

    offsets_df = with_offsets(
        keyed_df,
        keyed_df,
        "offset",
        group="group",
        draw="draw",
        ties=[F.col("row_key"), F.col("copy")],
        weight=F.col("n_words"),
        group_rows=[keyed_df.count()],
    )
    totals = SeriesLookup(
        keyed_df.groupBy("group").agg(F.sum("n_words").alias("total")), ["group"]
    )
    position = ((F.col("offset") + F.col("n_words") / 2) / F.col("total")).alias(
        "position"
    )
    return materialize(
        totals.attach(offsets_df).select(
            "row_key", "row_key.doc_id", position, *metrics
        )
    )


def compute_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Split `total` by weight, redistributing any excess over a source's cap by weight."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    targets = [0.0] * len(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        uncapped_target = (
            total * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(caps[source], uncapped_target))
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def apportion(
    weights: Sequence[float], n_blocks: int, caps: Sequence[int]
) -> list[int]:
    """Allocate `n_blocks` among sources by the Sainte-Laguë method, subject to `caps`.

    Each block goes to the source with the highest weight / (2 * allocated + 1).
    """
    # Rounding at this scale allocates only guaranteed blocks and leaves just a few for the heap.
    scale = max(n_blocks - len(weights), 0) / (math.fsum(weights) or 1)
    allocated = [
        min(math.floor(weight * scale + 0.5), cap) for weight, cap in zip(weights, caps)
    ]
    heap = [
        (-weight / (2 * allocated[source] + 1), source)
        for source, weight in enumerate(weights)
        if weight > 0
    ]
    heapq.heapify(heap)
    n_blocks -= sum(allocated)
    while n_blocks > 0 and heap:
        _, source = heapq.heappop(heap)
        if allocated[source] < caps[source]:
            allocated[source] += 1
            n_blocks -= 1
            heapq.heappush(
                heap, (-weights[source] / (2 * allocated[source] + 1), source)
            )
    return allocated


def shard_ends(
    targets: Sequence[float], caps: Sequence[int], block_words: int, n_shards: int
) -> list[list[int]]:
    """Return each source's cumulative word count before the first shard and after each shard."""
    n_blocks = round(math.fsum(targets) / block_words)
    block_caps = [math.ceil(cap / block_words) for cap in caps]
    allocations = [
        apportion(targets, n_blocks * shard // n_shards, block_caps)
        for shard in range(n_shards + 1)
    ]
    return [[count * block_words for count in counts] for counts in zip(*allocations)]


def _shard_overlaps(max_repeats: int, n_shards: int) -> Column:
    """Return the word ranges where a document overlaps each shard's blocks, across all epochs."""
    boundaries = F.col("shard_ends")
    size = F.col("size")

    def compute_overlaps(epoch: int) -> Column:
        start = F.col("offset") + epoch * F.col("source_size")
        shards = F.filter(
            F.sequence(F.lit(0), F.lit(n_shards - 1)),
            lambda shard: F.greatest(boundaries[shard], start)
            < F.least(boundaries[shard + 1], start + size),
        )
        return F.transform(
            shards,
            lambda shard: F.struct(
                shard.alias("shard"),
                (F.greatest(boundaries[shard], start) - start).alias("start"),
                F.least(boundaries[shard + 1] - start, size).alias("end"),
            ),
        )

    return F.concat(*map(compute_overlaps, range(max_repeats)))
