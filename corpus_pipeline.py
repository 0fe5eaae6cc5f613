"""Five-stage pipeline that builds a sharded training corpus from raw documents.

Each stage reads the full output of the previous one. Outputs are written as Parquet to shared storage
and read back, so losing an executor only reruns one task and no stage is recomputed.

In every stage, texts are processed without truncation, a null id is treated as a regular id, and
empty input produces empty output. Columns outside the `documents` schema are passed through, except
for the three that sharding overwrites.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.decontamination import drop_contaminated
from pricecast.llm.kd_sharding import shard_documents, stored_size
from pricecast.llm.mixing import compute_mix_positions, mix_documents
from pricecast.llm.quality_rules import drop_low_quality
from pricecast.llm.queries import N_SHARDS, cycling_weights
from pricecast.llm.rows import join_full_documents
from pricecast.llm.simhash import drop_near_duplicates
from pricecast.llm.tables import read_table
from pricecast.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark.

    Null texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights of 1, 2, 3, 1, 2, 3 and so on.

    A null source sorts last, texts with no words are never sampled, and duplicate rows count separately.
    When sources have equal quotients, the block is allocated to the earlier source.
    """
    return mix_documents(docs, cycling_weights, n_shards=N_SHARDS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `size`, `shard` and `slot` columns, overwriting any existing ones.

    The k-d tree splits on mix position, so every shard gets its quota of each source and copies of a
    document are spread far apart. Null texts have size 1. Ties are broken by row hash. Shards are
    assigned on a narrow projection, so the texts are shuffled only once.
    """
    positions = compute_mix_positions(docs, size=stored_size())
    tiebreaker = F.struct("row_key", "position")
    sharded = shard_documents(
        positions, ["position"], N_SHARDS, size=F.col("size"), tie=tiebreaker
    )
    return join_full_documents(sharded.select("row_key", "size", "shard", "slot"), docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
