"""Spark configuration for the size limits that control how work is partitioned.

These settings do not affect results or trained models, apart from floating-point rounding in sums.
"""

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.pricecast.blockRows"
BROADCAST_BYTES_KEY = "spark.pricecast.broadcastBytes"
FIT_ROWS_KEY = "spark.pricecast.fitRows"
BATCH_BYTES_KEY = "spark.pricecast.batchBytes"


def block_rows(spark: SparkSession) -> int:
    """Return how many rows of a series a task processes at a time. Longer series are split."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for per-series lookup tables. Larger ones use a salted join."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_fit_rows(spark: SparkSession) -> int:
    """Return the maximum number of aggregated rows for training in a single task.

    The limit is at least one block. Larger training sets stay distributed.
    """
    return max(int(spark.conf.get(FIT_ROWS_KEY, "2000000")), block_rows(spark))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which bounds reprocessing after a crash."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(128 * 1024**3)))
