"""Rows with a skewed key are distributed across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.accuracy import join_actuals
from pricecast.operators.features import CANDLE_SERIES
from pricecast.operators.means import with_trailing_means
from tests.support import spark_settings

ROWS = 30_000

# These settings make Spark plan queries on small tables as if they were large.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.pricecast.blockRows": 500,
}


def make_time_skewed_df(spark) -> DataFrame:
    """Create a single-symbol DataFrame in which most rows share the same timestamp."""
    df = spark.range(ROWS, numPartitions=16)
    return df.selectExpr(
        "'hot' AS symbol", "if(id % 10 = 0, id, 0) AS time", "id", "rand(1) AS x"
    )


def get_max_task_fraction(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == ROWS
    return partition_ids.value_counts(normalize=True).max()


def test_trailing_means_handle_timestamp_skew(spark):
    prices_df = make_time_skewed_df(spark).withColumnsRenamed(
        {"id": "candle_id", "x": "price"}
    )
    with spark_settings(spark, LARGE_INPUT_CONF):
        assert (
            get_max_task_fraction(with_trailing_means(prices_df, CANDLE_SERIES, [100]))
            < 0.3
        )


def test_join_actuals_handles_skewed_join_key(spark):
    forecasts_df = make_time_skewed_df(spark)
    actuals_df = forecasts_df.groupBy("symbol", "time").agg(F.max("x").alias("actual"))
    with spark_settings(spark, LARGE_INPUT_CONF):
        assert get_max_task_fraction(join_actuals(forecasts_df, actuals_df)) < 0.3
