"""Schemas and reader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.sources.datasets import table_path
from pricecast.sources.files import repartition_small_input

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it across the cores if it is a single small file."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_small_input(df, path) if len(df.inputFiles()) == 1 else df
