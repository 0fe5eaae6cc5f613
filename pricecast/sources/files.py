"""File utilities for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from pricecast import settings

# Typical size of a Parquet row group, which a scan cannot split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
_LEAST_TASK_BYTES = 64 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory, rather than a file, a glob or a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved_paths = (_resolve_hadoop_path(spark, path) for path in (first, second))
    outer, inner = sorted(
        f"{fs.makeQualified(path).toString().rstrip('/')}/"
        for fs, path in resolved_paths
    )
    return inner.startswith(outer)


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in `folder`, or return [] if it is missing. Names must not contain commas."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid one JVM call per file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
    return [name for name in listing.replace(prefix, "").split(",") if name]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. `path` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. `path` must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}.")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def repartition_small_input(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the rows read from `path` if its files are too small to use all cores.

    The shuffle only pays off before expensive per-row work, such as parsing text.
    """
    spark = rows.sparkSession
    total_bytes = get_total_bytes(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = min(total_bytes // _LEAST_TASK_BYTES, parallelism)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and total_bytes < parallelism * _ROW_GROUP_BYTES
        else rows
    )


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet data in size-limited micro-batches. The data does not have to exist yet."""
    options = {"maxBytesPerTrigger": settings.get_max_batch_bytes(spark)}
    # The file source requires a directory or a glob; a `{name}` glob also matches a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    glob_pattern = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(glob_pattern)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
