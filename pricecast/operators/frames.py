"""Small DataFrame helpers."""

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(names: Sequence[str]) -> str:
    """Format column names as a comma-separated list of backtick-quoted SQL identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def with_columns_evaluated_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns that are evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    the same line or payload many times. Wrapping the columns in a generator prevents this.
    """
    return rows.select("*", F.inline(F.array(F.struct(*columns))))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` with an explicit count so AQE won't coalesce small, CPU-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys) if keys else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns `keys` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def collect_rows_by_key(
    rows: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Group by `keys` and collect the rows into the array `output_col`. Group size must be bounded."""
    value_cols = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(
        F.collect_list(F.struct(*value_cols)).alias(output_col)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def print_preview(rows: DataFrame, limit: int, *order_by: Column | str) -> None:
    """Print the first `limit` rows in the given order as a text table."""
    rows.orderBy(*order_by).show(limit, truncate=False)
