"""Helpers for operators that compute on a narrow projection and join back to the full documents."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.operators.frames import quoted, get_shuffle_partitions
from pricecast.operators.series import SeriesLookup
from pricecast.sources.scratch import materialize

# Conservative row size estimate for a lookup table with a string key.
ID_ROW_BYTES = 1_024


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def identity(*extra_cols: Column | str) -> Column:
    """Build a composite key of id and text hash that distinguishes documents with null or duplicate ids.

    Structs with null fields compare equal, so joins on this key are null-safe.
    """
    hashes = [F.xxhash64(column) for column in ("text", *extra_cols)]
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*hashes).alias("text_hash")
    )


def row_key(docs: DataFrame) -> Column:
    """Build an `identity` key over all columns, so only exact duplicate rows share it."""
    non_text_cols = [
        F.col(quoted([column])) for column in docs.columns if column != "text"
    ]
    return identity(F.to_json(F.struct(*non_text_cols)))


def join_full_documents(keys_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each row of `keys_df` to its document on `row_key`, adding or overwriting its other columns.

    Duplicate documents are shuffled only once per task, however many there are.
    """
    key_col = unique_column_name(docs, "identity")
    payload_col = unique_column_name(docs, "facts")
    value_cols = [name for name in keys_df.columns if name != "row_key"]
    lookup_df = keys_df.select(
        F.col("row_key").alias(key_col), F.struct(*value_cols).alias(payload_col)
    )
    joined_df = (
        docs.withColumn(key_col, row_key(docs))
        .dropDuplicates([key_col])
        .join(lookup_df.hint("merge"), key_col)
    )
    return joined_df.withColumns(
        {name: F.col(payload_col)[name] for name in value_cols}
    ).drop(key_col, payload_col)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `identity` is not in `excluded_df`, using an anti join."""
    key_col = unique_column_name(docs, "identity")
    return docs.join(
        excluded_df.select(F.col("identity").alias(key_col)),
        identity() == F.col(key_col),
        "anti",
    )


def repeated(docs: DataFrame, counts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Replicate each distinct document according to `counts_df` (identity, copies), dropping unlisted ones."""
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("identity", "copies", "copy")
    )
    lookup_df = counts_df.select(
        F.col("identity").alias(key_col), F.col("copies").alias(copies_col)
    )
    deduped_df = docs.withColumn(key_col, identity(*extra_cols)).dropDuplicates(
        [key_col]
    )
    joined_df = deduped_df.join(lookup_df.filter(F.col(copies_col) > 0), key_col)
    return joined_df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col, index_col)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the zero-based row number within each group. `df` should be narrow and materialized.

    A group does not have to fit in one task. Rows are range-partitioned evenly regardless of group
    size, and only one count per group and partition is exchanged between partitions.
    """
    partition_col, row_id_col, offset_col = (
        unique_column_name(df, name) for name in ("range", "serial", "shift")
    )
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    last_row_number = (
        F.sum(F.count("*")).over(Window.partitionBy(*group_cols).orderBy(partition_col))
        - 1
    )
    offsets_df = indexed_df.groupBy(*group_cols, partition_col).agg(
        (last_row_number - F.max(row_id_col)).alias(offset_col)
    )
    joined_df = SeriesLookup(
        offsets_df, [*group_cols, partition_col], ID_ROW_BYTES
    ).attach(indexed_df)
    return joined_df.select(
        *df.columns, (F.col(row_id_col) + F.col(offset_col)).alias(output_col)
    )


def with_offsets(
    df: DataFrame,
    narrow_df: DataFrame,
    output_col: str,
    *,
    group: str,
    draw: str,
    ties: Sequence[Column],
    weight: Column,
    group_rows: Sequence[int],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` per group, ordered by the hash `draw`.

    A group does not have to fit in one task. Its hash range is split into buckets, bucket offsets come
    from `narrow_df` (a narrow projection of `df`), and the window runs only within each bucket. The
    bucket count is derived from `group_rows`, the per-group row counts, and does not affect the result.
    """
    rows_per_task = sum(group_rows) / (4 * get_shuffle_partitions(df))
    rows_per_bucket = max(min(rows_per_task, settings.block_rows(df.sparkSession)), 1)
    bucket_bits = (
        math.ceil(max(group_rows, default=0) / rows_per_bucket).bit_length() or 1
    )
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "before")
    bucket_id = F.shiftright(draw, 64 - bucket_bits)

    totals_df = narrow_df.groupBy(group, bucket_id.alias(bucket_col)).agg(
        F.sum(weight).alias(offset_col)
    )
    group_cumsum = F.sum(offset_col).over(Window.partitionBy(group).orderBy(bucket_col))
    offsets_df = totals_df.withColumn(offset_col, group_cumsum - F.col(offset_col))
    bucket_window = Window.partitionBy(group, bucket_col).orderBy(draw, *ties)
    bucket_cumsum = F.sum(weight).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = df.withColumn(bucket_col, bucket_id).join(
        offsets_df, [group, bucket_col]
    )
    return joined_df.withColumn(
        output_col, F.col(offset_col) + bucket_cumsum - weight
    ).drop(bucket_col, offset_col)
