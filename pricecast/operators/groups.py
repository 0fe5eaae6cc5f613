"""Apply a NumPy function to each group of a DataFrame. Group size must be bounded."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A batch of result rows: maps each column name to an array, or to a scalar repeated for every row.
ColumnBatch = Mapping[str, object]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[ColumnBatch]],
    schema: str | StructType,
    cogroup_df: DataFrame | None = None,
) -> DataFrame:
    """Call `func` with each group as an Arrow table, and prepend the key columns to its results.

    If `cogroup_df` is given, `func` also receives its rows for the same keys.
    """
    result_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def to_arrow_table(key: tuple, batches: Iterable[ColumnBatch]) -> pa.Table:
        key_values = dict(zip(keys, key))
        tables = [_table({**batch, **key_values}, arrow_schema) for batch in batches]
        return pa.concat_tables(tables) if tables else arrow_schema.empty_table()

    grouped = df.groupBy(*keys)
    if cogroup_df is None:
        return grouped.applyInArrow(
            lambda key, group: to_arrow_table(key, func(group)), output_schema
        )
    # Re-alias the columns to avoid ambiguous references when `cogroup_df` is derived from `df`.
    cogroup_df = cogroup_df.select(
        *(F.col(name).alias(name) for name in cogroup_df.columns)
    )
    return grouped.cogroup(cogroup_df.groupBy(*keys)).applyInArrow(
        lambda key, left, right: to_arrow_table(key, func(left, right)), output_schema
    )


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric Arrow columns into a float64 matrix, converting nulls to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.column_stack(arrays).astype(np.float64, copy=False)


def _table(batch: ColumnBatch, schema: pa.Schema) -> pa.Table:
    array_types = (np.ndarray, pa.Array, pa.ChunkedArray)
    num_rows = next(
        len(value) for value in batch.values() if isinstance(value, array_types)
    )
    values = (batch[name] for name in schema.names)
    columns = [
        v if isinstance(v, array_types) else pa.repeat(v, num_rows) for v in values
    ]
    return pa.table(columns, names=schema.names).cast(schema)
