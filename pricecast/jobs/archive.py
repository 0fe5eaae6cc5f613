"""Idempotent jobs that maintain the candle, feature and forecast tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.operators import candles as candle_ops
from pricecast.operators.features import (
    MINUTE_SERIES,
    build_candle_features,
    get_candle_prices,
    compute_incremental_features,
    filter_trainable_rows,
    with_feature_array,
)
from pricecast.operators.series import ROW_NO
from pricecast.schemas import (
    CANDLE_CSV_SCHEMA,
    MOVING_AVG_COLUMNS,
    OHLCV,
    columns_to_ddl,
)
from pricecast.sources.candle_csv import (
    QUARANTINE_SCHEMA,
    CandleExport,
    select_malformed_lines,
    select_valid_candles,
    is_bad,
    parse_lines,
)
from pricecast.sources.scratch import materialize
from pricecast.sources.tables import KeyedTable, Table


def export_candles(trades: DataFrame, folder: str) -> DataFrame:
    """Write gap-filled minute candles for each symbol as CSV files, and read them back."""
    minute_candles = candle_ops.build_minute_candles(trades)
    filled = candle_ops.fill_missing_minutes(
        minute_candles, MINUTE_SERIES.sized_by(trades)
    )
    export = CandleExport(trades.sparkSession, folder)
    export.write(candle_ops.to_export_layout(filled))
    return export.read()


def store_deduplicated(candles: DataFrame, path: str) -> DataFrame:
    """Deduplicate candles by symbol and minute, write them to a table, and read it back."""
    return _write_and_read_back(candle_ops.deduplicate(candles), path)


def store_training_set(candles: DataFrame, path: str, files: int) -> DataFrame:
    """Write the feature array and label of each candle that has a price, and read them back.

    Rows are repartitioned by time into `files` files, so rows with the same time share a file.
    """
    training_df = with_feature_array(
        filter_trainable_rows(build_candle_features(candles))
    ).repartition(files, "time")
    return _write_and_read_back(
        training_df.select("candle_id", "symbol", "features", "price"), path
    )


class CandleLoad:
    """Loads CSV lines into one table of typed candles and quarantined lines, partitioned by `kind`.

    Lines are parsed once and written once, and both outputs are updated in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(
            [*StructType.fromDDL(QUARANTINE_SCHEMA), *CANDLE_CSV_SCHEMA]
        )
        self._lines = Table(spark, path, schema, partition_by=["kind"])

    def replace(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with `lines` and return the valid candles."""
        parsed = parse_lines(lines)
        is_valid = F.col("kind") == "good"
        quarantine_cols = {
            name: F.when(is_bad(), F.col(name)) for name in ("file_name", "line_text")
        }
        self._lines.replace(
            parsed.filter(is_valid | is_bad()).withColumns(quarantine_cols)
        )
        return self.candles()

    def candles(self) -> DataFrame:
        """Return the valid lines as typed candles."""
        return select_valid_candles(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their file name, line number, text and kind."""
        return select_malformed_lines(self._lines.read())


class CandleStore:
    """Candle table keyed by symbol and minute, updated by merging incoming files."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"symbol string, time bigint, {columns_to_ddl(OHLCV, 'double')}"
        self.candles = KeyedTable(
            spark, f"{folder}/candles", schema, candle_ops.MINUTE_KEY
        )
        quarantine_key = ["file_name", "line_no"]
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, quarantine_key
        )

    def rebuild(self, archive: DataFrame) -> None:
        """Overwrite the table with the latest candle per symbol and minute in `archive`."""
        self.candles.replace(candle_ops.get_latest_per_minute(archive))

    def merge(self, lines: DataFrame) -> DataFrame:
        """Upsert new and corrected candles.

        Returns the merged table with each row's `action`: inserted, updated, unchanged or kept.
        """
        parsed = _parse_and_materialize(lines)
        self.quarantine.upsert(select_malformed_lines(parsed))
        incoming = candle_ops.get_latest_per_minute(
            select_valid_candles(parsed), "line_id"
        )
        changes = materialize(
            candle_ops.classify_changes(self.candles.read(), incoming)
        )
        self.candles.upsert(changes.filter(F.col("action") != "unchanged"))
        actions = changes.select(*candle_ops.MINUTE_KEY, "action")
        merged = self.candles.read().join(actions, list(candle_ops.MINUTE_KEY), "left")
        return merged.fillna({"action": "kept"})


class FeatureStore:
    """Feature table keyed by symbol and row number, refreshed incrementally as new candles arrive."""

    def __init__(self, spark: SparkSession, path: str):
        prices_ddl = columns_to_ddl(("price", *MOVING_AVG_COLUMNS), "double")
        schema = f"symbol string, {ROW_NO} bigint, time bigint, {prices_ddl}"
        self.features = KeyedTable(spark, path, schema, ["symbol", ROW_NO])

    def rebuild(self, candles: DataFrame) -> None:
        """Recompute all features and overwrite the table."""
        self.features.replace(build_candle_features(candles))

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Add the lines with a new (symbol, time) key, and return the feature rows that changed."""
        incoming_prices = (
            get_candle_prices(select_valid_candles(parse_lines(lines)), "line_id")
            .groupBy("symbol", "time")
            .agg(F.max_by("price", "line_id").alias("price"))
        )
        changed = materialize(
            compute_incremental_features(self.features.read(), incoming_prices)
        )
        self.features.upsert(changed)
        return changed


class CurrentForecasts:
    """Latest forecast per symbol and target time. Loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        # Prefer the latest issue time, then the highest run id, then the earliest step.
        priority = F.struct("issued_at", "run_id", -F.col("step"))
        value_cols = ("issued_at", "run_id", "step", "model_name", "prediction")
        self.forecasts = KeyedTable(
            spark,
            path,
            "symbol string, target_time bigint, issued_at timestamp, run_id bigint, step int, "
            "model_name string, prediction double",
            ["symbol", "target_time"],
            merge=[F.max_by(name, priority).alias(name) for name in value_cols],
        )

    def load(self, runs: DataFrame) -> None:
        """Upsert logged forecast steps, skipping null predictions so they never overwrite a forecast."""
        self.forecasts.upsert(runs.filter(F.col("prediction").isNotNull()))

    def backfill(self, forecast_log: DataFrame, num_batches: int = 2) -> None:
        """Load a full forecast log in batches by issue time, committing each batch separately."""
        for batch in _split_by_time_range(forecast_log, "issued_at", num_batches):
            self.load(batch)

    def read(self) -> DataFrame:
        """Return the current forecasts."""
        return self.forecasts.read().drop("issued_at")


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse across outputs. Only malformed lines keep their raw text."""
    malformed_text = F.when(is_bad(), F.col("line_text"))
    return materialize(parse_lines(lines).withColumn("line_text", malformed_text))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _split_by_time_range(
    df: DataFrame, timestamp_col: str, num_ranges: int
) -> Iterator[DataFrame]:
    """Split `df` into `num_ranges` equal-width ranges of a non-null timestamp column."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    if min_micros is None:
        return
    width = (max_micros - min_micros) // num_ranges + 1
    for start in range(min_micros, max_micros + 1, width):
        bounds = (
            F.timestamp_micros(F.lit(micros)) for micros in (start, start + width - 1)
        )
        yield df.filter(F.col(timestamp_col).between(*bounds))
