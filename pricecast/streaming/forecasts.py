"""Streaming jobs that update features, forecasts and models as candles arrive.

Each job stores a symbol's latest prices in a table rather than in per-key streaming state. This
lets micro-batches run through the batch operators, which split skewed symbols across tasks.
"""

import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast import settings as limits
from pricecast.functions.numbers import mid_price
from pricecast.functions.times import epoch_seconds
from pricecast.models.boosting import SHALLOW, BoostSettings
from pricecast.models.store import ModelStore
from pricecast.models.training import train
from pricecast.models.trees import Ensemble
from pricecast.operators.features import (
    CANDLE_SERIES,
    get_candle_prices,
    filter_trainable_rows,
)
from pricecast.operators.forecasts import (
    HISTORY_ROWS,
    Horizon,
    forecast,
    forecast_with_own_models,
)
from pricecast.operators.frames import cached, collect_rows_by_key
from pricecast.operators.means import with_trailing_means
from pricecast.operators.messages import COMPACT_PAYLOAD_FIELDS, with_json_message
from pricecast.operators.series import (
    Series,
    SeriesLookup,
    get_latest_rows,
    with_preceding_max,
)
from pricecast.schemas import CANDLES_SCHEMA, MOVING_AVG_COLUMNS, columns_to_ddl
from pricecast.sources.files import (
    exists,
    list_file_names,
    move,
    read_parquet_stream,
    get_total_bytes,
)
from pricecast.sources.tables import KeyedTable, Table
from pricecast.sources.topics import PREDICTION_TOPIC, TopicStore
from pricecast.streaming.job import StreamJob

PRICE_SCHEMA = "candle_id bigint, symbol string, time bigint, price double"

# Recent prices are bounded per symbol, so skip the row count used to detect skewed keys.
RECENT_PRICE_SERIES = replace(CANDLE_SERIES, long_keys=())


class RecentPriceStore:
    """Stores the latest HISTORY_ROWS prices for each symbol.

    Jobs write to this store last in each batch, so replaying an incomplete batch sees it unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "symbol string, tail array<struct<candle_id bigint, time bigint, price double>>"
        self._table = KeyedTable(spark, path, schema, ["symbol"])

    def include(self, batch_id: int) -> bool:
        """Return whether the batch is committed here, which implies its other writes completed."""
        return self._table.has_version(batch_id)

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored prices for the symbols in `batch_df`."""
        stored_df = self._table.lookup(batch_df.select("symbol").distinct())
        return stored_df.select("symbol", F.inline("tail"))

    def after(self, batch_df: DataFrame) -> DataFrame:
        """Merge `batch_df` with its symbols' stored prices and return the latest for each symbol."""
        return self.newest(self.of(batch_df).unionByName(batch_df))

    @staticmethod
    def newest(prices_df: DataFrame, series: Series = CANDLE_SERIES) -> DataFrame:
        """Return the latest HISTORY_ROWS prices for each symbol."""
        recent_prices_df = get_latest_rows(prices_df, series, HISTORY_ROWS)
        return recent_prices_df.select("symbol", "candle_id", "time", "price")

    def save(self, recent_prices_df: DataFrame, batch_id: int) -> None:
        """Replace the stored prices for the symbols in `recent_prices_df`."""
        self._table.upsert(
            collect_rows_by_key(recent_prices_df, ["symbol"], "tail"), batch_id
        )


class LiveFeatureJob(StreamJob):
    """Computes each candle's mid price and moving averages, emitted once and never updated.

    Candles must arrive in id order. Any candle that does not advance its symbol's event time is
    quarantined with a `reason`: 'no_time', 'repeated' or 'late'.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{PRICE_SCHEMA}, {columns_to_ddl(MOVING_AVG_COLUMNS, 'double')}"
        self.features = Table(spark, f"{self.folder}/features", schema)
        self.set_aside = Table(
            spark, f"{self.folder}/set_aside", f"{PRICE_SCHEMA}, reason string"
        )
        self.tails = RecentPriceStore(spark, f"{self.folder}/tails")

    def prepare(self, candles_df: DataFrame) -> DataFrame:
        event_time = epoch_seconds("open_time").alias("time")
        return candles_df.select(
            "candle_id", "symbol", event_time, mid_price().alias("price")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tails.include(batch_id):
            return
        stored_df = self.tails.of(batch_df).withColumn("is_new", F.lit(False))
        combined_df = stored_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        event_time_series = CANDLE_SERIES.sized_by(combined_df)
        arrival_series = replace(
            event_time_series, order=("is_new", "candle_id"), period=None
        )
        event_time = F.col("time")
        prev_max_time = F.col("newest")
        reject_reason = (
            F.when(event_time.isNull(), "no_time")
            .when(F.col("is_new") & (event_time == prev_max_time), "repeated")
            .when(F.col("is_new") & (event_time < prev_max_time), "late")
        )
        flagged_df = with_preceding_max(
            combined_df, arrival_series, "newest", event_time
        ).withColumn("reason", reject_reason)
        with cached(flagged_df):
            valid_df = flagged_df.filter(F.col("reason").isNull())
            features_df = with_trailing_means(valid_df, event_time_series).filter(
                "is_new"
            )
            self.features.append(features_df, batch_id)
            self.set_aside.append(
                flagged_df.filter(F.col("reason").isNotNull()), batch_id
            )
            self.tails.save(self.tails.newest(valid_df, event_time_series), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()

    def replay(self, path: str) -> DataFrame:
        """Backfill from unordered candle files and return the `result`.

        Input larger than one batch is first range-partitioned by id, then processed in id order.
        """
        spark = self.spark
        backlog_dir = f"{self.folder}/backlog"
        input_dir = f"{self.folder}/inbox"
        candles_df = spark.read.schema(CANDLES_SCHEMA).parquet(path)
        num_batches = math.ceil(
            get_total_bytes(spark, path) / limits.get_max_batch_bytes(spark)
        )
        # As with any file stream source, a batch contains at least one whole file.
        num_batches = min(num_batches, len(candles_df.inputFiles()))
        if num_batches <= 1:
            return self.catch_up(read_parquet_stream(spark, path, CANDLES_SCHEMA))
        if not exists(spark, backlog_dir):
            probabilities = [i / num_batches for i in range(1, num_batches)]
            boundaries = candles_df.approxQuantile(
                "candle_id", probabilities, 0.1 / num_batches
            )
            boundaries_below = F.filter(
                F.lit(boundaries).cast("array<double>"),
                lambda boundary: boundary < F.col("candle_id"),
            )
            partitioned_df = candles_df.withColumn(
                "range", F.size(boundaries_below)
            ).hint("rebalance", "range")
            staging_dir = f"{backlog_dir}-{uuid.uuid4().hex}"
            partitioned_df.write.partitionBy("range").parquet(staging_dir)
            move(spark, staging_dir, backlog_dir)
        stream_df = spark.readStream.schema(CANDLES_SCHEMA).parquet(f"{input_dir}/*")
        range_dirs = [
            name
            for name in list_file_names(spark, backlog_dir)
            if name.startswith("range=")
        ]
        for range_id in sorted(int(name.removeprefix("range=")) for name in range_dirs):
            move(spark, f"{backlog_dir}/range={range_id}", f"{input_dir}/{range_id}")
            self.catch_up(stream_df)
        return self.catch_up(stream_df)


class LiveForecastJob(StreamJob):
    """Refreshes each symbol's forecast with a fixed model whenever new candles for it arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Ensemble, horizon: Horizon
    ):
        super().__init__(spark, folder)
        self.model = model
        self.horizon = horizon
        schema = "symbol string, steps array<struct<step int, time bigint, prediction double>>"
        self.forecasts = KeyedTable(
            spark, f"{self.folder}/forecasts", schema, ["symbol"]
        )
        self.tails = RecentPriceStore(spark, f"{self.folder}/tails")

    def prepare(self, candles_df: DataFrame) -> DataFrame:
        return get_candle_prices(candles_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tails.include(batch_id):
            return
        with cached(self.tails.after(batch_df)) as recent_prices_df:
            steps_df = forecast(
                recent_prices_df,
                RECENT_PRICE_SERIES,
                {"live": self.model},
                self.horizon,
            )
            forecasts_df = collect_rows_by_key(
                steps_df.drop("model_name", *MOVING_AVG_COLUMNS), ["symbol"], "steps"
            )
            # The left join clears stale forecasts for symbols that no longer have a usable price.
            symbols_df = batch_df.select("symbol").distinct()
            self.forecasts.upsert(
                symbols_df.join(forecasts_df, "symbol", "left"), batch_id
            )
            self.tails.save(recent_prices_df, batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.read().select("symbol", F.inline("steps"))


class OnlineForecastJob(StreamJob):
    """Runs the forecast job continuously, with one model per symbol.

    A symbol is retrained on its full history whenever its count of priced candles has grown by the
    fraction `growth`, which keeps total training cost linear in the data size. Each batch publishes
    new forecasts for its symbols at least once and logs them exactly once. `model_version` is the
    id of the batch in which a forecast's model was trained.

    History is hash-partitioned by symbol into `num_buckets`, so training reads only those it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: TopicStore,
        topic: str = PREDICTION_TOPIC,
        settings: BoostSettings = SHALLOW,
        horizon: Horizon = Horizon(),
        growth: float = 0.1,
        num_buckets: int = 32,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.topic = topic
        self.settings = settings
        self.horizon = horizon
        self.growth = growth
        self.bucket = F.pmod(F.xxhash64("symbol"), F.lit(num_buckets))
        self.history = Table(
            spark,
            f"{self.folder}/history",
            f"{PRICE_SCHEMA}, bucket bigint",
            ["bucket"],
        )
        self.models = ModelStore(spark, self.folder, ["symbol"])
        self.progress = KeyedTable(
            spark,
            f"{self.folder}/progress",
            "symbol string, priced_rows bigint, trained_rows bigint, model_version bigint",
            ["symbol"],
        )
        self.forecasts = Table(
            spark,
            f"{self.folder}/forecasts",
            "batch_id bigint, symbol string, model_version bigint, trained_rows bigint, step int, "
            "time bigint, prediction double",
        )
        self.tails = RecentPriceStore(spark, f"{self.folder}/tails")

    def prepare(self, candles_df: DataFrame) -> DataFrame:
        return get_candle_prices(candles_df)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tails.include(batch_id):
            return
        bucketed_df = batch_df.withColumn("bucket", self.bucket)
        self.history.append(bucketed_df.hint("rebalance", "bucket"), batch_id)
        if not self.progress.has_version(batch_id):
            self._retrain(batch_df, batch_id)

        symbols_df = batch_df.select("symbol").distinct()
        with cached(self.tails.after(batch_df)) as recent_prices_df:
            nodes_df = self.models.nodes(symbols_df)
            steps_df = forecast_with_own_models(
                recent_prices_df, RECENT_PRICE_SERIES, nodes_df, self.horizon
            )
            enriched_df = steps_df.join(self.progress.lookup(symbols_df), "symbol")
            with cached(
                enriched_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            ) as forecasts_df:
                self.forecasts.append(forecasts_df, batch_id)
                self.topics.publish(
                    with_json_message(forecasts_df, COMPACT_PAYLOAD_FIELDS), self.topic
                )
            self.tails.save(recent_prices_df, batch_id)

    def result(self) -> DataFrame:
        return self.forecasts.read()

    def _retrain(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retrain symbols that reached the growth threshold, saving models before progress."""
        batch_counts_df = batch_df.groupBy("symbol").agg(
            F.count("price").alias("arrived")
        )
        priced_count = F.coalesce("priced_rows", F.lit(0)) + F.col("arrived")
        trained_count = F.coalesce("trained_rows", F.lit(0))
        needs_retraining = (priced_count > trained_count) & (
            priced_count >= trained_count * (1 + self.growth)
        )
        progress_df = batch_counts_df.join(
            self.progress.lookup(batch_counts_df.select("symbol")), "symbol", "left"
        )
        progress_df = progress_df.withColumns(
            {
                "priced_rows": priced_count,
                "trained_rows": F.when(needs_retraining, priced_count).otherwise(
                    trained_count
                ),
                "model_version": F.when(needs_retraining, batch_id).otherwise(
                    F.col("model_version")
                ),
            }
        )
        with cached(progress_df):
            symbols_df = progress_df.filter(F.col("model_version") == batch_id).select(
                "symbol"
            )
            if not symbols_df.isEmpty():
                history_df = self.history.read_matching(
                    symbols_df.withColumn("bucket", self.bucket)
                )
                prices_df = SeriesLookup(symbols_df, ["symbol"]).attach(
                    history_df.drop("bucket")
                )
                series = CANDLE_SERIES.sized_by(prices_df)
                with cached(
                    filter_trainable_rows(with_trailing_means(prices_df, series))
                ) as training_df:
                    self.models.save(
                        train(training_df, series, {"online": self.settings}), batch_id
                    )
            self.progress.upsert(progress_df, batch_id)
