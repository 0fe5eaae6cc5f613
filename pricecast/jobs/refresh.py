"""Recurring job that merges incoming files and retrains only the symbols whose prices changed."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.numbers import mid_price
from pricecast.jobs.archive import CandleStore
from pricecast.models.boosting import SHALLOW, BoostSettings
from pricecast.models.scoring import score_with_own_models
from pricecast.models.store import ModelStore
from pricecast.models.training import train
from pricecast.operators.features import MINUTE_SERIES, filter_trainable_rows
from pricecast.operators.forecasts import HISTORY_ROWS
from pricecast.operators.means import with_trailing_means
from pricecast.operators.series import SeriesLookup, get_latest_rows
from pricecast.sources.scratch import materialize
from pricecast.sources.tables import KeyedTable

log = logging.getLogger(__name__)

MODEL_NAME = "nightly"


class ModelRefresh:
    """Maintains an archive of minute candles and keeps one model per symbol in sync with it.

    The last write of a run records a digest of each model's training prices. A model is stale
    whenever the archive's digest differs, so the next run recovers from an interrupted one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: BoostSettings = SHALLOW
    ):
        self.settings = settings
        self.archive = CandleStore(spark, folder)
        self.models = ModelStore(spark, folder, ["symbol"])
        schema = "symbol string, digest bigint"
        self.learned = KeyedTable(spark, f"{folder}/learned", schema, ["symbol"])

    def rebuild(self, candles: DataFrame) -> None:
        """Overwrite the archive with `candles`, and train any missing or stale models."""
        self.archive.rebuild(candles)
        prices = self._prices()
        self._train(
            self._due(prices.groupBy("symbol").agg(*_price_summary_aggregates())),
            prices,
        )

    def refresh(self, lines: DataFrame) -> DataFrame:
        """Merge CSV lines and retrain stale models.

        Returns a change summary and the latest prediction for each symbol that has a price.
        """
        old_prices = self._prices().select(
            "symbol", "time", F.col("price").alias("old_price")
        )
        merged = self.archive.merge(lines).withColumn("price", mid_price())
        is_changed = (F.col("action") == "inserted") | ~F.col("price").eqNullSafe(
            F.col("old_price")
        )
        flags = F.isnotnull("old_price").alias("was_priced"), is_changed.alias(
            "changed"
        )
        # Every archive read shuffles to merge all its writes, so materialize one read for later steps.
        minute_prices = merged.join(old_prices, ["symbol", "time"], "left")
        minute_prices = materialize(
            minute_prices.select("symbol", "time", "price", *flags)
        )
        prices = minute_prices.select("symbol", "time", "price")
        symbol_stats = materialize(
            minute_prices.groupBy("symbol").agg(
                *_price_summary_aggregates(),
                F.count_if("was_priced").alias("rows_before"),
                F.count_if("changed").alias("changed_minutes"),
                F.max(F.when(F.isnotnull("price"), F.col("time"))).alias("newest"),
            )
        )
        log.info(
            "The quarantine holds %d bad lines.", self.archive.quarantine.read().count()
        )
        stale_symbols = self._due(symbol_stats)
        latest_times = symbol_stats.select("symbol", "newest")
        training_df = self._train(stale_symbols, prices)

        # Retrained symbols already have moving averages. Only the others need their recent history.
        unchanged_prices = SeriesLookup(
            latest_times.join(stale_symbols, "symbol", "anti"), ["symbol"]
        ).attach(prices)
        recent_prices = get_latest_rows(
            materialize(unchanged_prices.filter("time <= newest")),
            MINUTE_SERIES,
            HISTORY_ROWS,
        )
        # A symbol's recent history always fits in one task, so its averages need no extra shuffle.
        features = with_trailing_means(
            recent_prices.drop("recency"), replace(MINUTE_SERIES, long_keys=())
        )
        if training_df is not None:
            features = features.unionByName(
                SeriesLookup(latest_times, ["symbol"]).attach(training_df)
            )
        latest_features = materialize(features.filter("time = newest"))
        scored = score_with_own_models(latest_features, self.models.nodes(), ["symbol"])
        action = (
            F.when(F.col("rows_before") == 0, "new")
            .when(F.col("changed_minutes") > 0, "retrained")
            .otherwise("kept")
        )
        summary_cols = action.alias("action"), "changed_minutes", "train_rows"
        return symbol_stats.join(scored, "symbol").select(
            "symbol", *summary_cols, "time", "price", "prediction"
        )

    def _prices(self) -> DataFrame:
        return self.archive.candles.read().select(
            "symbol", "time", mid_price().alias("price")
        )

    def _due(self, symbol_stats: DataFrame) -> DataFrame:
        digests = symbol_stats.select("symbol", "digest", "train_rows")
        return materialize(
            digests.join(self.learned.read(), ["symbol", "digest"], "anti")
        )

    def _train(
        self, stale_symbols: DataFrame, archived_prices: DataFrame
    ) -> DataFrame | None:
        """Retrain the models of `stale_symbols` and return the training rows, or None if none are stale."""
        if stale_symbols.isEmpty():
            return None
        prices = SeriesLookup(stale_symbols.select("symbol"), ["symbol"]).attach(
            archived_prices
        )
        series = MINUTE_SERIES.sized_by(prices)
        training_df = materialize(
            filter_trainable_rows(with_trailing_means(prices, series))
        )
        self.models.save(train(training_df, series, {MODEL_NAME: self.settings}))
        self.models.drop(
            stale_symbols.filter("train_rows = 0").withColumn(
                "model_name", F.lit(MODEL_NAME)
            )
        )
        self.learned.upsert(stale_symbols)
        return training_df


def _price_summary_aggregates() -> tuple[Column, Column]:
    """Return the per-symbol aggregates: a digest of the prices and the count of non-null prices."""
    return F.bit_xor(F.xxhash64("time", "price")).alias("digest"), F.count(
        "price"
    ).alias("train_rows")
