"""Streaming results match batch results across micro-batch boundaries, restarts and write failures."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricecast import settings
from pricecast.models.boosting import BoostSettings
from pricecast.models.scoring import load_model
from pricecast.models.training import train
from pricecast.operators.features import (
    CANDLE_SERIES,
    build_candle_features,
    get_candle_prices,
    filter_trainable_rows,
)
from pricecast.operators.forecasts import Horizon, forecast_with_own_models
from pricecast.operators.messages import decode
from pricecast.plans import (
    accuracy_sql,
    candles_sql,
    forecasts_sql,
    landing_sql,
    messages_sql,
)
from pricecast.plans.messages import prediction_ingest_stream
from pricecast.schemas import CANDLE_FIELDS, OHLCV
from pricecast.sources import outputs, tables
from pricecast.sources.candle_csv import MALFORMED_KINDS
from pricecast.sources.datasets import SCHEMAS, read_table, stream_table, table_path
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming import predictions
from pricecast.streaming.candles import CsvCandleJob, TradeCandleJob
from pricecast.streaming.forecasts import (
    LiveFeatureJob,
    LiveForecastJob,
    OnlineForecastJob,
)
from tests import brute_force, odd_data
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    recorded_actions,
    to_sorted_rows,
    run_sql,
    spark_settings,
)
from tests.test_recurring_jobs import line

NUM_DELIVERIES = 3


def write_input_file(base_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(table_path(str(base_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(odd_data.make_arrow_table(SCHEMAS[table_name], rows), file_path)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a runner that feeds edge-case rows to a job in several deliveries, restarting it for each.

    During the second delivery, a crash is injected after every committed write.
    """

    def inject_crash(commit):
        def crash_after_commit(*args):
            commit(*args)
            raise OSError("The job is lost.")

        return crash_after_commit

    input_dir = tmp_path / "input"

    def run_job(job_factory, *table_names: str, shuffled: bool = True):
        def catch_up():
            streams = [
                stream_table(spark, str(input_dir), name) for name in table_names
            ]
            streams = [
                s.filter("topic = 'prediction'") if needs_topic_filter(s) else s
                for s in streams
            ]
            job = job_factory(spark, str(tmp_path / "job"))
            job.catch_up(*streams)
            return job

        def needs_topic_filter(stream) -> bool:
            return (
                "topic" in stream.columns
                and job_factory is not predictions.TopicThroughputJob
            )

        inputs = {name: odd_data.make_input_tables()[name] for name in table_names}
        if shuffled:
            inputs = {
                n: random.Random(0).sample(rows, len(rows))
                for n, rows in inputs.items()
            }
        for delivery in range(NUM_DELIVERIES):
            for name, rows in inputs.items():
                start, end = (
                    len(rows) * i // NUM_DELIVERIES for i in (delivery, delivery + 1)
                )
                write_input_file(input_dir, name, rows[start:end])
            if delivery == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        tables, "create_marker", inject_crash(tables.create_marker)
                    )
                    patch.setattr(
                        outputs, "write_text", inject_crash(outputs.write_text)
                    )
                    assert retry_and_count_crashes(catch_up) > 0
            catch_up()
        return catch_up()

    return run_job


def retry_and_count_crashes(operation) -> int:
    """Retry `operation` until it succeeds and return the number of injected crashes."""
    for num_crashes in range(10):
        try:
            operation()
            return num_crashes
        except StreamingQueryException as exc:
            assert "The job is lost." in str(exc)
    raise AssertionError("The job makes no progress.")


def test_csv_candles_match_batch_and_quarantine_malformed_lines(run, odd_dir):
    job = run(CsvCandleJob, "candle_lines")
    assert_tables_equal(job.result(), run_sql(landing_sql.CANDLE_FILE_STREAM, odd_dir))
    malformed = [
        (text, kind)
        for kind in MALFORMED_KINDS
        for text in odd_data.LINES_BY_KIND[kind]
    ]
    assert_rows_equal(job.quarantine.read().select("line_text", "kind"), malformed)


def test_prepared_csv_batch_contains_only_stored_fields(spark, tmp_path, odd_dir):
    batch_df = CsvCandleJob(spark, str(tmp_path)).prepare(
        read_table(spark, odd_dir, "candle_lines")
    )
    assert set(batch_df.columns) & set(CANDLE_FIELDS) == {"open_time", *OHLCV}
    with_text_df = batch_df.filter("line_text IS NOT NULL OR file_name IS NOT NULL")
    assert_rows_equal(
        with_text_df.select("kind").distinct(), [(kind,) for kind in MALFORMED_KINDS]
    )


def test_csv_ingestion_writes_without_counting_rows(spark, tmp_path, odd_dir):
    job = CsvCandleJob(spark, str(tmp_path))
    with recorded_actions(spark) as actions:
        candles_df = job.catch_up(stream_table(spark, odd_dir, "candle_lines"))
    assert not actions and not candles_df.isEmpty()


def test_csv_ingestion_handles_empty_files_nulls_and_duplicate_ids(spark, tmp_path):
    # Synthetic lines, some intentionally malformed.
    valid = (1, "a", None, 1, line(1, 5))
    malformed = (2, None, "A", None, "junk")
    others = [
        (3, "b", "A", 1, None),
        (4, "b", "A", 2, line(2, "")),
        (5, "b", None, 3, line(2, "x")),
    ]
    candles = [(None, 60, 1, 5, 2), ("A", 120, 4, None, 1)]
    job = CsvCandleJob(spark, str(tmp_path / "job"))
    for rows, expected in (
        ([], []),
        ([valid, valid, malformed, malformed, *others], candles),
        ([], candles),
    ):
        write_input_file(tmp_path, "candle_lines", rows)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), "candle_lines"))
        assert_rows_equal(
            result_df.select("symbol", "time", "line_id", "high_price", "deliveries"),
            expected,
        )
    assert_rows_equal(
        job.quarantine.read(),
        [(*malformed, "field_count")] * 2 + [(*others[-1], "bad_number")],
    )


def test_trade_candles(run, odd_dir):
    job = run(TradeCandleJob, "trades")
    assert_tables_equal(job.result(), run_sql(candles_sql.OHLCV_STREAM, odd_dir))


def test_watermark_drops_only_trades_exceeding_max_delay(spark, tmp_path):
    def make_trade(trade_id: int, hour: int) -> tuple:
        return (
            trade_id,
            "A",
            odd_data.from_epoch_seconds(3_600 * hour),
            1.0,
            1.0,
            None,
        )

    job = TradeCandleJob(spark, str(tmp_path / "job"), max_delay="2 hours")
    for rows in (
        [make_trade(1, 1), make_trade(2, 9)],
        [make_trade(3, 10)],
        [make_trade(2, 9), make_trade(4, 9), make_trade(5, 1)],
    ):
        write_input_file(tmp_path, "trades", rows)
        candles_df = job.catch_up(stream_table(spark, str(tmp_path), "trades"))
    assert_rows_equal(
        candles_df.select("time", "trade_count"), [(3_600, 1), (32_400, 2), (36_000, 1)]
    )


def test_live_features(run, odd_dir, tiny_limits):
    job = run(LiveFeatureJob, "candles", shuffled=False)
    assert_tables_equal(job.result(), run_sql(forecasts_sql.FEATURE_STREAM, odd_dir))
    rejected = to_sorted_rows(job.set_aside.read().select("candle_id", "reason"))
    assert {reason for _, reason in rejected} == {"no_time", "repeated", "late"}
    ids = [
        row[0] for row in rejected + to_sorted_rows(job.result().select("candle_id"))
    ]
    assert sorted(ids) == [row[0] for row in odd_data.candles()]


@pytest.mark.parametrize("shuffled", [True, False])
def test_live_forecasts(spark, run, odd_dir, shuffled):
    model = load_model(read_table(spark, odd_dir, "tree_nodes"), "deep")
    job = run(
        lambda *args: LiveForecastJob(*args, model, Horizon(4)),
        "candles",
        shuffled=shuffled,
    )
    assert_tables_equal(job.result(), run_sql(forecasts_sql.FORECAST_STREAM, odd_dir))


def test_features_and_forecasts_match_batch_when_history_exceeds_retained_state(
    spark, tmp_path, odd_dir
):
    def make_candle(i: int) -> tuple:
        price = 40.0 + i % 977 / 50
        return (
            i,
            "A",
            odd_data.from_epoch_seconds(60 * i),
            None,
            price,
            price,
            *[None] * 11,
        )

    base_dir = str(tmp_path)
    nodes_df = read_table(spark, odd_dir, "tree_nodes")
    feature_job = LiveFeatureJob(spark, f"{base_dir}/features")
    forecast_job = LiveForecastJob(
        spark, f"{base_dir}/forecasts", load_model(nodes_df, "deep"), Horizon(4)
    )
    write_input_file(tmp_path, "tree_nodes", odd_data.tree_nodes())
    for candle_ids in (range(10_500), range(10_500, 10_501), range(10_501, 10_700)):
        write_input_file(tmp_path, "candles", [make_candle(i) for i in candle_ids])
        for job in (feature_job, forecast_job):
            job.catch_up(stream_table(spark, base_dir, "candles"))
    assert_tables_equal(
        feature_job.result(), run_sql(forecasts_sql.FEATURE_STREAM, base_dir)
    )
    assert_tables_equal(
        forecast_job.result(), run_sql(forecasts_sql.FORECAST_STREAM, base_dir)
    )


def test_online_forecaster(spark, run, odd_dir, tmp_path):
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    boost_settings = BoostSettings(max_depth=2, trees=8)
    job = run(
        lambda *args: OnlineForecastJob(
            *args, topics, settings=boost_settings, growth=0
        ),
        "candles",
    )
    log_df = job.result()
    assert set(
        Counter(to_sorted_rows(log_df.select("batch_id", "symbol", "step"))).values()
    ) == {1}
    versions_df = (
        log_df.filter("symbol = 'HOT'").select("batch_id", "model_version").distinct()
    )
    assert_rows_equal(versions_df, [(0, 0), (1, 1), (2, 2)])

    candles_df = read_table(spark, odd_dir, "candles").filter("symbol = 'HOT'")
    nodes_df = train(
        filter_trainable_rows(build_candle_features(candles_df)),
        CANDLE_SERIES,
        {"m": boost_settings},
    )
    offline_df = forecast_with_own_models(
        get_candle_prices(candles_df), CANDLE_SERIES, nodes_df, Horizon()
    )
    columns = ("symbol", "time", "prediction")
    last_batch_df = log_df.filter("symbol = 'HOT' AND batch_id = 2")
    assert_tables_equal(last_batch_df.select(*columns), offline_df.select(*columns))
    published_df = decode(topics.read(spark, "prediction"))
    assert_tables_equal(
        published_df.select(*columns).distinct(), log_df.select(*columns).distinct()
    )


def test_model_is_reused_until_symbol_reaches_growth_threshold(spark, tmp_path):
    candles = [row for row in odd_data.candles() if row[1] == "FLAT" and row[2]]
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    job = OnlineForecastJob(
        spark, str(tmp_path / "job"), topics, horizon=Horizon(1), growth=0.5
    )
    for rows in (candles[:20], candles[20:25], candles[25:30]):
        write_input_file(tmp_path, "candles", rows)
        log_df = job.catch_up(stream_table(spark, str(tmp_path), "candles"))
    expected = [(0, 0, 20, 7.25), (1, 0, 20, 7.25), (2, 2, 30, 7.25)]
    assert_rows_equal(
        log_df.select("batch_id", "model_version", "trained_rows", "prediction"),
        expected,
    )


def test_prediction_index_and_debug_output(spark, run, odd_dir):
    job = run(predictions.PredictionIndexJob, "topic_records")
    single_batch_df = prediction_ingest_stream(spark, odd_dir)
    assert_tables_equal(job.result().drop(*outputs.IDENTITY_COLUMNS), single_batch_df)
    assert_tables_equal(job.debug.read(), job.result())
    assert Path(job.index.path, "date=2025-03-09").is_dir()
    assert_tables_equal(job.spark.read.parquet(job.index.path), job.result())


def test_document_deduplication(run, odd_dir):
    job = run(predictions.DocumentDedupJob, "topic_records")
    assert_tables_equal(
        job.result(), run_sql(messages_sql.PREDICTION_DEDUP_STREAM, odd_dir)
    )
    malformed = [
        (payload,)
        for payload in odd_data.PAYLOADS * 2
        if brute_force.decode(payload)[-2]
    ]
    assert_rows_equal(job.quarantine.read().select("msg_value"), malformed)


def test_latest_predictions(run, odd_dir):
    job = run(predictions.LatestPredictionJob, "topic_records")
    assert_tables_equal(
        job.result(), run_sql(messages_sql.LATEST_PREDICTION_STREAM, odd_dir)
    )


def test_prediction_errors(run, odd_dir):
    job = run(predictions.PredictionErrorJob, "topic_records", "candles")
    assert job.result().count() > 50
    assert_tables_equal(
        job.result(), run_sql(accuracy_sql.FORECAST_ERROR_STREAM, odd_dir)
    )


def test_topic_throughput(run, odd_dir):
    job = run(predictions.TopicThroughputJob, "topic_records")
    assert_tables_equal(
        job.result(), run_sql(messages_sql.TOPIC_THROUGHPUT_STREAM, odd_dir)
    )


def test_monitor_writes_to_console_by_default(spark, tmp_path, capsys):
    payload = "tick " * 30
    write_input_file(
        tmp_path,
        "topic_records",
        [("t", 0, 0, odd_data.from_epoch_seconds(0), 0, None, payload.encode())],
    )
    records_df = stream_table(spark, str(tmp_path), "topic_records")
    predictions.monitor(records_df, str(tmp_path / "job")).awaitTermination()
    assert capsys.readouterr().out == f"{payload}\n"


def test_catch_up_and_ordered_replay_respect_batch_size_limit(spark, tmp_path):
    for name in ("trades", "candles"):
        rows = odd_data.make_input_tables()[name]
        for delivery in reversed(range(NUM_DELIVERIES)):
            write_input_file(tmp_path, name, rows[delivery::NUM_DELIVERIES])
    candle_job = TradeCandleJob(spark, str(tmp_path / "job"))
    with spark_settings(spark, {settings.BATCH_BYTES_KEY: 1}):
        candles_df = candle_job.catch_up(stream_table(spark, str(tmp_path), "trades"))
        feature_job = LiveFeatureJob(spark, str(tmp_path / "live"))
        features_df = feature_job.replay(table_path(str(tmp_path), "candles"))
    assert (
        candle_job.candles.next_version()
        == feature_job.features.next_version()
        == NUM_DELIVERIES
    )
    assert_tables_equal(candles_df, run_sql(candles_sql.OHLCV_STREAM, str(tmp_path)))
    assert_tables_equal(
        features_df, run_sql(forecasts_sql.FEATURE_STREAM, str(tmp_path))
    )
