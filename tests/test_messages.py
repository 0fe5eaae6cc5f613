"""Test message encoding, publishing and decoding."""

import json
from datetime import date, timedelta

import pytest

from pricecast.operators import messages
from pricecast.operators.messages import (
    COMPACT_PAYLOAD_FIELDS,
    DOCUMENT_FIELDS,
    FULL_PAYLOAD_FIELDS,
)
from pricecast.plans import features_sql, stages
from pricecast.plans import messages as plans
from pricecast.schemas import TOPIC_RECORDS_SCHEMA
from pricecast.sources.topics import (
    ParquetTopicStore,
    KafkaTopicStore,
    rename_kafka_columns,
)
from tests import brute_force
from tests.odd_data import PAYLOADS
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    create_df,
    run_sql,
    spark_settings,
    read_input_rows,
)


@pytest.fixture(params=["provided", "odd", "empty"])
def folder(request, odd_dir, empty_dir) -> str:
    return {"provided": data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def read_prediction_records(input_dir: str) -> list[dict]:
    return [
        row
        for row in read_input_rows(input_dir, "topic_records")
        if row["topic"] == "prediction"
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_matches_strict_parser(spark, ansi):
    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        records_df = create_df(
            spark, "no int, msg_value binary", list(enumerate(PAYLOADS))
        )
        expected = [
            (i, *brute_force.decode(payload)) for i, payload in enumerate(PAYLOADS)
        ]
        assert_rows_equal(messages.decode(records_df).drop("msg_value"), expected)
        flags_df = messages.with_malformed_flag(records_df).drop("msg_value")
        assert_rows_equal(flags_df, [(row[0], row[-2]) for row in expected])


def test_decode_coerces_field_types(spark):
    cases = {
        b'{"time":60,"price":2.5}': (2.5, None, False),
        b'{"time":60,"price":"1.5"}': (1.5, None, False),
        b'{"time":60,"price":"n/a"}': (None, None, False),
        b'{"time":60,"prediction":3.0}': (None, 3.0, False),
        b'{"message":"{\\"time\\":60,\\"price\\":4}"}': (4.0, None, False),
        b"oops": (None, None, True),
    }
    decoded_df = messages.decode(
        create_df(spark, "msg_value binary", [(payload,) for payload in cases])
    )
    assert_rows_equal(
        decoded_df.select("price", "prediction", "malformed"), list(cases.values())
    )


def assert_payloads(published_df, fields: tuple[str, ...]) -> None:
    for row in published_df.toArrow().to_pylist():
        assert row["msg_key"] is None
        assert json.loads(row["msg_value"]) == {
            f: row[f] for f in fields if row[f] is not None
        }


def test_logged_forecasts_are_published_once_and_unrounded(spark, folder):
    published_df = plans.forecast_publish(spark, folder)
    assert_payloads(published_df, COMPACT_PAYLOAD_FIELDS)
    columns = ("run_id", "step", "symbol", "target_time", "prediction")
    logged_forecasts = {
        tuple(row[c] for c in columns)
        for row in read_input_rows(folder, "past_forecasts")
    }
    expected = [row for row in logged_forecasts if row[-1] is not None]
    assert_rows_equal(published_df.drop("msg_key", "msg_value"), expected)


def test_feature_payloads_omit_null_fields(spark, folder):
    published_df = plans.feature_publish(spark, folder)
    assert_payloads(published_df, FULL_PAYLOAD_FIELDS)
    assert_tables_equal(
        published_df.drop("msg_key", "msg_value"),
        run_sql(features_sql.PRICE_FEATURES, folder),
    )


def test_batch_sink_round_trip(spark, folder):
    records = read_input_rows(folder, "topic_records")
    text_messages = [
        tuple(brute_force.decode_utf8(row[c]) for c in ("msg_key", "msg_value"))
        for row in records
    ]
    expected = [
        ("prediction", *message)
        for message in (*text_messages, *messages.PROBE_MESSAGES)
    ]
    assert_rows_equal(plans.topic_batch_sink(spark, folder), expected)


def test_monitor_emits_untruncated_payloads(spark, folder):
    expected = [
        (brute_force.decode_utf8(row["msg_value"]),)
        for row in read_prediction_records(folder)
    ]
    assert_rows_equal(plans.topic_monitor_stream(spark, folder), expected)


def test_individual_message_stages(spark, odd_dir):
    records = read_input_rows(odd_dir, "topic_records")
    text_messages = [
        tuple(brute_force.decode_utf8(row[c]) for c in ("msg_key", "msg_value"))
        for row in records
    ]
    assert_rows_equal(stages.message_envelope(spark, odd_dir), text_messages)
    payloads_with_offsets = [
        (
            row["partition_no"],
            row["msg_offset"],
            brute_force.decode_utf8(row["msg_value"]),
        )
        for row in read_prediction_records(odd_dir)
    ]
    assert_rows_equal(stages.message_decode(spark, odd_dir), payloads_with_offsets)

    columns = ("run_id", "step", "symbol", "target_time", "prediction")
    logged_forecasts = [
        tuple(row[c] for c in columns)
        for row in read_input_rows(odd_dir, "past_forecasts")
    ]
    round_tripped = [
        (run_id, step, *map(json.loads(payload).get, COMPACT_PAYLOAD_FIELDS))
        for run_id, step, payload in stages.json_encode(spark, odd_dir).collect()
    ]
    assert_rows_equal(round_tripped, logged_forecasts)


def test_ingest_stream_indexes_every_record(spark, folder):
    expected = []
    for row in read_prediction_records(folder):
        *document, malformed, _ = brute_force.decode(row["msg_value"])
        time = document[DOCUMENT_FIELDS.index("time")]
        day = (
            None if time is None else date(1970, 1, 1) + timedelta(days=time // 86_400)
        )
        raw = brute_force.decode_utf8(row["msg_value"])
        expected.append(
            (row["partition_no"], row["msg_offset"], *document, raw, malformed, day)
        )
    assert_rows_equal(plans.prediction_ingest_stream(spark, folder), expected)


def test_parquet_store_isolates_topics_and_assigns_unique_offsets(spark, tmp_path):
    topics = ParquetTopicStore(str(tmp_path / "log"))
    for topic in ("a", "A", "a"):
        topics.publish(messages.create_probe_messages(spark).repartition(2), topic)
    records_df = topics.read(spark, "a")
    assert_rows_equal(
        messages.to_text_messages(records_df), list(messages.PROBE_MESSAGES) * 2
    )
    assert records_df.select("partition_no", "msg_offset").distinct().count() == 4


def test_kafka_options_and_record_schema(spark):
    kafka = KafkaTopicStore("broker:9092", {"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert kafka.write_options("t") == {**common_options, "topic": "t"}
    assert kafka.read_options("t") == {
        **common_options,
        "subscribe": "t",
        "startingOffsets": "earliest",
    }
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    assert (
        rename_kafka_columns(create_df(spark, kafka_schema, [])).dtypes
        == create_df(spark, TOPIC_RECORDS_SCHEMA, []).dtypes
    )
