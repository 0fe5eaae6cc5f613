"""Serialize rows as JSON messages and deserialize arbitrary payloads read from a topic."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions import strict_json
from pricecast.functions.numbers import finite_or_null
from pricecast.operators.frames import with_columns_evaluated_once
from pricecast.schemas import MOVING_AVG_COLUMNS

COMPACT_PAYLOAD_FIELDS = ("symbol", "time", "prediction")
FULL_PAYLOAD_FIELDS = ("symbol", "time", "price", *MOVING_AVG_COLUMNS)
NUMERIC_FIELDS = ("price", *MOVING_AVG_COLUMNS, "prediction")
DOCUMENT_FIELDS = ("symbol", "time", *NUMERIC_FIELDS)

# Some producers nest the payload in this field as a JSON-encoded string.
WRAPPER_FIELD = "message"

# The last second of the year 9999. Larger values are invalid, e.g. epoch milliseconds.
MAX_EPOCH_SECONDS = 253_402_300_799

# Key-value pairs sent to check that a topic is reachable.
PROBE_MESSAGES = (
    ("key1", "This is my first message!"),
    ("key2", "This is my second message!"),
)


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def to_text_messages(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols`, followed by the message key and value decoded as strings."""
    return records.select(
        *passthrough_cols,
        *(decode_utf8(name).alias(name) for name in ("msg_key", "msg_value")),
    )


def create_probe_messages(spark: SparkSession) -> DataFrame:
    """Create a message DataFrame from PROBE_MESSAGES."""
    messages = (
        F.struct(F.lit(key).alias("msg_key"), F.lit(value).alias("msg_value"))
        for key, value in PROBE_MESSAGES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*messages)))


def with_json_message(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a null `msg_key` and a `msg_value` containing the non-null `fields` as a JSON object."""
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return df.withColumns({"msg_key": F.lit(None).cast("string"), "msg_value": payload})


def decode(records: DataFrame) -> DataFrame:
    """Parse each payload into DOCUMENT_FIELDS columns, and add the `malformed` and `wrapped` flags.

    A payload is malformed unless it is exactly one strict JSON object; all its fields are then
    null. If WRAPPER_FIELD is a string containing such an object, that object's non-null fields
    override the outer ones. Numeric strings are coerced. Missing or invalid fields are null.
    """
    outer_tokens, inner_tokens, coerced_cols, output_cols = _build_decode_stages()
    parsed_df = with_columns_evaluated_once(
        records.select("*", outer_tokens).select("*", inner_tokens), *coerced_cols
    )
    return parsed_df.select(*records.columns, *output_cols)


def with_malformed_flag(records: DataFrame) -> DataFrame:
    """Add only the `malformed` flag, which is much cheaper than a full `decode`."""
    parsed_df = records.select(
        "*", strict_json.extract_object_fields(_payload_text(), (), "_outer")
    )
    return parsed_df.select(*records.columns, F.isnull("_outer").alias("malformed"))


def payload_fields(records: DataFrame) -> DataFrame:
    """Return one (layer, field_name, json_type) row per top-level field of each well-formed payload.

    Fields of a wrapped object have layer 'inner'. For duplicate keys, the last occurrence is kept.
    """
    parsed_df = _with_payload_maps(records)
    field_names = F.map_keys("fields")
    is_last = F.array_position(F.reverse(field_names), F.col("key")) + F.col(
        "pos"
    ) == F.size(field_names)
    return (
        parsed_df.unpivot([], ["outer", "inner"], "layer", "fields")
        .withColumn(
            "_unique", F.size(F.array_distinct(field_names)) == F.size(field_names)
        )
        .select("*", F.posexplode("fields"))
        .filter(F.col("_unique") | is_last)
        .select(
            "layer",
            strict_json.string_value(F.col("key")).alias("field_name"),
            strict_json.json_type(F.col("value")).alias("json_type"),
        )
    )


def whole_documents(records: DataFrame) -> DataFrame:
    """Add each full payload as a JSON `document`, along with `malformed`, `field_count` and `price`.

    Fields pass through unchanged, except that a wrapped object's non-null fields are merged over
    the outer ones, and the price and moving averages are coerced to numbers or null. A malformed
    payload is stored as a string in the document's only field, WRAPPER_FIELD.
    """

    def parse_number(entry: Column) -> Column:
        return finite_or_null(strict_json.number_value(entry["value"]))

    def serialize_entry(entry: Column) -> Column:
        is_numeric_field = strict_json.string_value(entry["key"]).isin(
            "price", *MOVING_AVG_COLUMNS
        )
        value = F.when(
            is_numeric_field,
            F.coalesce(parse_number(entry).cast("string"), F.lit("null")),
        )
        value = value.otherwise(strict_json.token_to_json(entry["value"]))
        return F.concat_ws(":", strict_json.token_to_json(entry["key"]), value)

    inner_entries = strict_json.deduplicate_entries(F.map_entries("inner"))
    inner_entries = F.filter(inner_entries, lambda entry: entry["value"].isNotNull())
    all_entries = F.concat(
        F.map_entries("outer"), F.coalesce(inner_entries, F.array())
    ).alias("_listed")
    parsed_df = with_columns_evaluated_once(_with_payload_maps(records), all_entries)
    parsed_df = with_columns_evaluated_once(
        parsed_df, strict_json.deduplicate_entries(F.col("_listed")).alias("_fields")
    )
    json_members = F.array_join(F.transform("_fields", serialize_entry), ",")
    fallback_document = F.to_json(
        F.create_map(F.lit(WRAPPER_FIELD), decode_utf8("msg_value"))
    )
    price_entries = F.filter(
        "_fields", lambda entry: strict_json.string_value(entry["key"]) == "price"
    )
    return parsed_df.select(
        *records.columns,
        F.isnull("outer").alias("malformed"),
        F.coalesce(
            F.concat(F.lit("{"), json_members, F.lit("}")), fallback_document
        ).alias("document"),
        F.coalesce(F.array_size("_fields"), F.lit(1)).alias("field_count"),
        F.get(F.transform(price_entries, parse_number), 0).alias("price"),
    )


def _with_payload_maps(records: DataFrame) -> DataFrame:
    """Parse the payload into the map column `outer`, and any wrapped object into `inner`."""
    wrapped_json = strict_json.string_value(
        strict_json.get_last_value(F.col("outer"), WRAPPER_FIELD)
    )
    parsed_df = with_columns_evaluated_once(
        records, strict_json.parse_object_map(_payload_text()).alias("outer")
    )
    parsed_df = with_columns_evaluated_once(parsed_df, wrapped_json.alias("_wrapper"))
    return with_columns_evaluated_once(
        parsed_df, strict_json.parse_object_map(F.col("_wrapper")).alias("inner")
    )


def _payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


@cache
def _build_decode_stages() -> tuple[Column, Column, list[Column], list[Column]]:
    """Build the `decode` expressions: outer tokens, inner tokens, coerced values and validated output."""

    def resolve_field(name: str) -> Column:
        return F.coalesce(f"_inner_{name}", f"_outer_{name}")

    wrapped_json = strict_json.string_value(F.col(f"_outer_{WRAPPER_FIELD}"))
    outer_tokens = strict_json.extract_object_fields(
        _payload_text(), (*DOCUMENT_FIELDS, WRAPPER_FIELD), "_outer"
    )
    inner_tokens = strict_json.extract_object_fields(
        wrapped_json, DOCUMENT_FIELDS, "_inner"
    )
    coerced_cols = [
        strict_json.digits_value(resolve_field("time")).alias("_time"),
        *(
            strict_json.number_value(resolve_field(name)).alias(f"_{name}")
            for name in NUMERIC_FIELDS
        ),
    ]
    output_cols = [
        strict_json.string_value(resolve_field("symbol")).alias("symbol"),
        F.when(F.col("_time") <= MAX_EPOCH_SECONDS, F.col("_time")).alias("time"),
        *(finite_or_null(F.col(f"_{name}")).alias(name) for name in NUMERIC_FIELDS),
        F.isnull("_outer").alias("malformed"),
        F.isnotnull("_inner").alias("wrapped"),
    ]
    return outer_tokens, inner_tokens, coerced_cols, output_cols
