"""Strict JSON parsing on top of Spark's `from_json`.

`from_json` is lenient in two ways that matter for untrusted payloads. This module handles both
without leaving the JVM:

* It ignores trailing content after the first value. The text is therefore parsed as the first
  element of an array, and accepted only if the second and last element is a sentinel containing
  a hash of the text.
* When read as a string, the number 5 is indistinguishable from the string "5". Every string
  literal, including field names, is therefore prefixed with a one-character marker. A *token* is a
  field value in that form: a marked string, or the JSON text of any other value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricecast.functions.numbers import DECIMAL_PATTERN

_STRING_MARKER = "~"
_SENTINEL_FIELD = "seal"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?+)'
_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_object_fields(
    text: Column, field_names: Sequence[str], prefix: str
) -> Column:
    """Return a single-row generator with each field's token in column `<prefix>_<name>`.

    Column `<prefix>` is true if `text` is exactly one JSON object; otherwise all columns are null.
    Field names are case-sensitive. For duplicate keys, the last value is used.
    """
    fields_ddl = "".join(f"`{_STRING_MARKER}{name}`: string, " for name in field_names)

    def build_row(fields: Column) -> Column:
        tokens = (
            fields[_STRING_MARKER + name].alias(f"{prefix}_{name}")
            for name in field_names
        )
        return F.struct(F.lit(True).alias(prefix), *tokens)

    return F.inline_outer(
        F.transform(
            _parse_object_as_array(
                text, f"struct<{fields_ddl}{_SENTINEL_FIELD}: string>"
            ),
            build_row,
        )
    )


def parse_object_map(text: Column) -> Column:
    """Parse the top-level fields into a map of tokens, keeping duplicate keys.

    Returns null unless `text` is exactly one JSON object.
    """
    return F.get(_parse_object_as_array(text, "map<string, string>"), 0)


def get_last_value(fields: Column, name: str) -> Column:
    """Return the last token for key `name` in a map from `parse_object_map`."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(fields)), _STRING_MARKER + name
    ).cast("int")
    return F.get(F.map_values(fields), F.size(fields) - position_from_end)


def string_value(token: Column) -> Column:
    """Return the content of a JSON string token, or null for any other type."""
    return F.when(token.startswith(_STRING_MARKER), F.substr(token, F.lit(2)))


def number_value(token: Column) -> Column:
    """Parse a number token or a decimal string token, optionally space-padded, as a double."""
    return _extract_full_match(token, f" *+({DECIMAL_PATTERN}) *+").try_cast("double")


def digits_value(token: Column) -> Column:
    """Parse a number or string token containing only ASCII digits as a long."""
    return _extract_full_match(token, "([0-9]++)").try_cast("long")


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate (key, value) entries by key, keeping the last occurrence."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def token_to_json(token: Column) -> Column:
    """Serialize a token back to JSON."""
    quoted = F.regexp_replace(F.to_json(F.array(string_value(token))), r"\A\[|\]\z", "")
    unmarked = F.regexp_replace(token, f'"{_STRING_MARKER}{_STRING_LITERAL[1:]}', '"$1')
    return F.coalesce(
        F.when(token.startswith(_STRING_MARKER), quoted), unmarked, F.lit("null")
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type in the original payload."""
    return (
        F.when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_object_as_array(text: Column, schema: str) -> Column:
    """Return an array containing the parsed object, or an empty array if `text` is invalid."""
    sentinel = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(
        F.lit("["), marked, F.lit(f',{{"{_SENTINEL_FIELD}":'), sentinel, F.lit("}]")
    )
    starts_with_brace = F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")
    parsed = F.from_json(
        F.when(starts_with_brace, wrapped), f"array<{schema}>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        F.array(parsed),
        lambda p: (F.size(p) == 2) & (F.get(p, 1)[_SENTINEL_FIELD] == sentinel),
    )
    return F.transform(validated, lambda pair: F.get(pair, 0))


def _extract_full_match(token: Column, pattern: str) -> Column:
    return F.regexp_extract(token, rf"\A{_STRING_MARKER}?+{pattern}\z", 1)
