"""Column expressions for splitting a CSV line into fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters that are not part of a field's value.
PADDING = " \r"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_PADDING_PATTERN = f"[{PADDING}]*+"
_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\.|"")*+'
_VALID_LINE_PATTERN = rf'(?s)\A(?:{_PADDING_PATTERN}(?:"{_QUOTED_CONTENT_PATTERN}"{_PADDING_PATTERN}|(?!")[^,]*+),)*+\z'
_FIELD_PATTERN = rf'(?s)\G{_PADDING_PATTERN}"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+{_PADDING_PATTERN},'


def trimmed(text: Column) -> Column:
    """Strip leading and trailing PADDING characters."""
    return F.btrim(text, F.lit(PADDING))


def split_fields(line: Column, allow_quotes: bool = False) -> Column:
    """Split a line into comma-separated fields, which may still include PADDING.

    With `allow_quotes`, a field that starts with a double quote ends at the closing quote, and the
    enclosing quotes are stripped. Commas and doubled or backslash-escaped quotes inside it are kept
    verbatim. Multiline fields are not supported: an unclosed quote, or text after a closing quote,
    returns null for that line only.
    """
    simple_fields = F.split(line, ",")
    if not allow_quotes:
        return simple_fields
    terminated_line = F.concat(line, F.lit(","))
    parsed_fields = F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN), 1)
    return F.when(~line.contains('"'), simple_fields).when(
        terminated_line.rlike(_VALID_LINE_PATTERN), parsed_fields
    )
