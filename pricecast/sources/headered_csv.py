"""Parse candle CSV files of any layout, resolving columns by name from each file's header.

A forecast requires only the open time, high price and low price. Other columns, the column order
and the number of fields per line do not matter.

Lines may come from a table or directly from `scan_raw_lines`. The first pass finds the headers and
counts the lines, and the second parses them. The passes do not share line numbers, so the lines do
not have to be materialized.
"""

import logging
import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.csv_fields import split_fields, trimmed
from pricecast.functions.numbers import is_decimal
from pricecast.functions.times import parse_time
from pricecast.operators.frames import with_columns_evaluated_once
from pricecast.operators.series import SeriesLookup
from pricecast.sources.candle_csv import BAD_QUOTE
from pricecast.sources.scratch import materialize

log = logging.getLogger(__name__)

REQUIRED_FIELDS = ("open_time", "high_price", "low_price")

_ESTIMATED_LAYOUT_BYTES = 1_024


def infer_file_layouts(
    lines: DataFrame,
    quoted: bool = False,
    field_names: Sequence[str] = REQUIRED_FIELDS,
    count_by: Sequence[str] = (),
) -> DataFrame:
    """Return each file's field indexes (`places`), header error (`problem`) and `line_counts`.

    The header is the first non-blank line. It must contain each of `field_names` exactly once,
    ignoring ASCII case. `line_counts` holds the number of `lines` for each `count_by` group.
    """
    headers = _extract_headers(_with_line_position(lines), field_names, count_by)
    lowercase_header = F.translate(
        "header", string.ascii_uppercase, string.ascii_lowercase
    )
    parsed_headers = headers.withColumn(
        "names", F.transform(split_fields(lowercase_header, quoted), trimmed)
    )

    def get_field_error(name: str) -> Column:
        count = F.size("names") - F.size(F.array_remove("names", name))
        return F.when(count == 0, f"{name} is missing").when(
            count > 1, f"{name} is repeated"
        )

    header_error = (
        F.when(F.isnull("header"), "there is no header")
        .when(F.isnull("names"), "a quote in the header is not closed")
        .otherwise(
            F.nullif(F.concat_ws(", ", *map(get_field_error, field_names)), F.lit(""))
        )
    )
    field_indexes = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in field_names)
    )
    return parsed_headers.select(
        "file_name",
        field_indexes.alias("places"),
        header_error.alias("problem"),
        "line_counts",
    )


def compute_file_layouts(
    lines: DataFrame,
    quoted: bool = False,
    id_field: str | None = None,
    count_by: Sequence[str] = (),
) -> SeriesLookup:
    """Build a lookup from `infer_file_layouts` and log each rejected file with its reason."""
    inferred_layouts = infer_file_layouts(
        lines, quoted, _get_fields_to_read(id_field), count_by
    )
    layouts = SeriesLookup(inferred_layouts, ["file_name"], _ESTIMATED_LAYOUT_BYTES)
    for row in layouts.facts.filter(F.isnotnull("problem")).toLocalIterator():
        log.warning("Rejected %s: %s.", row.file_name, row.problem)
    return layouts


def parse_by_header(
    lines: DataFrame,
    quoted: bool = False,
    id_field: str | None = None,
    layouts: SeriesLookup | None = None,
) -> DataFrame:
    """Parse non-blank, non-header lines into `kind`, `line_id`, `symbol` and `REQUIRED_FIELDS`.

    A line is valid if its open time parses. Missing or non-decimal prices become null. If `id_field`
    is set, that column supplies the `line_id` wherever it holds an integer. `compute_file_layouts`
    runs first, unless its result is passed as `layouts`.
    """
    field_names = _get_fields_to_read(id_field)
    layouts = layouts or compute_file_layouts(lines, quoted, id_field)
    text = F.col("line_text")
    non_blank_lines = layouts.attach(_with_line_position(lines)).filter(
        F.isnull("problem") & (trimmed(text) != "")
    )
    tokenized = with_columns_evaluated_once(
        non_blank_lines, split_fields(text, quoted).alias("fields")
    )

    fields = (
        trimmed(F.get("fields", F.col("places")[index]))
        for index in range(len(field_names))
    )
    open_time, high, low, *ids = fields
    values = [
        parse_time(open_time),
        *(F.when(is_decimal(v), v.try_cast("double")) for v in (high, low)),
    ]
    data_lines = tokenized.filter(~F.lower(open_time).eqNullSafe(REQUIRED_FIELDS[0]))
    parsed = with_columns_evaluated_once(
        data_lines, *(value.alias(name) for name, value in zip(REQUIRED_FIELDS, values))
    )
    kind = F.when(F.isnull("fields"), BAD_QUOTE).when(F.isnull("open_time"), "bad_time")
    line_id = _parse_line_id(ids[0], lines) if ids else F.col("line_id")
    return parsed.select(
        kind.otherwise("good").alias("kind"),
        line_id.alias("line_id"),
        "symbol",
        *REQUIRED_FIELDS,
    )


def parse_candles_by_header(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Return the valid lines from `parse_by_header` and log how many were skipped."""
    parsed = materialize(parse_by_header(lines, quoted).drop("kind"))
    if skipped_count := parsed.filter(F.isnull("open_time")).count():
        log.warning("Skipped %d lines without a time.", skipped_count)
    return parsed.filter(F.isnotnull("open_time"))


def _get_fields_to_read(id_field: str | None) -> tuple[str, ...]:
    return (*REQUIRED_FIELDS, id_field.lower()) if id_field else REQUIRED_FIELDS


def _has_line_numbers(lines: DataFrame) -> bool:
    return "line_no" in lines.columns


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Return the lines with `file_name` and the within-file sort keys `split` and `serial`."""
    if _has_line_numbers(lines):
        return lines.withColumns({"split": F.lit(0), "serial": F.col("line_no")})
    return lines.select("*", "line_id.file_name", "line_id.split", "line_id.serial")


def _extract_headers(
    lines: DataFrame, field_names: Sequence[str], count_by: Sequence[str]
) -> DataFrame:
    """Return each file's `line_counts` and its first non-blank line as `header`.

    The header is empty if it contains none of `field_names`. Data lines therefore collapse into one
    group per split and `count_by` value, so their text is never sorted or shuffled.
    """
    text = F.col("line_text")
    # A substring search on lowercased text is much cheaper than a case-insensitive regex.
    lowercased = lines.withColumn("lowered", F.lower(text))
    has_field_name = reduce(
        operator.or_, (F.col("lowered").contains(name.lower()) for name in field_names)
    )
    candidate_text = F.when(has_field_name, text).otherwise("")
    header = F.when(trimmed(text) != "", candidate_text).alias("header")
    header_candidates = lowercased.groupBy("file_name", *count_by, "split", header).agg(
        F.min("serial").alias("serial"), F.count("*").alias("lines")
    )
    position = F.when(F.isnotnull("header"), F.struct("split", "serial"))
    first_header = F.min_by("header", "place").alias("header")
    return (
        header_candidates.withColumn("place", position)
        .groupBy("file_name", *count_by)
        .agg(first_header, F.min("place").alias("place"), F.sum("lines").alias("lines"))
        .groupBy("file_name")
        .agg(
            first_header,
            F.collect_list(F.struct(*count_by, "lines")).alias("line_counts"),
        )
    )


def _parse_line_id(field: Column, lines: DataFrame) -> Column:
    """Parse the line ID from `field`. Scanned lines without an ID sort last, in arrival order."""
    parsed_id = field.try_cast("long")
    if _has_line_numbers(lines):
        return F.coalesce(parsed_id, "line_id")
    return F.struct(
        parsed_id.isNull().alias("lacks_id"), parsed_id.alias("id"), "line_id"
    )
