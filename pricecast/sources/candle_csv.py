"""Read and write the candle CSV export: a header and 15 fields, which other tools may have quoted.

External files are read as a table of raw lines (`CANDLE_LINES_SCHEMA`), so that every line is either
loaded or accounted for. Spark's CSV reader alone would accept 'NaN' as a price, and cannot report
the file and line number of a malformed record.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.functions.csv_fields import PADDING, split_fields, trimmed
from pricecast.functions.numbers import DECIMAL_PATTERN, is_decimal
from pricecast.functions.times import epoch_seconds, format_time, parse_time
from pricecast.operators.frames import union_all, with_columns_evaluated_once
from pricecast.operators.series import SeriesLookup
from pricecast.schemas import CANDLE_CSV_SCHEMA, CANDLE_FIELDS, CANDLE_TIME_FIELDS
from pricecast.sources.scratch import materialize
from pricecast.sources.swaps import replacement, get_committed_paths

# In order of precedence: a line is classified as the first kind that matches.
LINE_KINDS = ("blank", "header", "field_count", "bad_time", "bad_number", "good")
MALFORMED_KINDS = ("field_count", "bad_time", "bad_number")

# Additional malformed kind when quoting is enabled, for lines that cannot be split into fields.
BAD_QUOTE = "bad_quote"

QUARANTINE_SCHEMA = "line_id bigint, file_name string, symbol string, line_no int, line_text string, kind string"

_HEADER_PREFIX = f"{CANDLE_FIELDS[0]},"
_ESTIMATED_PATH_BYTES = 1_024
_DEFAULT_PARTITION_DIR = "symbol=__HIVE_DEFAULT_PARTITION__"
_NUMERIC_FIELD_PATTERN = rf"[{PADDING}]*+(?:{DECIMAL_PATTERN})?+[{PADDING}]*+"
_NUMERIC_LINE_PATTERN = ",".join(
    "[^,]*+" if name in CANDLE_TIME_FIELDS else _NUMERIC_FIELD_PATTERN
    for name in CANDLE_FIELDS
)
_READ_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSS]",
    "timeZone": "UTC",
}


def read_candle_csv(
    spark: SparkSession, path: str, infer_schema: bool = False
) -> DataFrame:
    """Read trusted export files into a typed DataFrame. Schema inference costs a second pass."""
    reader = spark.read.options(**_READ_OPTIONS, mode="FAILFAST")
    return (
        reader.csv(path, inferSchema=True)
        if infer_schema
        else reader.csv(path, CANDLE_CSV_SCHEMA)
    )


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan the lines of all files under `path`, taking the symbol from each file's directory name.

    Nothing is materialized or shuffled. As a result there is no `line_no`, and `line_id` is only a
    struct that sorts the lines in arrival order, based on file modification times.
    """
    arrival_order = F.struct(
        F.col("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    lines = spark.read.text(
        get_committed_paths(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        arrival_order.alias("line_id"),
        _extract_symbol_from_path(F.col("_metadata.file_path")).alias("symbol"),
        F.col("value").alias("line_text"),
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize and number the output of `scan_raw_lines` to match `CANDLE_LINES_SCHEMA`.

    Line numbers are derived from row counts per file split, so large files are read in parallel and
    the text is never sorted.
    """
    lines = materialize(scan_raw_lines(spark, path).select("line_id.*", "line_text"))

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - F.col("last_serial")

    # With one row per split, this is no larger than the file listing the session already holds.
    split_stats = lines.groupBy("landed", "file_name", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    offsets = split_stats.select(
        "file_name",
        "split",
        compute_offset(Window.orderBy("landed", "file_name", "split")).alias("overall"),
        compute_offset(Window.partitionBy("file_name").orderBy("split")).alias(
            "in_file"
        ),
        _extract_symbol_from_path(F.col("file_name")).alias("symbol"),
    )
    lines_with_offsets = SeriesLookup(
        offsets, ["file_name", "split"], _ESTIMATED_PATH_BYTES
    ).attach(lines)
    return lines_with_offsets.select(
        (F.col("serial") + F.col("overall")).alias("line_id"),
        "file_name",
        "symbol",
        (F.col("serial") + F.col("in_file")).cast("int").alias("line_no"),
        "line_text",
    )


def parse_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Add each line's `kind` and its 15 typed fields, which are meaningful only for valid lines.

    With `quoted`, any field may be enclosed in double quotes (see `split_fields`).
    """
    typed_columns, kind = _build_parse_expressions(quoted)
    parsed = with_columns_evaluated_once(
        _with_split_fields(lines, quoted), *typed_columns
    )
    return with_columns_evaluated_once(parsed, kind).drop("_fields")


def select_valid_candles(
    parsed: DataFrame, fields: Sequence[str] = CANDLE_FIELDS
) -> DataFrame:
    """Return the valid candles from parsed lines, with the given `fields` (all by default)."""
    return parsed.filter(F.col("kind") == "good").select("line_id", "symbol", *fields)


def is_bad() -> Column:
    """Return a predicate for parsed data lines that do not conform to the candle schema."""
    return F.col("kind").isin(*MALFORMED_KINDS, BAD_QUOTE)


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with the columns of `QUARANTINE_SCHEMA`."""
    return parsed.filter(is_bad()).select(
        *StructType.fromDDL(QUARANTINE_SCHEMA).fieldNames()
    )


def build_file_report(parsed: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, and its valid lines' time range and duplicate times."""
    valid_time = F.when(F.col("kind") == "good", epoch_seconds("open_time"))
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
            for kind in LINE_KINDS
        ),
        F.min(valid_time).alias("first_time"),
        F.max(valid_time).alias("last_time"),
        (F.count(valid_time) - F.count_distinct(valid_time)).alias("repeated_times"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each field per file, using only data lines with 15 fields."""
    value = trimmed(F.col("field"))
    # Each value gets a bitmask of compatible types; a bitwise AND leaves those common to all values.
    type_bits = {"empty": 8, "bigint": 4, "double": 2, "timestamp": 1}
    type_mask = (
        F.when(value == "", sum(type_bits.values()))
        .when(
            value.rlike(r"\A[+-]?[0-9]{1,18}\z"),
            type_bits["bigint"] | type_bits["double"],
        )
        .when(is_decimal(value), type_bits["double"])
        .when(parse_time(value).isNotNull(), type_bits["timestamp"])
        .otherwise(0)
    )
    candidate_types = (
        F.when(F.bit_and(type_mask).bitwiseAND(bit) > 0, name)
        for name, bit in type_bits.items()
    )
    return (
        _with_split_fields(lines.filter(~F.col("line_text").startswith(_HEADER_PREFIX)))
        .filter(F.size("_fields") == len(CANDLE_FIELDS))
        .select("file_name", F.posexplode("_fields").alias("index", "field"))
        .groupBy("file_name", (F.col("index") + 1).alias("field_no"))
        .agg(
            F.element_at(F.lit(list(CANDLE_FIELDS)), F.max("index") + 1).alias(
                "field_name"
            ),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count_if(value != "").alias("value_count"),
        )
    )


class CandleExport:
    """A CSV export partitioned by symbol, in which only the data files are visible to readers.

    A write stages its files in a hidden directory and then swaps them in. Replaced files are kept
    under `_replaced` for a retention job to remove. If a write fails at any point, `read` and the
    forecast jobs see either the complete old export or the complete new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, candles: DataFrame) -> None:
        """Overwrite the export. Each file is sorted by time; a long series spans several files."""
        # Percent-encoding gives every symbol a directory name that is valid on any file system.
        encoded = candles.withColumn("symbol", F.url_encode("symbol"))
        ordered = encoded.sortWithinPartitions("symbol", "open_time")
        formatted = ordered.withColumns(
            {name: format_time(name) for name in CANDLE_TIME_FIELDS}
        )
        writer = formatted.select(*CANDLE_FIELDS, "symbol").write.options(
            **_READ_OPTIONS
        )
        with replacement(self.spark, self.path, "symbol=") as staging_path:
            writer.partitionBy("symbol").csv(staging_path)

    def read(self) -> DataFrame:
        """Read the candles from the committed files."""
        schema = StructType(list(CANDLE_CSV_SCHEMA)).add("symbol", "string")
        reader = self.spark.read.options(**_READ_OPTIONS).schema(schema)
        candles = union_all(
            [reader.csv(path) for path in get_committed_paths(self.spark, self.path)]
        )
        symbol = F.url_decode(F.coalesce("symbol", F.lit("")))
        return candles.select(symbol.alias("symbol"), *CANDLE_FIELDS)


@cache
def _build_parse_expressions(quoted: bool) -> tuple[list[Column], Column]:
    """Build the typed field columns and the `kind` expression that depends on them."""
    line = unquoted_line = F.col("line_text")
    if quoted:
        unquoted_line = F.when(
            line.contains('"'), F.array_join("_fields", ",")
        ).otherwise(line)
    fields = {name: F.get("_fields", index) for index, name in enumerate(CANDLE_FIELDS)}
    time_fields = {name: trimmed(fields[name]) for name in CANDLE_TIME_FIELDS}
    typed_columns = [
        (
            parse_time(time_fields[name])
            if name in time_fields
            else field.try_cast("double")
        ).alias(name)
        for name, field in fields.items()
    ]

    invalid_close_time = F.isnull("close_time") & (time_fields["close_time"] != "")
    max_abs_value = F.greatest(
        *(F.abs(name) for name in fields if name not in time_fields)
    )
    # A cast also accepts non-decimal text, so validate all numeric fields with a single regex match.
    invalid_number = ~unquoted_line.rlike(rf"\A{_NUMERIC_LINE_PATTERN}\z") | (
        max_abs_value == float("inf")
    )
    kind = (
        F.when(line.isNull() | (trimmed(line) == ""), "blank")
        .when(F.isnull("_fields"), BAD_QUOTE)
        .when(unquoted_line.startswith(_HEADER_PREFIX), "header")
        .when(F.size("_fields") != len(CANDLE_FIELDS), "field_count")
        .when(F.isnull("open_time") | invalid_close_time, "bad_time")
        .when(invalid_number, "bad_number")
        .otherwise("good")
    )
    return typed_columns, kind.alias("kind")


def _with_split_fields(lines: DataFrame, quoted: bool = False) -> DataFrame:
    return with_columns_evaluated_once(
        lines, split_fields(F.col("line_text"), quoted).alias("_fields")
    )


def _extract_symbol_from_path(file_url: Column) -> Column:
    """Extract the symbol from the parent directory, a plain name or a `CandleExport` partition."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    dir_name = percent_decode(
        F.substring_index(F.substring_index(file_url, "/", -2), "/", 1)
    )
    partition_value = F.url_decode(
        percent_decode(F.substr(dir_name, F.lit(len("symbol=") + 1)))
    )
    partition_value = F.when(dir_name == _DEFAULT_PARTITION_DIR, "").otherwise(
        partition_value
    )
    return F.when(dir_name.startswith("symbol="), partition_value).otherwise(dir_name)
