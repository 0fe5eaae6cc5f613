"""Conversions between timestamps, epoch seconds and strings, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# A candle closes one millisecond before the next one opens.
CANDLE_MICROS = 59_999_000

# Timestamp format: yyyy-MM-dd HH:mm:ss with optional milliseconds.
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?"
)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return F.unix_seconds(timestamp)


def floor_to(seconds: Column, period: int) -> Column:
    """Round `seconds` down to a multiple of `period`, including for times before 1970."""
    return seconds - F.pmod(seconds, F.lit(period))


def minute_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the minute and return it as epoch seconds."""
    return floor_to(epoch_seconds(timestamp), MINUTE)


def minute_close(start_seconds: Column) -> Column:
    """Return the close timestamp of the candle that opens at epoch second `start_seconds`."""
    return F.timestamp_micros(start_seconds * 1_000_000 + CANDLE_MICROS)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def parse_time(text: Column) -> Column:
    """Parse `text` as a UTC timestamp, returning null if it is not a valid date and time."""
    utc_text = F.when(text.rlike(rf"\A{TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return utc_text.try_cast("timestamp")


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, with fractional seconds if nonzero."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def step_time(anchor, step, interval: int = MINUTE, stride: int | None = None):
    """Return the time of a forecast step: `interval` after `anchor`, plus `stride` per later step.

    `stride` defaults to `interval`. Accepts columns, arrays and scalars.
    """
    return anchor + interval + (step - 1) * (interval if stride is None else stride)
