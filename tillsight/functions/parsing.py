"""Strict parsers for manually entered text. Values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A([+-]?[0-9]+)(?:\.0*)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Epoch of Excel serial dates, and the serials at the start of years 1 and 10000.
_SERIAL_EPOCH = "1899-12-30 00:00:00"
_FIRST_SERIAL = -693_593
_END_SERIAL = 2_958_466
_SECONDS_PER_DAY = 86_400


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a zero fractional part such as ``3.0``."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal with no exponent, thousands separator or currency sign, rounding half up to the type's scale."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_serial(text: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the nearest second."""
    seconds = F.round(text.try_cast("double") * _SECONDS_PER_DAY)
    in_range = (seconds >= _FIRST_SERIAL * _SECONDS_PER_DAY) & (
        seconds < _END_SERIAL * _SECONDS_PER_DAY
    )
    elapsed = F.when(in_range, seconds).cast("bigint").cast("interval second")
    return F.lit(_SERIAL_EPOCH).cast("timestamp_ntz") + elapsed
