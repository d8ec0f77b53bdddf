"""Strict parsers for string columns. Invalid input returns null and never fails a job.

Spark's casts accept more than the record format allows (`NaN`, `1d`, tabs, `am`), so each parser
validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

# Source timestamps use the format "MM/dd/yyyy hh:mm:ss a", with no time zone. UTC is assumed.
TIMESTAMP_PATTERN = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
HHMM_PATTERN = r"\A(?:[01]\d|2[0-3])[0-5]\d\z"

SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces."""
    text = as_column(text)
    value = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    # Input such as 1e999 overflows to infinity. Infinity times zero is NaN, which becomes null.
    return nanvl(value + value * 0.0, lit(None))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a currency amount such as `$51,230` as a double."""
    return parse_number(translate(text, "$,", ""))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp like `06/15/2010 01:30:00 PM` as UTC, ignoring the session time zone."""
    text = as_column(text)
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    midnight = unix_seconds(utc_midnight(parse_day(text)))
    return timestamp_seconds(midnight + hour * 3600 + minute * 60 + second)


def parse_day(text: ColumnOrName) -> Column:
    """Parse the date from a string like `06/15/2010 12:00:00 AM`. Invalid dates return null."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(text.rlike(TIMESTAMP_PATTERN), iso_date.try_cast("date"))


def parse_minute_of_day(text: ColumnOrName) -> Column:
    """Parse a four-digit HHMM time (`0000` to `2359`) as minutes since midnight."""
    text = as_column(text)
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(3, 2).try_cast("int")
    return when(text.rlike(HHMM_PATTERN), minutes)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
