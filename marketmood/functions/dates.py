"""Date expressions for timestamps and raw strings. All results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    trim,
    try_subtract,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
    year,
)

# Publication times outside this year range are invalid, typically epoch milliseconds supplied as seconds.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_SECONDS_PER_DAY = 86_400
_MIN_EPOCH_SECONDS = int(datetime(FIRST_YEAR, 1, 1, tzinfo=timezone.utc).timestamp())
_MAX_EPOCH_SECONDS = (
    int(datetime(LAST_YEAR + 1, 1, 1, tzinfo=timezone.utc).timestamp()) - 1
)

_EPOCH = r"\A-?[0-9]+(\.[0-9]+)?\z"
_NEGATIVE_WITH_FRACTION = r"\A-[0-9]+\.0*[1-9]"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = (
    rf"\A{_DAY}([T ]{_HOUR_MINUTE}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_TIME_OF_DAY = rf"\A{_DAY}[T ]([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})"
_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})\z"
_STARTS_WITH_DAY = rf"\A{_DAY}([T ]|\z)"


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(unix_seconds(timestamp))


def month_of(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return month_of(utc_day(timestamp))


def written_day(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date, ignoring any time component. Return null if missing or invalid."""
    return when(text.rlike(_STARTS_WITH_DAY), substring(text, 1, 10)).try_cast("date")


def _parse_epoch_seconds(text: Column) -> Column:
    # Check the fractional part as a string: as a double, 86399.9999999999999 would round up to the next day.
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    seconds = try_subtract(
        integer_part, text.rlike(_NEGATIVE_WITH_FRACTION).cast("bigint")
    )
    return when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)


def _null_outside_year_range(date_col: Column) -> Column:
    return when(year(date_col).between(FIRST_YEAR, LAST_YEAR), date_col)


def _parse_iso_date(text: Column) -> Column:
    return _null_outside_year_range(substring(text, 1, 10).try_cast("date"))


def _parse_formatted_date(text: Column, pattern: str) -> Column:
    """Parse a date, skipping strings missing a required separator since a failed parse costs Spark two exceptions."""
    parsed_date = try_to_date(text, pattern)
    required_prefix = re.split(r"[\['S]", pattern)[0].rstrip(".")
    for separator in sorted(set(required_prefix) & set("/,.-")):
        parsed_date = when(text.contains(separator), parsed_date)
    return parsed_date


def publication_day(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse the publication date: the UTC date for epoch seconds, or the date component of an ISO timestamp.

    UTC offsets never shift the date component. Other values are parsed with ``formats`` (Spark datetime patterns
    without a time zone) and become null if no pattern matches.
    """
    text = trim(text)
    parsed_date = when(
        text.rlike(_EPOCH), _epoch_seconds_to_date(_parse_epoch_seconds(text))
    ).when(text.rlike(_ISO_TIME), _parse_iso_date(text))
    if formats:
        parsed_date = parsed_date.otherwise(
            _null_outside_year_range(
                coalesce(*(_parse_formatted_date(text, pattern) for pattern in formats))
            )
        )
    return parsed_date


def publication_timestamp(text: Column, publication_date: Column) -> Column:
    """Parse a valid publication time to a second-precision timestamp, given its :func:`publication_day`.

    Explicit offsets are applied; times without one are treated as UTC. Date-only values default to 23:59:59.
    """
    text = trim(text)

    def extract_int(pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group).try_cast("bigint")

    local_seconds = (
        3600 * extract_int(_TIME_OF_DAY, 1)
        + 60 * extract_int(_TIME_OF_DAY, 2)
        + extract_int(_TIME_OF_DAY, 3)
    )
    offset_multiplier = when(regexp_extract(text, _OFFSET, 1) == "-", -60).otherwise(60)
    offset_seconds = coalesce(
        offset_multiplier * (60 * extract_int(_OFFSET, 2) + extract_int(_OFFSET, 3)),
        lit(0),
    )
    seconds_from_midnight = coalesce(
        local_seconds - offset_seconds, lit(_SECONDS_PER_DAY - 1)
    )
    epoch_seconds = (
        unix_date(publication_date).cast("bigint") * _SECONDS_PER_DAY
        + seconds_from_midnight
    )
    return timestamp_seconds(
        when(text.rlike(_EPOCH), _parse_epoch_seconds(text)).otherwise(epoch_seconds)
    )


def to_local_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, as a second-precision ``TIMESTAMP_NTZ``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)


def publication_format(text: Column) -> Column:
    """Return the format detected by :func:`publication_day`: ``epoch``, ``text`` or ``invalid``."""
    invalid_case = when(publication_day(text).isNull(), "invalid")
    return invalid_case.when(trim(text).rlike(_EPOCH), "epoch").otherwise("text")
