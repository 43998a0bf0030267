"""Date parsing and rendering for feed epochs and page release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+$"
_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# "released", one white-space character, then "D Month YYYY".
RELEASED_PATTERN = r"released\s(\d{1,2}\s+\p{L}+\s+\d{4})"
# Epoch seconds of the years 1 to 9999; other values (such as milliseconds) are no dates.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _in_calendar(seconds: Column) -> Column:
    """``seconds`` if they lie in the years 1 to 9999, else null."""
    return F.when(seconds.between(F.lit(_FIRST_SECOND), F.lit(_LAST_SECOND)), seconds)


def epoch_text_to_timestamp(text: Column) -> Column:
    """Integer epoch seconds (as text) to a timestamp; anything else is null."""
    return F.timestamp_seconds(_in_calendar(F.when(text.rlike(_INTEGER), text.try_cast("bigint"))))


def epoch_text_to_dmy(text: Column) -> Column:
    """Integer epoch seconds (as text) to the UTC date ``DD-MM-YYYY``; else null."""
    return F.date_format(epoch_text_to_timestamp(text), "dd-MM-yyyy")


def parse_dmy(text: Column) -> Column:
    """``D-M-YYYY`` / ``DD-MM-YYYY`` to a date; anything else, or no such day, is null."""
    return F.when(text.rlike(_DMY), F.try_to_date(text, "d-M-yyyy"))


def released_text(description: Column) -> Column:
    """The ``D Month YYYY`` after the first ``released`` in a description, or null."""
    return F.nullif(F.regexp_extract(description, RELEASED_PATTERN, 1), F.lit(""))


def parse_written_date(text: Column) -> Column:
    """``1 October 2021`` to a date: full English month names in any case only."""
    return F.try_to_date(F.regexp_replace(text, r"\s+", " "), "d MMMM yyyy")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds (exact decimal) to a microsecond timestamp, or null outside the calendar."""
    return F.timestamp_micros((_in_calendar(seconds) * F.lit(1000000)).cast("bigint"))
