"""Raw time text to timestamps, without depending on the session time zone.

The crawler stores creation times as text ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction
of 1 to 9 digits and a trailing ``Z`` (UTC). ``0001-01-01T00:00:00Z`` is a sentinel for
"unknown". Anything else (empty text, other layouts, impossible dates) is malformed.

All helpers return Spark column expressions, so they stay inside whole-stage code
generation. Calendar days are computed from epoch seconds, not from the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a raw time: date, 'T', time, an optional 1-9 digit fraction, 'Z'.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
# Parse format for that layout: the bracketed fraction takes 1 to 9 digits, X reads the 'Z'.
TIME_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"
# The text the crawler writes when a time is unknown.
SENTINEL_TIME = "0001-01-01T00:00:00Z"

STATUS_OK = "ok"
STATUS_SENTINEL = "sentinel"
STATUS_MISSING = "missing"
STATUS_MALFORMED = "malformed"

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text: Column | str) -> Column:
    """Parse well-formed time text to a timestamp; null for any other text.

    The layout is checked with a regular expression; the parse itself reads a 1 to 9 digit
    fraction (cut to microseconds) and the trailing ``Z`` as the zone, so the instant does
    not depend on the session time zone. Impossible dates give null.
    """
    text = _col(text)
    parsed = F.try_to_timestamp(text, F.lit(TIME_TEXT_FORMAT))
    return F.when(text.rlike(TIME_TEXT_PATTERN), parsed)


def time_status(text: Column | str) -> Column:
    """Classify raw time text as ``ok``, ``sentinel``, ``missing`` or ``malformed``."""
    text = _col(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit(STATUS_MISSING))
        .when(text == SENTINEL_TIME, F.lit(STATUS_SENTINEL))
        .when(parse_time_text(text).isNotNull(), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )


def valid_time(text: Column | str) -> Column:
    """The parsed instant of a valid time other than the sentinel, else null."""
    text = _col(text)
    return F.when(text != SENTINEL_TIME, parse_time_text(text))


def whole_second_text(text: Column | str) -> Column:
    """A valid time rewritten as ``YYYY-MM-DDTHH:MM:SSZ`` (UTC, whole seconds), else null.

    For well-formed text the first 19 characters already are the UTC wall-clock time, so
    truncating the fraction needs no formatting through a time zone.
    """
    text = _col(text)
    return F.when(valid_time(text).isNotNull(), F.concat(F.substring(text, 1, 19), F.lit("Z")))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    seconds = F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * 3600
    return F.timestamp_seconds(seconds)


def as_utc(moment: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (``Z`` allowed)."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def date_text(moment: datetime) -> str:
    """``YYYY-MM-DD`` of a UTC instant."""
    return as_utc(moment).strftime("%Y-%m-%d")


def text_range_prefilter(text: Column | str, start: datetime, end: datetime) -> Column:
    """A cheap superset filter on raw time text for instants in ``[start, end)``.

    Well-formed text sorts like the instant it names, so comparing the raw column with the
    bounding dates is a plain string range that Parquet min/max statistics can skip on. It
    keeps every row the exact filter keeps; the exact filter still runs afterwards.
    """
    text = _col(text)
    upper = date_text(as_utc(end) + timedelta(days=1))
    return (text >= F.lit(date_text(start))) & (text < F.lit(upper))
