"""Parse order timestamps and extract date parts, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillhouse.functions.text import matches, strip

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
ISO_TIMESTAMP_PATTERN = (
    ISO_DATE_PATTERN + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?)?"
)
POS_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r" \d\d:\d\d"


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset; null if invalid.

    Spark's cast alone would accept `2024` and reject `2024-01-01T10:00Z`, so the format is validated
    first and missing components are filled in. The POS format uses a fast path that skips time zone handling.
    """
    stripped = strip(text)
    with_time = regexp_replace(stripped, r"^(.{10})\z", "$1T00:00")
    with_seconds = regexp_replace(with_time, r"^(.{16})(?!:)", "$1:00")
    with_zone = regexp_replace(with_seconds, r"^(.{19}[.\d]*)\z", "$1Z")
    since_epoch = text.try_cast("timestamp_ntz") - expr("timestamp_ntz'1970-01-01'")
    return when(
        matches(text, POS_TIMESTAMP_PATTERN),
        timestamp_seconds(since_epoch.cast("long")),
    ).when(matches(stripped, ISO_TIMESTAMP_PATTERN), with_zone.try_cast("timestamp"))


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column, period_seconds: int) -> Column:
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return pmod(period_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def month_label(date: Column) -> Column:
    return date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    return date_format(date, "EEEE")


def month_name(date: Column) -> Column:
    return date_format(date, "MMMM")
