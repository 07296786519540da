"""Timestamp and UTC date helpers. Day boundaries use epoch arithmetic, so the session time zone has no effect."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, trunc, unix_micros, when

from lapledger.functions.integers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# YYYY-MM-DDThh:mm:ss, an optional fraction of one to six digits, then Z or an offset. Year 0000 is rejected.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a strict ISO 8601 string to a timestamp, returning null for other formats and invalid dates or times."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not local time."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)
