"""Event time, which arrives as text in a few shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with a calendar date written yyyy-MM-dd.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The one shape that names a second: yyyy-MM-dd HH:mm:ss, and nothing after it.
EXACT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Shapes the event time is delivered in, most common first.
EVENT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd",
)


def _text(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def event_date_text(column: Column | str = "date_time") -> Column:
    """The leading ``yyyy-MM-dd`` of the event time, or NULL when it has none."""
    text = _text(column)
    return F.when(text.rlike(DATE_PREFIX_PATTERN), F.substring(text, 1, 10))


def event_month(column: Column | str = "date_time") -> Column:
    """The ``yyyy-MM`` month of the event time, or NULL when it does not start with a date."""
    text = _text(column)
    return F.when(text.rlike(DATE_PREFIX_PATTERN), F.substring(text, 1, 7))


def event_timestamp(column: Column | str = "date_time") -> Column:
    """The event time as a TIMESTAMP, trying each delivered shape; NULL when none fits."""
    text = _text(column)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in EVENT_TIME_FORMATS])


def exact_event_second(column: Column | str = "date_time") -> Column:
    """Seconds from 1970 to the event time as its clock reads, whatever the session's time zone.

    NULL unless the text is exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time.
    """
    text = _text(column)
    instant = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(EXACT_TIME_PATTERN), F.unix_seconds(instant))


def arrival_micros(column: str = "received_at") -> Column:
    """Microseconds from 1970 to the arrival as its clock reads; ``received_at`` has no time zone."""
    return F.unix_micros(F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp"))
