"""Parsing of forecast hours and the as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two spellings of a forecast hour that the lake accepts.
HOUR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2}:[0-9]{2})\z"

# Spellings accepted in silver CSV objects: the space form, or T with optional seconds.
CSV_HOUR_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)\z"
)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value) -> dt.date:
    """Coerce ``None`` (today in UTC), a date or ISO text to a date."""
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight_days_before(as_of, days: int) -> Column:
    """00:00 of ``as_of`` minus ``days`` days, as a zoneless timestamp literal."""
    start = as_date(as_of) - dt.timedelta(days=int(days))
    return F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
