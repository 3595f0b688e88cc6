"""Object names of the lake: the run date goes into the name and comes back out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last path segment of a bronze object: weather_YYYY-MM-DD.json
BRONZE_NAME = r"(^|/)weather_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def bronze_object_key(location_id: Column, run_date: Column) -> Column:
    """``location=<id>/weather_<YYYY-MM-DD>.json`` for one run."""
    return F.format_string("location=%d/weather_%s.json", location_id,
                           F.date_format(run_date, "yyyy-MM-dd"))


def silver_object_key(location_id: Column, run_date: Column) -> Column:
    return F.format_string("location=%d/weather_%s.csv", location_id,
                           F.date_format(run_date, "yyyy-MM-dd"))


def run_date_from_key(object_key: Column) -> Column:
    """The run date named by a bronze object's last path segment, or null when
    the name does not have that form or the date is not a real one."""
    text = F.regexp_extract(object_key, BRONZE_NAME, 2)
    return F.when(text != "", text.try_cast("date"))
