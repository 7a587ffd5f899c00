"""Value checks against the declared measurement schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A coordinate as the sensors write it: optional minus, digits, a point, digits.
COORDINATE_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
# A sensor-local day as dd/MM/yy, two digits each.
DAY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"
DAY_FORMAT = "dd/MM/yy"
# The same day as some sensors write it: yyyy-MM-dd.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DAY_FORMAT = "yyyy-MM-dd"
# The sensors' clock: Central European time (UTC+1, UTC+2 in summer).
SENSOR_TIME_ZONE = "Europe/Ljubljana"


def is_coordinate(c: Column) -> Column:
    return c.rlike(COORDINATE_PATTERN)


def is_day(c: Column) -> Column:
    """True for a real calendar day written dd/MM/yy (31/02/25 is not one)."""
    return c.rlike(DAY_PATTERN) & F.try_to_date(c, DAY_FORMAT).isNotNull()


def day_stamp(ts: Column) -> Column:
    """The UTC day of an instant as dd/MM/yy, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), DAY_FORMAT)


def sensor_day(day_text: Column, event_time: Column, time_zone: str = SENSOR_TIME_ZONE) -> Column:
    """The sensor-local calendar day of a reading as a DATE.

    Read from the day text (``dd/MM/yy`` or ``yyyy-MM-dd``); when the text is
    missing or not a real day, the record time in the sensors' time zone.
    """
    from_text = F.when(
        day_text.rlike(DAY_PATTERN), F.try_to_date(day_text, DAY_FORMAT)
    ).when(day_text.rlike(ISO_DAY_PATTERN), F.try_to_date(day_text, ISO_DAY_FORMAT))
    from_clock = F.to_date(F.convert_timezone(None, F.lit(time_zone), event_time))
    return F.coalesce(from_text, from_clock)
