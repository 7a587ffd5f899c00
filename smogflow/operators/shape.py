"""Building measurement records from station fields, a time and readings.

This is the producer's record shaping: station id ``E<n>``, coordinates and
place as text, the day stamp of the reading's time as ``dd/MM/yy`` in both
``dateFrom`` and ``dateUntil``, and the readings as integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.functions.checks import day_stamp


def station_id(number: Column) -> Column:
    """``E`` followed by the station number."""
    return F.concat(F.lit("E"), number.cast("string"))


def shape_measurements(
    df: DataFrame,
    kind: str,
    *,
    seq: Column,
    event_time: Column,
    station_number: Column,
    latitude: Column,
    longitude: Column,
    location: Column,
    readings: dict[str, Column],
) -> DataFrame:
    """Gas (``kind="gas"``) or PM (``kind="pm"``) records built from caller-supplied columns.

    Output: seq, event_time, then the record's fields in schema order.  A null
    input gives null in the fields derived from it.
    """
    record = schemas.GAS_RECORD if kind == "gas" else schemas.PM_RECORD
    wanted = [f.name for f in record.fields if f.name not in schemas.STATION_FIELDS]
    if sorted(readings) != sorted(wanted):
        raise ValueError(f"{kind} records need readings {wanted}, got {sorted(readings)}")
    day = day_stamp(event_time)
    return df.select(
        seq.cast("long").alias("seq"),
        event_time.alias("event_time"),
        station_id(station_number).alias("stationId"),
        latitude.cast("string").alias("latitude"),
        longitude.cast("string").alias("longitude"),
        location.cast("string").alias("stationLocation"),
        day.alias("dateFrom"),
        day.alias("dateUntil"),
        *[readings[name].cast("int").alias(name) for name in wanted],
    )
