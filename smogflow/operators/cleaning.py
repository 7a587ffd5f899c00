"""Schema checks, quarantine and duplicate removal for measurement histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow.functions.checks import is_coordinate, is_day
from smogflow.operators.spread import spread

# Quarantine reasons, in the order they are tested.
MISSING_FIELD = "missing_field"
BAD_COORDINATE = "bad_coordinate"
BAD_DATE = "bad_date"


def with_quarantine_reason(df: DataFrame, fields: tuple[str, ...], name: str = "reason") -> DataFrame:
    """Adds ``name``: the first schema rule the row breaks, or null.

    ``missing_field`` when a declared (required) field is null;
    ``bad_coordinate`` when latitude or longitude is not plain decimal text;
    ``bad_date`` when dateFrom or dateUntil is not a real dd/MM/yy day.
    Reading values are not range-checked.
    """
    missing = F.lit(False)
    for f in fields:
        missing = missing | F.col(f).isNull()
    coords_ok = is_coordinate(F.col("latitude")) & is_coordinate(F.col("longitude"))
    days_ok = is_day(F.col("dateFrom")) & is_day(F.col("dateUntil"))
    reason = (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(~coords_ok, F.lit(BAD_COORDINATE))
        .when(~days_ok, F.lit(BAD_DATE))
    )
    return df.withColumn(name, reason)


def drop_redelivered(df: DataFrame, delivery_id: str = "seq") -> DataFrame:
    """One row per delivery: rows sharing ``delivery_id`` are redelivered copies.

    A hash aggregate on the id; an id has at most a handful of copies, so the
    groups are tiny and the shuffle is balanced.  Idempotent.
    """
    return df.dropDuplicates([delivery_id])


def collapse_resent(df: DataFrame, identity: list[str], first_by: str = "seq") -> DataFrame:
    """One row per record sent more than once: the copy with the smallest ``first_by``.

    Rows equal in ``identity`` (nulls equal to nulls) are one record.  The
    winner is chosen with ``min`` over a struct led by ``first_by``, a partial
    aggregate, so even a large group is combined map-side.
    """
    rest = [c for c in df.columns if c not in identity and c != first_by]
    best = F.min(F.struct(F.col(first_by), *[F.col(c) for c in rest])).alias("__first")
    collapsed = df.groupBy(*identity).agg(best)
    return collapsed.select(
        *[
            F.col(f"__first.{c}").alias(c) if (c == first_by or c in rest) else F.col(c)
            for c in df.columns
        ]
    )


def clean_measurements(readings: DataFrame, pollutants: list[str], stations: DataFrame) -> DataFrame:
    """One row per station, time and pollutant of ``readings``, with the station's registered place.

    Readings of 0 or below are sensor faults; of the others the one with the
    smallest ``seq`` counts.  ``stations`` holds the registered entries with
    the time each is valid; the latest entry wins where several are.  Rows
    without one have a ``reason`` and no place; of those without a station id
    each record stays for itself.
    """
    first = [F.min_by(c, F.when(F.col(c) > 0, F.col("seq"))).alias(c) for c in pollutants]
    unnamed = F.when(F.col("stationId").isNull(), F.col("seq"))
    series = ["stationId", "event_time", "__unnamed"]
    firsts = spread(readings.withColumn("__unnamed", unnamed), *series).groupBy(*series).agg(*first)
    entries = stations.select(
        F.col("stationId").alias("registered"),
        "valid_from",
        "valid_until",
        F.struct("valid_from", "entry_id", "place", "latitude", "longitude").alias("entry"),
    )
    holds = (
        (F.col("stationId") == F.col("registered"))
        & (F.col("valid_from") <= F.col("event_time"))
        & (F.col("valid_until").isNull() | (F.col("event_time") < F.col("valid_until")))
    )
    placed = firsts.join(entries, holds, "left").groupBy("stationId", "event_time", "__unnamed", *pollutants)
    values = F.array(*[F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("value")) for c in pollutants])
    rows = placed.agg(F.max("entry").alias("entry")).select("stationId", "event_time", "entry", F.inline(values))
    reason = F.when(F.col("stationId").isNull(), "no_station_id").when(F.col("entry").isNull(), "unregistered_station")
    return rows.where("value IS NOT NULL").select(
        "stationId", "event_time", "pollutant", "value", "entry.place", "entry.latitude", "entry.longitude", reason.alias("reason")
    )
