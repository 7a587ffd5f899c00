"""Per-place aggregates over all time: count, maximum, average, and alerts.

Grouping is on the exact place string.  Every aggregate here is algebraic,
so Spark plans it as a partial aggregate before the shuffle and a final one
after it: a place holding a third of all rows costs one row per map task in
the shuffle, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogflow.functions.checks import sensor_day
from smogflow.operators.rekey import value_as_text
from smogflow.operators.spread import spread
from smogflow.schemas import PM10_ALERT_THRESHOLD


def count_per_key(keyed: DataFrame) -> DataFrame:
    """(key, value): number of rows per key, value as decimal text."""
    return value_as_text(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("value")))


def reduce_per_key(keyed: DataFrame, reducer: Callable[[Column], Column] = F.max) -> DataFrame:
    """(key, value): each key's values combined with ``reducer``.

    ``reducer`` is an aggregate function of a column (``F.max``, ``F.min``,
    ``F.sum``, ``F.bit_or``, ...).  Built-in aggregates are combined map-side
    before the shuffle.
    """
    return keyed.groupBy("key").agg(reducer(F.col("value")).alias("value"))


def max_per_key(keyed: DataFrame) -> DataFrame:
    """(key, value): the largest value per key (the reduce with ``max``)."""
    return reduce_per_key(keyed, F.max)


def above_threshold(table: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
    """Rows of a (key, value) table whose value is strictly above ``threshold``.

    Applied to the aggregate, not to the readings: a maximum of exactly the
    threshold gives no row.
    """
    return table.where(F.col("value") > F.lit(threshold))


def average_per_key(
    df: DataFrame, key: str = "stationLocation", measure: str = "pm10", name: str = "averagePM10"
) -> DataFrame:
    """(key, name): the arithmetic mean of ``measure`` per ``key`` as a double.

    Sums exactly as integers and divides once, so the result does not depend
    on the order rows arrive in.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(measure).isNotNull())
    return rows.groupBy(key).agg(
        (F.sum(F.col(measure).cast("long")) / F.count(F.lit(1))).cast("double").alias(name)
    )


def gas_count_by_location(gas: DataFrame) -> DataFrame:
    """Gas readings per place over all time, as text; the day is ignored."""
    keyed = gas.select(F.col("stationLocation").alias("key")).where(F.col("key").isNotNull())
    return count_per_key(keyed)


def max_pm10_by_location(pm: DataFrame) -> DataFrame:
    """Largest PM10 per place over all time."""
    keyed = pm.select(F.col("stationLocation").alias("key"), F.col("pm10").alias("value")).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    return max_per_key(keyed)


def max_pm10_alerts(pm: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
    """Places whose largest PM10 reading is strictly above ``threshold``."""
    return above_threshold(max_pm10_by_location(pm), threshold)


def avg_pm10_by_location(pm: DataFrame) -> DataFrame:
    """Average PM10 per place over all time."""
    return average_per_key(pm, "stationLocation", "pm10", "averagePM10")


def daily_pm10_summary(pm: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
    """Per place and sensor-local day: readings, sensor faults, and the minimum,
    maximum and mean of the valid PM10 readings, plus how many were above
    ``threshold``.

    A reading of zero or below (the sensors write -999 and 0 for faults) counts
    as a fault and is left out of the minimum, maximum and mean.  Grouping by
    (place, day) spreads a hot place over its days, and every aggregate is
    combined map-side.
    """
    rows = pm.where(F.col("stationLocation").isNotNull()).select(
        "stationLocation",
        sensor_day(F.col("dateFrom"), F.col("event_time")).alias("day"),
        "pm10",
    )
    valid = F.when(F.col("pm10") > 0, F.col("pm10"))
    return rows.groupBy("stationLocation", "day").agg(
        F.count("pm10").alias("readings"),
        F.count(F.when(F.col("pm10") <= 0, 1)).alias("faults"),
        F.min(valid).alias("min_pm10"),
        F.max(valid).alias("max_pm10"),
        F.avg(valid).alias("mean_pm10"),
        F.count(F.when(F.col("pm10") > F.lit(threshold), 1)).alias("above_threshold"),
    )


def hourly_air(measurements: DataFrame, stations: DataFrame, pollutants: list[str]) -> DataFrame:
    """Per place and UTC hour of ``measurements``: the mean of each pollutant, how many
    stations reported, and how many were registered there at any time of the hour.

    The registered stations are a running total of those that come and go, so
    hours are never paired with stations; a place has one row per hour in it.
    """
    # Dealt out by what the means need, so the rows are moved once.
    hour = _hour(F.col("event_time")).alias("hour")
    values = spread(measurements.select("stationId", "place", "pollutant", "value", hour), "place", "hour")
    means = [F.avg(F.when(F.col("pollutant") == p, F.col("value"))).alias(p) for p in pollutants]
    hours = values.groupBy("place", "hour").agg(*means, F.count_distinct("stationId").alias("reporting"))
    until_now = Window.partitionBy("place").orderBy("hour")
    both = hours.unionByName(_register_changes(stations), allowMissingColumns=True)
    return both.withColumn("registered", F.sum("change").over(until_now)).where(
        "reporting IS NOT NULL AND registered > 0"
    ).select("place", "hour", *pollutants, "reporting", "registered")


def _hour(time: Column) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def _register_changes(stations: DataFrame) -> DataFrame:
    """(place, hour, change): by how many the stations registered at a place rise or fall with that hour.

    A station counts from the hour in which an entry begins to the one in which
    it ends, and once where several of its entries overlap.
    """
    after = _hour(F.col("valid_until") - F.expr("INTERVAL 1 MICROSECOND")) + F.expr("INTERVAL 1 HOUR")
    entries = stations.where("place IS NOT NULL AND stationId IS NOT NULL AND valid_from IS NOT NULL").select(
        "place",
        "stationId",
        _hour(F.col("valid_from")).alias("first"),
        F.when(F.col("valid_until").isNull(), F.lit("9999-12-31").cast("timestamp")).otherwise(after).alias("after"),
    )
    earlier = Window.partitionBy("place", "stationId").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # Of each entry, the hours that no earlier one of the station covers.
    added = entries.select("place", F.greatest("first", F.max("after").over(earlier)).alias("first"), "after")
    comes = F.struct(F.col("first").alias("hour"), F.lit(1).alias("change"))
    goes = F.struct(F.col("after").alias("hour"), F.lit(-1).alias("change"))
    changes = added.where("first < after").select("place", F.inline(F.array(comes, goes)))
    return changes.groupBy("place", "hour").agg(F.sum("change").alias("change"))
