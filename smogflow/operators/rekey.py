"""Re-keying and value mapping (the map/mapValues steps before grouping)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rekey(
    df: DataFrame,
    key: str | Column,
    value: str | Column,
    carry: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Rows as (``carry``..., key, value), dropping rows whose key or value is null.

    The mapping re-keys a reading by its place and carries one field
    as the value; a reading without either cannot be grouped, so it is left out.
    """
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return df.select(*carry, key.alias("key"), value.alias("value")).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )


def rekey_gas(gas: DataFrame) -> DataFrame:
    """Gas readings keyed by place, with the sensor's start date as the value."""
    return rekey(gas, "stationLocation", "dateFrom")


def rekey_pm(pm: DataFrame) -> DataFrame:
    """PM readings keyed by place, with PM10 as an integer value."""
    return rekey(pm, "stationLocation", F.col("pm10").cast("int"))


def value_as_text(df: DataFrame, value: str = "value") -> DataFrame:
    """Map values to their decimal text; keys unchanged."""
    return df.withColumn(value, F.col(value).cast("string"))
