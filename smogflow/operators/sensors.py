"""How far single sensors can be trusted, judged by the clean measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogflow.functions.names import normalized_place
from smogflow.operators.spread import spread


def sensor_agreement(measurements: DataFrame) -> DataFrame:
    """Each station's level beside that of the other stations at its place, over the hours they share.

    A level is the mean of a station's values of one pollutant within a clock
    hour.  The others' level comes from the total of the place less the
    station's own share, so stations are never paired with each other; one
    place and hour holds no more rows than the place has stations.

    Returns ``hours`` (how many are shared), ``own_mean`` and ``others_mean``,
    in which every hour weighs the same.
    """
    hour = F.date_trunc("hour", "event_time").alias("hour")
    # Dealt out by what the window needs, so the rows are moved once.
    values = spread(measurements.select("stationId", "place", "pollutant", "value", hour), "place", "pollutant", "hour")
    levels = values.groupBy("stationId", "place", "pollutant", "hour").agg(F.avg("value").alias("level"))
    together = Window.partitionBy("place", "pollutant", "hour")
    totals = {"stations": F.count("level"), "total": F.sum("level"), "low": F.min("level"), "high": F.max("level")}
    shared = levels.select("*", *[total.over(together).alias(name) for name, total in totals.items()]).where("stations > 1")
    # Of two stations the other one's level is taken as it is, free of rounding.
    others = F.when(F.col("stations") == 2, F.when(F.col("level") == F.col("low"), F.col("high")).otherwise(F.col("low")))
    others = others.otherwise((F.col("total") - F.col("level")) / (F.col("stations") - 1))
    return shared.groupBy("stationId", "place", "pollutant").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("level").alias("own_mean"), F.avg(others).alias("others_mean")
    )


def station_status(pm: DataFrame, gas: DataFrame) -> DataFrame:
    """The latest PM and gas record of each station, from tables or streams.

    Both inputs have ``stationId``, ``stationLocation``, their readings, and
    ``age``: a struct that starts with the record time and rises with every
    later record.  ``place`` is that of the later of both records, of the gas
    record if they are equally old.  The greatest struct wins, so records may
    come in any order and any number of times.
    """
    latest_pm = F.struct("age", "stationLocation", "pm10")
    latest_gas = F.struct("age", "stationLocation", "co", "o3", "no2")
    rows = pm.select("stationId", latest_pm.alias("pm")).unionByName(
        gas.select("stationId", latest_gas.alias("gas")), allowMissingColumns=True
    )
    latest = rows.where("stationId IS NOT NULL").groupBy("stationId").agg(F.max("pm").alias("pm"), F.max("gas").alias("gas"))
    pm_time, gas_time = F.col("pm.age")["time"], F.col("gas.age")["time"]
    from_pm = F.col("gas").isNull() | (pm_time > gas_time)
    return latest.select(
        "stationId",
        F.when(from_pm, F.col("pm.stationLocation")).otherwise(F.col("gas.stationLocation")).alias("place"),
        pm_time.alias("pm_time"),
        "pm.pm10",
        gas_time.alias("gas_time"),
        "gas.co",
        "gas.o3",
        "gas.no2",
    )


def with_level(measurements: DataFrame, hours: int = 12) -> DataFrame:
    """Adds ``level``, the median of the station's values of that pollutant within
    ``hours`` before and after each row, and ``readings``, how many these are.

    Bounds and the row itself are included.  A window holds one station's
    readings of a day at most, however long the history is.
    """
    reach = hours * 3_600_000
    around = Window.partitionBy("stationId", "pollutant").orderBy(F.unix_millis("event_time")).rangeBetween(-reach, reach)
    return spread(measurements, "stationId", "pollutant").select(
        "*", F.percentile("value", 0.5).over(around).alias("level"), F.count("value").over(around).alias("readings")
    )


def highest_means(measurements: DataFrame, hours: int = 8, least: int = 6) -> DataFrame:
    """Each day's highest mean over ``hours`` clock hours in a row, per station, place and pollutant.

    Every hour with values weighs the same, and at least ``least`` of the hours
    must have some.  A mean belongs to the day of its last hour.  Returns
    ``day``, ``highest`` and ``periods``, the number of means of that day.
    """
    series = ["stationId", "place", "pollutant"]
    hour = F.date_trunc("hour", "event_time").alias("hour")
    levels = spread(measurements, *series).groupBy(*series, hour).agg(F.avg("value").alias("level"))
    # An hour counts for the periods that end with it or with one of the next hours.
    last = F.sequence("hour", F.col("hour") + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    periods = levels.select(*series, "level", F.explode(last).alias("last")).groupBy(*series, "last")
    means = periods.agg(F.avg("level").alias("mean"), F.count("level").alias("n")).where(F.col("n") >= least)
    return means.groupBy(*series, F.to_date("last").alias("day")).agg(
        F.max("mean").alias("highest"), F.count("mean").alias("periods")
    )


def register_check(records: DataFrame, stations: DataFrame) -> DataFrame:
    """What stations report beside where the register places them, per period at one official place.

    ``records`` has ``stationId``, ``event_time`` and ``stationLocation``, one
    row per record.  A period is a run of a station's records, by time, with
    the same official place or with none.  The register's entries cut time
    into stretches of one place each; records are counted per stretch and
    spelling before anything is put in order, so a station with very many
    records never gathers in one task.
    """
    entry = F.struct("valid_from", "entry_id", "place", "valid_until")
    registered = stations.groupBy("stationId").agg(
        F.collect_set(entry).alias("entries"),
        F.array_union(F.collect_set("valid_from"), F.collect_set("valid_until")).alias("cuts"),
    )
    holds = lambda e, at: (e.valid_from <= at) & (e.valid_until.isNull() | (at < e.valid_until))
    stretches = (
        records.where("stationId IS NOT NULL")
        .join(registered, "stationId", "left")
        .select(
            "stationId",
            "event_time",
            "stationLocation",
            F.array_max(F.filter("entries", lambda e: holds(e, F.col("event_time")))).place.alias("place"),
            F.size(F.filter(F.coalesce("cuts", F.array()), lambda c: c <= F.col("event_time"))).alias("stretch"),
        )
        .groupBy("stationId", "stretch", "place", "stationLocation")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    along = Window.partitionBy("stationId").orderBy("stretch")
    before = F.lag(F.struct("place")).over(along)
    runs = stretches.select("stationId", "stretch", "place").distinct()
    runs = runs.withColumn("begins", F.when(before.eqNullSafe(F.struct("place")), 0).otherwise(1))
    runs = runs.select("stationId", "stretch", F.sum("begins").over(along).alias("period"))
    named = stretches.join(runs, ["stationId", "stretch"]).withColumns(
        {"name": normalized_place(F.col("stationLocation")), "official": normalized_place(F.col("place"))}
    )
    differs = F.col("name").isNotNull() & ~F.col("name").eqNullSafe(F.col("official"))
    spelled = named.groupBy("stationId", "period", "place", "name").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.sum(F.when(differs, F.col("n")).otherwise(0)).alias("differing"),
    )
    # The most frequent name, the first of them by code points.
    most = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"]
    return spelled.groupBy("stationId", "period", "place").agg(
        F.min("first").alias("first_record"),
        F.max("last").alias("last_record"),
        F.sum("n").alias("records"),
        most.alias("reported"),
        F.sum("differing").alias("differing"),
    ).select("stationId", "first_record", "last_record", "place", "records", "reported", "differing")
