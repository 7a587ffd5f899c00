"""Questions about the measurement histories: onsets, latest readings, moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogflow.functions.names import normalized_place
from smogflow.operators.changelog import DEFAULT_CHUNK_WIDTH, running_aggregates
from smogflow.schemas import PM10_ALERT_THRESHOLD


def alert_onsets(pm: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
    """(key, seq, event_time, pm10): per place, the first reading above ``threshold``.

    That reading is where the running maximum first exceeds the threshold.
    ``min`` over a struct led by ``seq`` is a partial aggregate, so a hot
    place is reduced map-side.
    """
    over = pm.where(
        F.col("stationLocation").isNotNull()
        & F.col("pm10").isNotNull()
        & (F.col("pm10") > F.lit(threshold))
    )
    first = over.groupBy(F.col("stationLocation").alias("key")).agg(
        F.min(F.struct("seq", "event_time", "pm10")).alias("first")
    )
    return first.select("key", "first.seq", "first.event_time", "first.pm10")


def latest_per_station(pm: DataFrame) -> DataFrame:
    """(stationId, event_time, seq, stationLocation, pm10): each station's newest record.

    Newest by record time, ties broken by the larger ``seq``; late rows count
    by their record time, not by when they arrived.
    """
    rows = pm.where(F.col("stationId").isNotNull())
    latest = rows.groupBy("stationId").agg(
        F.max(F.struct("event_time", "seq", "stationLocation", "pm10")).alias("latest")
    )
    return latest.select(
        "stationId", "latest.event_time", "latest.seq", "latest.stationLocation", "latest.pm10"
    )


def stations_with_several_places(*histories: DataFrame) -> DataFrame:
    """(stationId, places, first_seen, last_seen) for ids reported under 2+ place names.

    Two aggregation steps: first per (station, place), which collapses the
    rows of a station map-side, then per station over its few places.
    """
    rows = None
    for h in histories:
        part = h.select("stationId", "stationLocation", "event_time").where(
            F.col("stationId").isNotNull() & F.col("stationLocation").isNotNull()
        )
        rows = part if rows is None else rows.unionByName(part)
    per_place = rows.groupBy("stationId", "stationLocation").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    per_station = per_place.groupBy("stationId").agg(
        F.count(F.lit(1)).alias("places"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_station.where(F.col("places") >= 2).select(
        "stationId", "places", "first_seen", "last_seen"
    )


def alert_episodes(
    pm: DataFrame, threshold: int = PM10_ALERT_THRESHOLD, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """(key, start_seq, end_seq, start_time, end_time, readings, peak_pm10): each
    maximal run of a place's consecutive readings (in seq order) above ``threshold``.

    A reading at or below the threshold breaks a run; the running count of
    breaks (the chunked running sum, so a hot place is split into chunks) is
    the same for every reading of one run, which then groups by (place, breaks)
    with partial aggregates.
    """
    rows = pm.where(F.col("stationLocation").isNotNull() & F.col("pm10").isNotNull()).select(
        F.col("stationLocation").alias("key"),
        "seq",
        "event_time",
        "pm10",
        F.when(F.col("pm10") > F.lit(threshold), 0).otherwise(1).alias("breaks"),
    )
    counted = running_aggregates(rows, "key", "seq", "breaks", ("sum",), chunk_width)
    above = counted.where(F.col("breaks") == 0)
    episodes = above.groupBy("key", F.col("running_sum").alias("run")).agg(
        F.min(F.struct("seq", "event_time")).alias("first"),
        F.max(F.struct("seq", "event_time")).alias("last"),
        F.count(F.lit(1)).alias("readings"),
        F.max("pm10").alias("peak_pm10"),
    )
    return episodes.select(
        "key",
        F.col("first.seq").alias("start_seq"),
        F.col("last.seq").alias("end_seq"),
        F.col("first.event_time").alias("start_time"),
        F.col("last.event_time").alias("end_time"),
        "readings",
        "peak_pm10",
    )


def arrival_delays(
    readings: DataFrame,
    order: str = "seq",
    time: str = "event_time",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Adds ``delay_seconds``: how far a row's time lies below the highest time
    read before it (in ``order``), or 0 when it is the newest so far.

    The highest earlier time is a running maximum over the whole table in
    arrival order.  It is computed in chunks of ``order`` (no single task sees
    more than one chunk), with the chunk maxima carried forward.
    """
    rows = readings.where(F.col(time).isNotNull()).withColumn("__all", F.lit(0))
    running = running_aggregates(rows, "__all", order, time, ("max",), chunk_width)
    delay = F.unix_micros(F.col("running_max")) - F.unix_micros(F.col(time))
    return running.withColumn("delay_seconds", (delay / 1_000_000).cast("double")).drop(
        "__all", "running_max"
    )


def late_arrival_report(
    histories: dict[str, DataFrame],
    allowance_seconds: int = 24 * 3600,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """(topic, day, rows, late_rows, max_delay_seconds) per topic and UTC day of the record time.

    A row is late when its time is more than ``allowance_seconds`` below the
    highest time read before it from its own topic: the rows a streaming job
    with that allowed lateness may drop.
    """
    out = None
    for topic, df in histories.items():
        delays = arrival_delays(df.select("seq", "event_time"), chunk_width=chunk_width)
        part = delays.select(
            F.lit(topic).alias("topic"),
            F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("event_time"))).alias("day"),
            "delay_seconds",
        )
        out = part if out is None else out.unionByName(part)
    return out.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_seconds") > allowance_seconds, 1)).alias("late_rows"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )


DAY_MICROS = 86_400 * 1_000_000


def station_gaps(*histories: DataFrame, min_gap_seconds: int = 30 * 60) -> DataFrame:
    """(stationId, gap_start, gap_end, gap_seconds): silences of a station longer
    than ``min_gap_seconds`` between consecutive readings of any kind, by record time.

    Gaps inside a UTC day come from a window over each (station, day), so a
    busy station is split by day; gaps that cross midnight come from a small
    per-(station, day) table of first and last readings, ordered by day.
    """
    rows = None
    for h in histories:
        part = h.select("stationId", "event_time").where(
            F.col("stationId").isNotNull() & F.col("event_time").isNotNull()
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("day", F.floor(F.unix_micros("event_time") / F.lit(DAY_MICROS)))

    in_day = Window.partitionBy("stationId", "day").orderBy("event_time")
    within = rows.select(
        "stationId",
        F.lag("event_time").over(in_day).alias("gap_start"),
        F.col("event_time").alias("gap_end"),
    )
    days = rows.groupBy("stationId", "day").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    by_day = Window.partitionBy("stationId").orderBy("day")
    across = days.select(
        "stationId",
        F.lag("last").over(by_day).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gaps = within.unionByName(across).where(F.col("gap_start").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000
    return gaps.withColumn("gap_seconds", seconds.cast("double")).where(
        F.col("gap_seconds") > F.lit(min_gap_seconds)
    )


def place_name_variants(*histories: DataFrame) -> DataFrame:
    """(place, spelling, rows) for places written more than one way.

    ``place`` is the normalized name (trimmed, lower case, NFC); each raw
    ``spelling`` of it with its row count across the histories.  Counting per
    (place, spelling) is combined map-side; only places with two or more
    spellings are kept, so grouping on the raw string can be checked against it.
    """
    rows = None
    for h in histories:
        part = h.select("stationLocation").where(F.col("stationLocation").isNotNull())
        rows = part if rows is None else rows.unionByName(part)
    per_spelling = rows.groupBy("stationLocation").agg(F.count(F.lit(1)).alias("rows"))
    named = per_spelling.select(
        normalized_place(F.col("stationLocation")).alias("place"),
        F.col("stationLocation").alias("spelling"),
        "rows",
    )
    spellings = Window.partitionBy("place")
    return (
        named.withColumn("__spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("__spellings") >= 2)
        .drop("__spellings")
    )


def alerts_by_normalized_place(pm: DataFrame, threshold: int = PM10_ALERT_THRESHOLD) -> DataFrame:
    """(key, value): places whose largest PM10 is above ``threshold``, all spellings taken together.

    ``key`` is the place's most frequent spelling, the first in code point
    order on a tie.  Rows shrink to one per spelling before names are normalized.
    """
    known = pm.where(F.col("stationLocation").isNotNull() & F.col("pm10").isNotNull())
    per_spelling = known.groupBy("stationLocation").agg(F.max("pm10").alias("top"), F.count(F.lit(1)).alias("n"))
    named = per_spelling.withColumn("place", normalized_place(F.col("stationLocation")))
    places = named.groupBy("place").agg(
        F.min(F.struct(-F.col("n"), F.col("stationLocation").alias("spelling"))).alias("usual"),
        F.max("top").alias("value"),
    )
    return places.where(F.col("value") > threshold).select(F.col("usual.spelling").alias("key"), "value")
