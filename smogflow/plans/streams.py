"""Streaming queries over the measurement histories and the raw topic export.

Each query runs its job to completion on what the folder holds now, keeping
checkpoints and outputs in a fresh run folder under ``spark.checkpoint.dir``,
and returns what the job published, read back as a batch DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.operators import joins
from smogflow.plans import readings
from smogflow.session import run_folder
from smogflow.sources.tables import read_table, read_table_stream
from smogflow.sources.topics import key_text, read_topic_export
from smogflow.streaming import jobs
from smogflow.streaming.job import Job
from smogflow.streaming.pairs import StreamPairs
from smogflow.streaming.runner import RowBudget, run_available, run_until, start_preview
from smogflow.streaming.sinks import ChangelogFolder, append_to_folder

TOPIC_SCAN_SQL = """
SELECT topic, partition, "offset", timestamp, CAST(key AS VARCHAR) AS key, value
FROM sensor_messages
"""


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Both measurement topics from the earliest offset as envelope rows, key as text."""
    run = run_folder(spark, "topic_scan")
    rows = read_topic_export(spark, folder).select(
        "topic", "partition", "offset", "timestamp", key_text(F.col("key")).alias("key"), "value"
    )
    run_available(append_to_folder(rows, f"{run}/out", f"{run}/checkpoint", "topic_scan"))
    return spark.read.parquet(f"{run}/out")


def declare_stream(spark: SparkSession, readings_stream: DataFrame, name: str, record) -> DataFrame:
    """Register the declared measurement columns of a readings stream as view ``name``
    and return ``SELECT * FROM name`` (a streaming DataFrame)."""
    readings_stream.select(*record.names).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def _declared(spark: SparkSession, folder: str, table: str, view: str, record) -> DataFrame:
    run = run_folder(spark, view)
    typed = declare_stream(spark, read_table_stream(spark, folder, table), view, record)
    run_available(append_to_folder(typed, f"{run}/out", f"{run}/checkpoint", view))
    return spark.read.parquet(f"{run}/out").select(*record.names)


DECLARE_GAS_STREAM_SQL = (
    "SELECT stationId, latitude, longitude, stationLocation, dateFrom, dateUntil, co, o3, no2 "
    "FROM gas_readings"
)


def declare_gas_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The gas history as the typed stream ``smeasurementso``, queried through SQL."""
    return _declared(spark, folder, "gas_readings", "smeasurementso", schemas.GAS_RECORD)


DECLARE_PM_STREAM_SQL = (
    "SELECT stationId, latitude, longitude, stationLocation, dateFrom, dateUntil, pm10 "
    "FROM pm_readings"
)


def declare_pm_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The PM history as the typed stream ``smeasurementspm``, queried through SQL."""
    return _declared(spark, folder, "pm_readings", "smeasurementspm", schemas.PM_RECORD)


STREAM_PREVIEW_SQL = """
SELECT * FROM gas_readings ORDER BY seq LIMIT 10
"""

PREVIEW_ROWS = 10


def stream_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten gas readings to arrive, every column; the query then stops itself.

    Part files have no order, so all that are there are in one micro-batch.  Any
    ten rows tell how far the first ten can reach at most; that limit goes down
    to the scan, which passes over all files and row groups beyond it.
    """
    run = run_folder(spark, "stream_preview")
    budget = RowBudget(PREVIEW_ROWS)
    some = [r.seq for r in read_table(spark, folder, "gas_readings").select("seq").limit(PREVIEW_ROWS).collect()]
    arrivals = read_table_stream(spark, folder, "gas_readings")
    writer = jobs.preview_writer(
        arrivals.where(F.col("seq") <= max(some)) if len(some) == PREVIEW_ROWS else arrivals,
        f"{run}/out",
        f"{run}/checkpoint",
        budget,
        ["seq"],
        "stream_preview",
    )
    query = start_preview(writer)
    run_until(query, budget)
    return spark.read.schema(schemas.GAS_HISTORY).parquet(f"{run}/out").select(
        *schemas.GAS_HISTORY.names
    )


COUNT_BY_LOCATION_STREAM_SQL = readings.GAS_COUNT_BY_LOCATION_SQL


def count_by_location_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous per-place gas count, published as text updates and folded back."""
    run = run_folder(spark, "count_by_location_stream")
    out = ChangelogFolder(spark, f"{run}/changelog", ["key"], jobs.COUNT_UPDATE)
    counts = jobs.running_count(read_table_stream(spark, folder, "gas_readings"))
    run_available(jobs.changelog_writer(counts, out, f"{run}/checkpoint", "gas_count"))
    return out.table()


AVG_PM10_TABLE_SQL = readings.AVG_PM10_BY_LOCATION_SQL


def avg_pm10_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialized table ``avgpm10`` of average PM10 per place, kept current per batch."""
    run = run_folder(spark, "avg_pm10_table")
    table = ChangelogFolder(
        spark,
        f"{run}/avgpm10",
        ["stationLocation"],
        jobs.AVERAGE_UPDATE,
        compact_every=10,
        view_name="avgpm10",
    )
    averages = jobs.running_average(read_table_stream(spark, folder, "pm_readings"))
    run_available(jobs.changelog_writer(averages, table, f"{run}/checkpoint", "avgpm10"))
    return table.table()


MAX_PM10_STREAM_TABLE_SQL = readings.MAX_PM10_ALERTS_SQL


def _filtered_max(spark: SparkSession, folder: str, job: str, print_to_console: bool) -> ChangelogFolder:
    run = run_folder(spark, job)
    out = ChangelogFolder(spark, f"{run}/changelog", ["key"], jobs.MAX_UPDATE, tombstone_column="value")
    top = jobs.running_filtered_max(read_table_stream(spark, folder, "pm_readings"))
    run_available(
        jobs.changelog_writer(top, out, f"{run}/checkpoint", job, print_to_console=print_to_console)
    )
    return out


def max_pm10_stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous filtered PM10 maximum per place: updates with tombstones, folded."""
    return _filtered_max(spark, folder, "max_pm10_stream_table", False).table()


def print_pm10_max_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Print every update of the filtered PM10 maximum table as ``key, value``.

    Returns the published updates (key, value, batch_id); tombstones have a
    null value.
    """
    out = _filtered_max(spark, folder, "print_pm10_max_updates", True)
    return out.updates()


JOIN_LATE_ARRIVALS_SQL = readings.JOIN_GAS_WITH_PM_SQL


def join_late_arrivals(
    spark: SparkSession, folder: str, job: Job | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The five-minute gas-PM join over both histories read as streams, with
    24 hours of allowed lateness and checkpointed join state.

    Histories whose files were written in arrival order can be admitted in
    micro-batches of about ``max_bytes_per_trigger``.  Each is joined with the
    rows kept from earlier ones, which reach back little more than the allowed
    lateness, however long the history is.
    """
    job = job or Job.once(spark, "join_late_arrivals")
    gas, pm = (
        read_table_stream(spark, folder, table, max_bytes_per_trigger=max_bytes_per_trigger)
        for table in ("gas_readings", "pm_readings")
    )
    joined = StreamPairs(
        gas,
        pm.select("seq", "key", "event_time"),
        job.path("joined"),
        partial(joins.gas_with_pm, key="key", distance=schemas.SHORT_JOIN_WINDOW),
        time="event_time",
        distance=schemas.SHORT_JOIN_WINDOW,
        lateness=schemas.ALLOWED_LATENESS,
    )
    job.run({"joined": joined.writer()})
    return joined.table()
