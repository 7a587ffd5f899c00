"""Streaming jobs over the raw topics: the processor's count, filtered maximum and
join, the persistent side-by-side stream, the average table, the topic dump and
the preview.

Every job reads the topic export as a stream from the earliest offset, decodes
it against the schema registry, skips undecodable messages and keeps a
checkpoint per output.  Given a named ``Job``, it continues where the last run
of that name stopped, and takes live topics in place of the export; without
one, it works once through all there is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smogflow import schemas
from smogflow.functions.text import dump_line, record_json
from smogflow.operators import ingest, joins, sensors
from smogflow.plans.messages import decoding
from smogflow.sources.tables import read_table_stream
from smogflow.streaming import jobs
from smogflow.streaming.job import Job
from smogflow.streaming.runner import RowBudget, run_until, start_preview
from smogflow.streaming.sinks import ChangelogFolder, append_to_folder
from smogflow.streaming.totals import PlaceTotals
from smogflow.streaming.typed_log import TypedLog
from smogflow.streaming.versions import path_exists

COMPACT_EVERY = 20  # micro-batches of a published changelog


def _decodable(job: Job, folder: str, topic: str) -> DataFrame:
    """Classified messages of ``topic`` that decode, envelope columns kept (key as bytes)."""
    classified = ingest.classify_topic(job.topic_messages(folder, [topic]), job.schemas(folder), topic)
    return classified.where(F.col("reason").isNull()).drop("reason")


def _decoded(job: Job, folder: str, topic: str) -> DataFrame:
    """Typed records of ``topic`` with partition, offset, timestamp and the key as text."""
    return _decodable(job, folder, topic).select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        *schemas.RECORD_OF_TOPIC[topic].names,
    )


def gas_count_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Running gas count per place from the raw gas topic, published as a text changelog.

    Returns the changelog folded latest-per-key.
    """
    job = job or Job.once(spark, "gas_count_job")
    out = ChangelogFolder(
        spark, job.path("gas-count-by-location"), ["key"], jobs.COUNT_UPDATE, compact_every=COMPACT_EVERY
    )
    counts = jobs.running_count(_decoded(job, folder, schemas.GAS_TOPIC))
    job.run({"gas_count": jobs.changelog_writer(counts, out)})
    return out.table()


def pm10_max_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Running PM10 maximum per place from the raw PM topic, published only while above 10.

    Publishes a changelog with tombstones, prints each update to the console,
    and keeps the filtered table readable as the view ``pm10_max``.  Returns
    that table.
    """
    job = job or Job.once(spark, "pm10_max_job")
    out = ChangelogFolder(
        spark,
        job.path("pm10-max-by-location"),
        ["key"],
        jobs.MAX_UPDATE,
        tombstone_column="value",
        compact_every=COMPACT_EVERY,
        view_name="pm10_max",
    )
    top = jobs.running_filtered_max(_decoded(job, folder, schemas.PM_TOPIC))
    job.run({"pm10_max": jobs.changelog_writer(top, out, print_to_console=True)})
    return out.table()


def _joined_messages(gas: DataFrame, pm: DataFrame) -> DataFrame:
    """Each decodable gas message once per decodable PM message with the same key
    bytes within five minutes: the gas message's envelope, stamped with the later time."""
    p = pm.select(F.col("key").alias("__pm_key"), F.col("timestamp").alias("__pm_time"))
    pairs = joins.interval_join(
        gas, p, "key", "__pm_key", "timestamp", "__pm_time", schemas.SHORT_JOIN_WINDOW
    )
    return pairs.select(
        "partition",
        "offset",
        "key",
        "value",
        F.greatest(F.col("timestamp"), F.col("__pm_time")).alias("timestamp"),
        *schemas.GAS_FIELDS,
    )


def gas_pm_join_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Republish each gas message once per PM message with the same key within five
    minutes, to the ``joined-streams`` folder."""
    job = job or Job.once(spark, "gas_pm_join_job")
    gas, pm = (_decodable(job, folder, topic) for topic in (schemas.GAS_TOPIC, schemas.PM_TOPIC))
    joined = _joined_messages(gas, pm).select("partition", "offset", "key", "value", "timestamp")
    job.run({"joined": append_to_folder(joined, job.path("joined-streams"))})
    return spark.read.parquet(job.path("joined-streams"))


def all_measurements_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Gas and PM readings side by side for the same station id within thirty minutes,
    appended to the persistent output ``allmeasurements``."""
    job = job or Job.once(spark, "all_measurements_job")
    pairs = joins.side_by_side(
        _decoded(job, folder, schemas.GAS_TOPIC),
        _decoded(job, folder, schemas.PM_TOPIC),
        ids=("partition", "offset"),
        key="stationId",
        distance=schemas.LONG_JOIN_WINDOW,
        time="timestamp",
    )
    job.run({"allmeasurements": append_to_folder(pairs, job.path("allmeasurements"))})
    return spark.read.parquet(job.path("allmeasurements"))


def avg_pm10_table_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """The continuously updated table ``avgpm10_live`` of average PM10 per place from the raw PM topic."""
    job = job or Job.once(spark, "avg_pm10_table_job")
    table = ChangelogFolder(
        spark,
        job.path("avgpm10"),
        ["stationLocation"],
        jobs.AVERAGE_UPDATE,
        compact_every=COMPACT_EVERY,
        view_name="avgpm10_live",
    )
    averages = jobs.running_average(_decoded(job, folder, schemas.PM_TOPIC))
    job.run({"avgpm10": jobs.changelog_writer(averages, table)})
    return table.table()


def processor_outputs_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """The count, the filtered maximum and the five-minute join, started and stopped
    together on shared decoded inputs, one checkpoint per output.

    Each topic is decoded once, into a log of typed records that the outputs
    read.  Returns (output, key, value): the final count and maximum tables with
    values as text, and every joined pair with the gas record as compact JSON.
    """
    job = job or Job.once(spark, "processor_outputs_job")
    logs = {t: TypedLog(spark, job.path(f"messages/{t}"), record) for t, record in schemas.RECORD_OF_TOPIC.items()}
    gas, pm = logs[schemas.GAS_TOPIC], logs[schemas.PM_TOPIC]
    counts = ChangelogFolder(spark, job.path("count"), ["key"], jobs.COUNT_UPDATE, compact_every=COMPACT_EVERY)
    maxima = ChangelogFolder(
        spark, job.path("max"), ["key"], jobs.MAX_UPDATE, tombstone_column="value", compact_every=COMPACT_EVERY
    )
    later = pm.stream().select(F.col("key").alias("__pm_key"), F.col("timestamp").alias("__pm_time"))
    pairs = joins.interval_join(
        gas.stream(), later, "key", "__pm_key", "timestamp", "__pm_time", schemas.SHORT_JOIN_WINDOW
    )
    joined = pairs.select("key", record_json(schemas.GAS_RECORD).alias("value"))
    job.run(
        {
            "count": jobs.changelog_writer(jobs.running_count(gas.stream()), counts),
            "max": jobs.changelog_writer(jobs.running_filtered_max(pm.stream()), maxima),
            "joined": append_to_folder(joined, job.path("joined")),
        },
        feeding={f"decode {t}": decoding(job, folder, [t], log) for t, log in logs.items()},
    )
    outputs = {
        "count": counts.table(),
        "max": maxima.table().select("key", F.col("value").cast("string").alias("value")),
        "joined": spark.read.parquet(job.path("joined")),
    }
    return reduce(DataFrame.unionByName, [t.select(F.lit(o).alias("output"), "key", "value") for o, t in outputs.items()])


def station_status_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """The latest PM and gas reading of every station, as the table ``station_status``.

    Begins with both histories and goes on with both raw topics.  All four are
    read as streams by one query, whose state holds one row per station; late
    and repeated records change nothing.
    """
    job = job or Job.once(spark, "station_status_job")

    def aged(rows: DataFrame, time: str, live: int, partition: Column, place: str) -> DataFrame:
        """Of equally old records a message comes after the history, then the later place in it counts."""
        age = F.struct(F.col(time).alias("time"), F.lit(live).alias("live"), partition.alias("partition"), F.col(place).alias("place"))
        return rows.withColumn("age", age)

    latest = {}
    for topic, table in ((schemas.PM_TOPIC, "pm_readings"), (schemas.GAS_TOPIC, "gas_readings")):
        history = aged(read_table_stream(spark, folder, table), "event_time", 0, F.lit(0), "seq")
        live = aged(_decoded(job, folder, topic), "timestamp", 1, F.col("partition"), "offset")
        columns = ["age", *schemas.RECORD_OF_TOPIC[topic].names]
        latest[topic] = history.select(*columns).unionByName(live.select(*columns))
    status = sensors.station_status(latest[schemas.PM_TOPIC], latest[schemas.GAS_TOPIC])
    table = ChangelogFolder(
        spark, job.path("station_status"), ["stationId"], status.schema, compact_every=COMPACT_EVERY, view_name="station_status"
    )
    job.run({"station_status": jobs.changelog_writer(status, table)})
    return table.table()


def tables_to_date_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Gas count, largest and mean PM10 of each place from the histories up to the newest messages.

    The histories come first, then both exports of raw messages.  A later run
    of the same job adds what is new to the saved totals.  Undecodable messages
    stand with their reason in the job's message logs; the table can be read as
    ``place_totals`` while the job runs.
    """
    job = job or Job.once(spark, "tables_to_date_job")
    totals = PlaceTotals(spark, job.path("places"), view_name="place_totals")

    def adding(rows: DataFrame, source: str, order: str) -> DataStreamWriter:
        columns = ["topic", "partition", "offset", F.col(order).alias("order"), "is_gas", "stationLocation", "pm10"]
        rows = rows.withColumn("is_gas", F.col("topic") == schemas.GAS_TOPIC).select(*columns)
        return rows.writeStream.foreachBatch(lambda batch, batch_id: totals.take_in(batch, source, batch_id))

    for topic, table in ((schemas.PM_TOPIC, "pm_readings"), (schemas.GAS_TOPIC, "gas_readings")):
        history = read_table_stream(spark, folder, table).withColumn("topic", F.lit(topic))
        history = history if "pm10" in history.columns else history.withColumn("pm10", F.lit(None).cast("int"))
        job.run({table: adding(history, table, "seq")})
    for messages in ("sensor_messages", "upgrade_messages"):
        log = TypedLog(spark, job.path(messages), schemas.MEASUREMENT_RECORD)
        decode = decoding(job, folder, list(schemas.RECORD_OF_TOPIC), log, messages, "upgrade_schemas")
        job.run({messages: adding(log.stream(), messages, "offset")}, feeding={f"decode {messages}": decode})
    return totals.table()


def gas_topic_dump_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Every decodable gas message from the earliest offset as a text line
    ``offset = <n>, key = <key>, value = <json> ``.

    Each micro-batch is written once as text files, one folder per topic
    partition (``batch_id=<n>/partition=<p>``).  Returns the lines with their
    partition and the offset read back from the line.
    """
    job = job or Job.once(spark, "gas_topic_dump_job")
    lines = _decoded(job, folder, schemas.GAS_TOPIC).select(
        "partition",
        dump_line(F.col("offset"), F.col("key"), record_json(schemas.GAS_RECORD)).alias("line"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("partition").text(f"{job.path('lines')}/batch_id={batch_id}")

    job.run({"gas_topic_dump": lines.writeStream.foreachBatch(write)})
    text = spark.read.text(job.path("lines")) if path_exists(spark, job.path("lines")) else None
    if text is None or "partition" not in text.columns:  # no message, so no folder of a partition
        return spark.createDataFrame([], "partition int, offset long, line string")
    return text.select(
        F.col("partition").cast("int").alias("partition"),
        F.regexp_extract(F.col("value"), r"^offset = (-?[0-9]+), ", 1).cast("long").alias("offset"),
        F.col("value").alias("line"),
    )


PREVIEW_ROWS = 10


def gas_stream_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten decodable gas records to arrive on the raw gas topic; the query
    then stops itself.  Within a partition, records are taken in offset order."""
    job = Job.once(spark, "gas_stream_preview_job")
    budget = RowBudget(PREVIEW_ROWS)
    rows = _decodable(job, folder, schemas.GAS_TOPIC).select(
        "partition", "offset", *schemas.GAS_FIELDS
    )
    query = start_preview(
        jobs.preview_writer(
            rows, job.path("out"), job.path("checkpoint"), budget, ["offset", "partition"], "gas_stream_preview"
        )
    )
    run_until(query, budget)
    return spark.read.parquet(job.path("out")).select("partition", "offset", *schemas.GAS_FIELDS)
