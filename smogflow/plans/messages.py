"""Queries over raw topic messages: decoding, error accounting, encoding and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from smogflow import schemas
from smogflow.functions import avro
from smogflow.operators import ingest
from smogflow.session import unsorted_writes
from smogflow.sources.tables import read_table, read_table_stream
from smogflow.sources.topics import read_topic_export
from smogflow.streaming.job import Job
from smogflow.streaming.sinks import append_to_folder
from smogflow.streaming.typed_log import TypedLog
from smogflow.streaming.upsert import begin_table, merge_by_position
from smogflow.streaming.versions import VersionedTable


def decoding(job: Job, folder: str, topics: list[str], log: TypedLog, messages: str = "sensor_messages", registry: str = "schema_registry") -> DataStreamWriter:
    """A writer that decodes ``topics`` into ``log``, each message once."""
    registered, rows = job.schemas(folder, registry), None
    for topic in topics:
        envelopes = job.topic_messages(folder, [topic], messages)
        classified = ingest.classify_topic(envelopes, registered, topic, log.record)
        classified = classified.withColumn("schema_id", avro.frame_schema_id(F.col("value")))
        rows = classified if rows is None else rows.unionByName(classified)
    return log.writer(rows)


def _decoded(spark: SparkSession, folder: str, topic: str, job: Job) -> DataFrame:
    log = TypedLog(spark, job.path("messages"), schemas.RECORD_OF_TOPIC[topic])
    job.run({"decode": decoding(job, folder, [topic], log)})
    return log.records().drop("topic", "schema_id")


def decode_gas_messages(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Typed gas records from the raw gas topic; undecodable messages go to the error output."""
    return _decoded(spark, folder, schemas.GAS_TOPIC, job or Job.once(spark, "decode_gas_messages"))


def decode_pm_messages(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Typed PM records from the raw PM topic; undecodable messages go to the error output."""
    return _decoded(spark, folder, schemas.PM_TOPIC, job or Job.once(spark, "decode_pm_messages"))


def decode_error_stream(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Every undecodable message of both topics with its reason, appended to the
    named error output ``decode_errors`` as a stream."""
    job = job or Job.once(spark, "decode_errors")
    errors = ingest.decode_errors(job.topic_messages(folder), job.schemas(folder))
    job.run({"decode_errors": append_to_folder(errors, job.path("decode_errors"))})
    return spark.read.parquet(job.path("decode_errors")).select(*ingest.ERROR_COLUMNS)


def decode_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages of each topic failed to decode, by reason."""
    envelopes = read_topic_export(spark, folder, streaming=False)
    registry = read_table(spark, folder, "schema_registry")
    return ingest.error_counts(ingest.decode_errors(envelopes, registry))


AVRO_ROUNDTRIP_SQL = """
SELECT seq, stationId, latitude, longitude, stationLocation, dateFrom, dateUntil, co, o3, no2
FROM gas_readings
WHERE stationId IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND stationLocation IS NOT NULL AND dateFrom IS NOT NULL AND dateUntil IS NOT NULL
  AND co IS NOT NULL AND o3 IS NOT NULL AND no2 IS NOT NULL
"""


def avro_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Gas history rows encoded as framed Avro messages and decoded back."""
    gas = read_table(spark, folder, "gas_readings")
    complete = gas.where(
        F.greatest(*[F.col(c).isNull().cast("int") for c in schemas.GAS_FIELDS]) == 0
    )
    framed = avro.encode_record(
        complete.select("seq", *schemas.GAS_FIELDS), schemas.GAS_RECORD, schemas.GAS_SCHEMA_ID
    ).select("seq", "value")
    back = avro.decode_record(framed, "value", schemas.GAS_RECORD)
    return back.select("seq", *schemas.GAS_FIELDS)


# --- publishing ---------------------------------------------------------------------


def framed_messages(readings: DataFrame, topic: str) -> DataFrame:
    """Readings of a history as messages of ``topic``, those that cannot be encoded marked.

    A message has ``seq``, ``topic``, ``key`` (the station id as UTF-8 bytes),
    ``value`` (the framed Avro record) and ``timestamp`` (the record time).  A
    row with a null schema field has no value; its ``outcome`` is ``rejected``
    and it keeps its fields, which messages leave out.
    """
    record = schemas.RECORD_OF_TOPIC[topic]
    schema_id = schemas.GAS_SCHEMA_ID if topic == schemas.GAS_TOPIC else schemas.PM_SCHEMA_ID
    rejected = F.col("value").isNull()
    return avro.encode_record(readings, record, schema_id).select(
        "seq",
        F.lit(topic).alias("topic"),
        F.col("stationId").cast("binary").alias("key"),
        "value",
        F.col("event_time").alias("timestamp"),
        *[F.when(rejected, F.col(name)).alias(name) for name in record.names],
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("message")).alias("outcome"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send framed messages to their topics on a Kafka cluster."""
    (
        messages.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def publish_measurements_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Typed gas and PM readings encoded as framed Avro messages keyed by station id.

    Each history is read once, as a stream, and every reading is written once:
    a later run of the same job publishes only what has been added since.
    Messages and the rows set aside for a missing field stand apart in one
    folder per topic.
    """
    job = job or Job.once(spark, "publish_measurements")
    tables = {schemas.GAS_TOPIC: "gas_readings", schemas.PM_TOPIC: "pm_readings"}
    writers = {}
    for topic, table in tables.items():
        framed = framed_messages(read_table_stream(spark, folder, table), topic)
        writers[topic] = append_to_folder(framed, job.path(f"messages/{topic}"), partition_by="outcome")
    with unsorted_writes(spark, folders=2):
        job.run(writers)
    published = [spark.read.parquet(job.path(f"messages/{topic}")).where("outcome = 'message'") for topic in tables]
    columns = ["seq", "topic", "key", "value", "timestamp"]
    return published[0].select(*columns).unionByName(published[1].select(*columns))


# --- ingest ---------------------------------------------------------------------------


def _upserting(log: TypedLog, table: VersionedTable, keys: list[str], rename: dict[str, str]) -> DataStreamWriter:
    """A writer that merges the records of ``log`` into ``table`` as they come."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_position(table, batch.withColumnsRenamed(rename), keys)

    return log.stream().writeStream.foreachBatch(merge)


def _ingest(spark: SparkSession, folder: str, topic: str, table: str, job: Job) -> DataFrame:
    record = schemas.RECORD_OF_TOPIC[topic]
    keys, delivery = ["partition", "offset"], {f.name: f for f in schemas.DELIVERY_COLUMNS.fields}
    columns = [delivery[c] for c in (*keys, "event_time", "key")]
    stored = VersionedTable(spark, job.path(table), T.StructType(columns + list(record.fields)), view_name=f"{table}_live")
    history = read_table(spark, folder, table)
    begin_table(stored, ingest.latest_by_position(history, record), keys)
    log = TypedLog(spark, job.path("messages"), record)
    job.run(
        {"upsert": _upserting(log, stored, keys, {"timestamp": "event_time"})},
        feeding={"decode": decoding(job, folder, [topic], log)},
    )
    return stored.read()


def ingest_gas_topic(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Keep the gas readings table up to date with the raw gas topic, by (partition, offset).

    The table begins as a copy of the history; later runs of the same job only
    add what is new.  Returns the table.
    """
    return _ingest(spark, folder, schemas.GAS_TOPIC, "gas_readings", job or Job.once(spark, "ingest_gas_topic"))


def ingest_pm_topic(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Keep the PM readings table up to date with the raw PM topic, by (partition, offset)."""
    return _ingest(spark, folder, schemas.PM_TOPIC, "pm_readings", job or Job.once(spark, "ingest_pm_topic"))


def ingest_mixed_versions_job(spark: SparkSession, folder: str, job: Job | None = None) -> DataFrame:
    """Both topics of the week in which producers were upgraded, as one typed table.

    Every message is read with the schema it was written with.  Fields that an
    older version lacks take the default of the newest one.  Returns the table,
    one row for each message that decodes.
    """
    job = job or Job.once(spark, "ingest_mixed_versions")
    keys, record = ["topic", "partition", "offset"], schemas.MEASUREMENT_RECORD
    log = TypedLog(spark, job.path("messages"), record)
    table = VersionedTable(spark, job.path("measurements"), T.StructType(log.schema.fields[:-2]), view_name="measurements")
    topics = list(schemas.RECORD_OF_TOPIC)
    job.run(
        {"measurements": _upserting(log, table, keys, {})},
        feeding={"decode": decoding(job, folder, topics, log, "upgrade_messages", "upgrade_schemas")},
    )
    return table.read()
