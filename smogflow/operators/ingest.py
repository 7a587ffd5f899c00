"""Decoding raw topic messages into typed measurement rows.

A message decodes when its value is the magic byte ``00``, a 4-byte schema id
registered for the topic's ``<topic>-value`` subject, and exactly one Avro
record of that schema.  Its fields are taken over by name, so messages of
several schema versions give one table.  Anything else is set aside with the
first reason that applies, and the job carries on:

``null_value``      the value is null
``too_short``       fewer than 5 bytes
``bad_magic``       the first byte is not 00
``unknown_schema``  the id is not registered for the topic's subject
``bad_body``        the body is not exactly one record (cut short, trailing
                    bytes, bad varint, negative length or invalid UTF-8)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogflow import schemas
from smogflow.functions import avro

NULL_VALUE = "null_value"
TOO_SHORT = "too_short"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

ERROR_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "reason")


def writer_schemas(registry: DataFrame, topic: str) -> tuple[dict[int, avro.WriterSchema], dict[str, object]]:
    """The schemas registered under ``<topic>-value`` by id, and the defaults of the highest version.

    A subject has one row per version, so reading them here is cheap.
    """
    rows = (
        registry.where(F.col("subject") == F.lit(f"{topic}-value"))
        .where(F.upper(F.col("schema_type")) == F.lit("AVRO"))
        .select("version", "schema_id", "schema_text")
        .collect()
    )
    writers = {r.schema_id: avro.WriterSchema.parse(r.schema_text) for r in sorted(rows)}
    foreign = [number for number, writer in writers.items() if writer is None]
    if foreign:
        raise ValueError(f"schemas {foreign} of {topic} are not flat records")
    latest = next(reversed(writers.values()), None)
    return writers, latest.defaults if latest else {}


def classify_topic(
    envelopes: DataFrame, registry: DataFrame, topic: str, record: T.StructType | None = None
) -> DataFrame:
    """Messages of ``topic`` with their decoded fields and ``reason`` (null when decoded).

    ``envelopes`` holds rows shaped like a Kafka source (binary key and value,
    topic, partition, offset, timestamp), batch or streaming; ``registry`` is
    the batch table of registered schemas, read when this is called.  Each
    message is read with the schema it was written with.  The envelope columns
    are kept as they are.
    """
    record = record or schemas.RECORD_OF_TOPIC[topic]
    writers, defaults = writer_schemas(registry, topic)
    value, written = F.col("value"), F.col("__schema_id")
    msgs = envelopes.where(F.col("topic") == F.lit(topic)).withColumn("__schema_id", avro.frame_schema_id(value))
    msgs = avro.decode_versions(msgs, "value", "__schema_id", writers, record, defaults, ok_col="__body_ok")
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(F.octet_length(value) < avro.HEADER_BYTES, F.lit(TOO_SHORT))
        .when(~avro.has_magic(value), F.lit(BAD_MAGIC))
        .when(~written.isin(list(writers)), F.lit(UNKNOWN_SCHEMA))
        .when(~F.col("__body_ok"), F.lit(BAD_BODY))
    )
    return msgs.withColumn("reason", reason).drop("__schema_id", "__body_ok")


def decoded(classified: DataFrame, record: T.StructType) -> DataFrame:
    """Decodable messages as (partition, offset, timestamp, key, fields...), key as text."""
    return classified.where(F.col("reason").isNull()).select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        *[f.name for f in record.fields],
    )


def errors(classified: DataFrame) -> DataFrame:
    """Undecodable messages as (topic, partition, offset, timestamp, key, reason), key as text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        "reason",
    )


def decode_topic(envelopes: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """Typed records of one topic; undecodable messages are skipped."""
    record = schemas.RECORD_OF_TOPIC[topic]
    return decoded(classify_topic(envelopes, registry, topic, record), record)


def decode_errors(envelopes: DataFrame, registry: DataFrame, topics=None) -> DataFrame:
    """The error stream of all measurement topics."""
    out = None
    for topic in topics or schemas.RECORD_OF_TOPIC:
        part = errors(classify_topic(envelopes, registry, topic))
        out = part if out is None else out.unionByName(part)
    return out


def error_counts(error_rows: DataFrame) -> DataFrame:
    """(topic, reason, n): undecodable messages per topic and reason."""
    return error_rows.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))


def latest_by_position(history: DataFrame, record: T.StructType) -> DataFrame:
    """One row of a readings history for each (partition, offset), without ``seq``.

    Among rows sharing a position the largest ``seq`` wins, picked with ``max``
    over a struct, a partial aggregate.
    """
    fields = ["event_time", "key", *record.names]
    best = history.groupBy("partition", "offset").agg(F.max(F.struct("seq", *fields)).alias("row"))
    return best.select("partition", "offset", *[F.col(f"row.{c}").alias(c) for c in fields])
