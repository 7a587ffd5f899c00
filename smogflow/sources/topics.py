"""Keyed topics as envelope rows: live Kafka topics or their parquet export.

Both forms give the columns a Kafka source delivers (binary key and value,
topic, partition, offset, timestamp).  With no saved position a query starts
from the earliest offset; a restarted query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.sources.tables import read_table, read_table_stream

EXPORT_TABLE = "sensor_messages"


def read_kafka_topics(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], streaming: bool = True, **options
) -> DataFrame:
    """Envelope rows of ``topics`` from a Kafka cluster, from the earliest offset."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*schemas.ENVELOPE.names)


def read_topic_export(
    spark: SparkSession,
    folder: str,
    topics: list[str] | None = None,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
    table: str = EXPORT_TABLE,
) -> DataFrame:
    """Envelope rows of ``topics`` from the parquet export ``table`` in ``folder``.

    The envelope schema is declared, never inferred.  A filter on ``topic``
    reaches the scan (and prunes whole folders when the export is partitioned
    by topic).
    """
    if streaming:
        df = read_table_stream(spark, folder, table, max_files_per_trigger)
    else:
        df = read_table(spark, folder, table)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def key_text(key: Column) -> Column:
    """A record key as UTF-8 text; a null key stays null."""
    return key.cast("string")
