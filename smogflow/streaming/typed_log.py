"""Decoded messages kept as a log that any number of outputs read.

Topics are decoded once, by one query; every output reads the typed records
from its own position.  Messages that cannot be decoded stand in the same log,
with their reason, apart from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from smogflow import schemas
from smogflow.operators.ingest import ERROR_COLUMNS
from smogflow.streaming.sinks import append_to_folder
from smogflow.streaming.versions import make_folder

POSITION = ("topic", "partition", "offset", "timestamp")


class TypedLog:
    """The log in ``path`` of messages whose values hold ``record``."""

    def __init__(self, spark: SparkSession, path: str, record: T.StructType):
        self.spark = spark
        self.path = path
        self.record = record
        position = [f for f in schemas.ENVELOPE.fields if f.name in POSITION]
        added = [T.StructField(n, T.StringType()) for n in ("reason", "outcome")]
        ids = [T.StructField("key", T.StringType()), T.StructField("schema_id", T.IntegerType())]
        self.schema = T.StructType(sorted(position, key=lambda f: POSITION.index(f.name)) + ids + list(record.fields) + added)
        make_folder(spark, path)

    def writer(self, classified: DataFrame) -> DataStreamWriter:
        """Append classified messages, typed records and errors apart; each exactly once."""
        outcome = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("error"))
        rows = classified.withColumn("outcome", outcome).withColumn("key", F.col("key").cast("string"))
        return append_to_folder(rows.select(*self.schema.names), self.path, partition_by="outcome")

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The typed records as a stream; every query that reads it keeps its own position."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return self._decoded(reader.parquet(self.path))

    def records(self) -> DataFrame:
        """All typed records so far."""
        return self._decoded(self.spark.read.schema(self.schema).parquet(self.path))

    def errors(self) -> DataFrame:
        """All messages so far that could not be decoded, with the reason."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.where(F.col("outcome") == "error").select(*ERROR_COLUMNS)

    def _decoded(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("outcome") == "decoded").drop("reason", "outcome")
