"""Sinks that publish streaming results as folders of parquet files.

``ChangelogFolder`` keeps a table's updates: every micro-batch's changed rows
become part of a new version of the folder, and a repeated micro-batch changes
nothing.  Reading folds the updates latest-per-key by batch id, with a null
value deleting the key.  ``compact`` puts the folded table in the place of the
updates, so readers need not replay every update.  It keeps each row's batch id
and the deleted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from smogflow.operators.changelog import fold_changelog
from smogflow.streaming.versions import VersionedTable


class ChangelogFolder:
    """A keyed table kept as the updates of each micro-batch.

    ``keys`` name the key columns; the other columns of the written rows are
    values, and a row whose ``tombstone_column`` is null deletes its key.
    After every ``compact_every`` batches the updates are folded.  With
    ``view_name`` the current table can be queried under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: T.StructType,
        tombstone_column: str | None = None,
        compact_every: int | None = None,
        view_name: str | None = None,
    ):
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.tombstone_column = tombstone_column
        self.compact_every = compact_every
        self.view_name = view_name
        with_id = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        self.stored = VersionedTable(spark, path, with_id)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changed rows; safe to repeat for the same batch."""
        version = self.stored.latest()
        if version.done.get("batch", -1) < batch_id:
            self.stored.write(updates.withColumn("batch_id", F.lit(batch_id).cast("long")), done={"batch": batch_id})
            if self.compact_every and len(version.parts) >= self.compact_every:
                self.compact()
        if self.view_name:
            self.register(self.view_name)

    def updates(self) -> DataFrame:
        """All stored updates with their ``batch_id``."""
        return self.stored.read()

    def table(self) -> DataFrame:
        """The current table: latest update per key, deleted keys left out."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        ups = self.updates().withColumn("__row", F.struct(*values))
        folded = fold_changelog(ups, self.keys, ["batch_id"], value="__row")
        out = folded.select(*self.keys, *[F.col(f"__row.{v}").alias(v) for v in values])
        if self.tombstone_column:
            out = out.where(F.col(self.tombstone_column).isNotNull())
        return out

    def compact(self) -> None:
        """Put the latest update of each key in the place of all updates."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = self.updates().groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("__row")
        )
        self.stored.write(latest.select(*self.keys, "__row.*"), keep=False)
        if self.view_name:
            self.register(self.view_name)

    def register(self, name: str) -> None:
        """Make the current table queryable as ``name`` in SQL.

        With ``view_name`` set, the view is re-registered after every batch,
        so it always shows the batches completed so far.
        """
        self.table().createOrReplaceTempView(name)


def append_to_folder(
    df: DataFrame, folder: str, checkpoint: str | None = None, name: str | None = None, partition_by: str | None = None
) -> DataStreamWriter:
    """A writer that appends ``df``'s rows to a parquet folder (exactly once)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", folder)
    writer = writer.partitionBy(partition_by) if partition_by else writer
    return placed(writer, checkpoint, name)


def placed(writer: DataStreamWriter, checkpoint: str | None, name: str | None) -> DataStreamWriter:
    """``writer`` with its checkpoint and name, where they are given; a job sets its own."""
    writer = writer.option("checkpointLocation", checkpoint) if checkpoint else writer
    return writer.queryName(name) if name else writer


def kafka_writer(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    name: str,
    output_mode: str = "append",
):
    """A writer that publishes ``key`` and ``value`` columns to a Kafka topic.

    Use ``output_mode="update"`` for an aggregate's changelog: each micro-batch
    sends the keys it changed, and a null value is a tombstone.  The Kafka sink
    delivers at least once, so consumers fold updates latest-per-key.
    """
    return (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .writeStream.format("kafka")
        .outputMode(output_mode)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
