"""Long-running streaming jobs built from the operators.

Each ``*_writer`` function takes a streaming DataFrame and returns a
configured ``DataStreamWriter`` with its checkpoint; callers choose the
trigger and start it (see ``smogflow.streaming.runner``).  Aggregates run in
update mode and publish each micro-batch's changed keys; joins and row
streams run in append mode.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from smogflow.functions.text import key_value_line
from smogflow.schemas import PM10_ALERT_THRESHOLD
from smogflow.streaming.runner import RowBudget, first_rows_by
from smogflow.streaming.sinks import ChangelogFolder, placed

COUNT_UPDATE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
MAX_UPDATE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.IntegerType())]
)
AVERAGE_UPDATE = T.StructType(
    [T.StructField("stationLocation", T.StringType()), T.StructField("averagePM10", T.DoubleType())]
)


def running_count(readings: DataFrame, key: str = "stationLocation") -> DataFrame:
    """(key, value): running count of readings per place as text; update mode."""
    return (
        readings.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).cast("string").alias("value"))
    )


def running_filtered_max(
    readings: DataFrame, threshold: int = PM10_ALERT_THRESHOLD, key: str = "stationLocation"
) -> DataFrame:
    """(key, value): running maximum PM10 per place, null (a tombstone) while not above
    ``threshold``; update mode."""
    top = (
        readings.where(F.col(key).isNotNull() & F.col("pm10").isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max("pm10").alias("running_max"))
    )
    return top.select(
        "key", F.when(F.col("running_max") > F.lit(threshold), F.col("running_max")).alias("value")
    )


def running_average(readings: DataFrame, key: str = "stationLocation") -> DataFrame:
    """(stationLocation, averagePM10): running mean PM10 per place; update mode."""
    rows = readings.where(F.col(key).isNotNull() & F.col("pm10").isNotNull())
    return rows.groupBy(F.col(key).alias("stationLocation")).agg(
        (F.sum(F.col("pm10").cast("long")) / F.count(F.lit(1))).cast("double").alias("averagePM10")
    )


def print_updates(updates: DataFrame, key: str = "key", value: str = "value", out=None) -> None:
    """Print each update of a micro-batch as a ``key, value`` line on the driver console.

    Rows are streamed one partition at a time, so the driver never holds the
    whole batch.
    """
    out = out or sys.stdout
    for row in updates.select(key_value_line(F.col(key), F.col(value)).alias("line")).toLocalIterator():
        print(row.line, file=out)
    out.flush()


def changelog_writer(
    updates: DataFrame,
    folder: ChangelogFolder,
    checkpoint: str | None = None,
    name: str | None = None,
    print_to_console: bool = False,
) -> DataStreamWriter:
    """Publish a streaming aggregate's changed rows to ``folder`` after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder.write_batch(batch, batch_id)
        if print_to_console:
            print_updates(batch, *folder.schema.names[:2])

    return placed(updates.writeStream.outputMode("update").foreachBatch(publish), checkpoint, name)


def preview_writer(
    rows: DataFrame,
    folder: str,
    checkpoint: str,
    budget: RowBudget,
    order: list[str],
    name: str,
) -> DataStreamWriter:
    """Write the first ``budget.limit`` rows to arrive, by ``order`` within each
    micro-batch, to ``folder``; the caller stops the query once the budget is spent."""

    def take(batch: DataFrame, batch_id: int) -> None:
        want = budget.remaining
        if want <= 0:
            return
        first = first_rows_by(batch, order, want)
        first.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
        budget.take(first.count())

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
