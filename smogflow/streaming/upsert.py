"""Merging new messages into a stored table by their position in the topic.

The table is divided by topic partition and offset range.  Only the ranges that
really change are written again, so a repeated run costs one comparison and a
run over a week of messages leaves the files of all earlier weeks alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.streaming.versions import VersionedTable

OFFSETS_PER_PART = 4_000_000


def _part(keys: list[str], width: int) -> Column:
    """The range of a row: all its keys but the offset, then the offset in steps of ``width``."""
    *outer, offset = keys
    return F.concat_ws("-", *outer, F.floor(F.col(offset) / F.lit(width)).cast("string"))


def begin_table(table: VersionedTable, rows: DataFrame, keys: list[str], width: int = OFFSETS_PER_PART) -> None:
    """Store the first rows of a table, one per position; does nothing if the table has a version."""
    if table.latest().number < 0:
        parted = rows.withColumn("__part", _part(keys, width)).repartition("__part")
        table.write_parts(parted, "__part")


def merge_by_position(table: VersionedTable, incoming: DataFrame, keys: list[str], width: int = OFFSETS_PER_PART) -> int:
    """Put ``incoming`` rows in the place of those with the same ``keys`` (the last one an offset).

    Rows that share a position must be copies of each other; one stays.
    Returns how many parts of the table were written.
    """
    names = table.schema.names
    incoming = incoming.select(*names).withColumn("__part", _part(keys, width))
    touched = [r[0] for r in incoming.select("__part").distinct().collect()]
    existing = table.read(touched).withColumn("__part", _part(keys, width))
    # Rows that are stored already, column by column, change nothing.
    fresh = incoming.subtract(existing)
    changed = [r[0] for r in fresh.select("__part").distinct().collect()]
    if not changed:
        return 0
    values = [n for n in names if n not in keys]
    rows = existing.withColumn("__new", F.lit(0)).unionByName(incoming.withColumn("__new", F.lit(1)))
    rows = rows.where(F.col("__part").isin(changed))
    best = rows.groupBy("__part", *keys).agg(F.max(F.struct("__new", *values)).alias("__row"))
    merged = best.select("__part", *keys, *[F.col(f"__row.{v}").alias(v) for v in values])
    table.write_parts(merged.repartition("__part"), "__part")
    return len(changed)
