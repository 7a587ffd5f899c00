"""Rows dealt out so that a task needs no more memory the longer a history is."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1 << 17


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys``, with about ``ROWS_PER_TASK`` rows in each partition.

    Left to itself, Spark merges small partitions until there are about as many
    as cores, and what a task sorts or groups grows with the table.  The rows
    are counted first, which takes a pass over the columns that filters need.
    """
    return rows.repartition(1 + rows.count() // ROWS_PER_TASK, *keys)
