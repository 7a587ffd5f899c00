"""Readers for the parquet tables the jobs work on.

Each table lives in ``<folder>/<name>.parquet``.  Batch reads go through the
vectorized parquet reader, so column pruning and filter pushdown reach the
scan.  Streaming reads use the file source with an explicit schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from smogflow import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gas_readings": schemas.GAS_HISTORY,
    "pm_readings": schemas.PM_HISTORY,
    "sensor_messages": schemas.ENVELOPE,
    "changelog_records": schemas.CHANGELOG,
    "schema_registry": schemas.SCHEMA_REGISTRY,
    "upgrade_messages": schemas.ENVELOPE,
    "upgrade_schemas": schemas.SCHEMA_REGISTRY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table, with its declared schema where it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of ``name`` from ``folder``: its existing files first, then new ones.

    The file source has no saved position on a first run and lists every file
    already there, which is the file-export form of reading a topic from the
    earliest offset.  The table may be one file or a folder of part files: the
    path is given as a pattern, which the file source accepts for either.

    Files are admitted by age, all at once or, with a limit on their number or
    size, in bounded micro-batches.  Set a limit only where files were written
    in the order their rows arrived.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(re.sub("t$", "[t]", table_path(folder, name)))


def read_parts_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a folder of parquet part files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
