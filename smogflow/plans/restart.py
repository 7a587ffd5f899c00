"""Resuming a streaming count from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogflow import schemas
from smogflow.sources.tables import read_parts_stream
from smogflow.streaming import jobs
from smogflow.streaming.runner import run_available
from smogflow.streaming.sinks import ChangelogFolder


def gas_count_changelog(spark: SparkSession, run: str) -> ChangelogFolder:
    """The count changelog a ``run_gas_count`` run publishes under ``run``."""
    return ChangelogFolder(spark, f"{run}/gas-count-by-location", ["key"], jobs.COUNT_UPDATE)


def run_gas_count(spark: SparkSession, source_folder: str, run: str) -> DataFrame:
    """Run the per-place gas count over the readings files in ``source_folder``
    until it has processed every file there, then stop.

    The query is named ``gas_count`` and keeps its position and state in
    ``<run>/checkpoint``: calling this again after more files arrive resumes
    where the last run stopped, so each reading is counted exactly once.
    Returns the published changelog folded into the current table.
    """
    out = gas_count_changelog(spark, run)
    counts = jobs.running_count(read_parts_stream(spark, source_folder, schemas.GAS_HISTORY))
    run_available(jobs.changelog_writer(counts, out, f"{run}/checkpoint", "gas_count"))
    return out.table()
