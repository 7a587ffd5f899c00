"""Tables stored as folders of part files read like those stored as one file."""

import os

import pytest

from smogflow.plans import jobs, messages, streams
from smogflow.streaming.sinks import ChangelogFolder
from tests.conftest import as_multiset, data_dir

TABLES = ["gas_readings", "pm_readings", "sensor_messages", "schema_registry"]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir(), "odd", f"{name}.parquet"))
        order = "seq" if "seq" in table.columns else table.columns[0]
        table.repartitionByRange(3, order).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        streams.count_by_location_stream,
        streams.avg_pm10_table,
        streams.stream_preview,
        streams.topic_scan,
        messages.decode_gas_messages,
        messages.decode_pm_messages,
        messages.decode_error_stream,
        messages.ingest_pm_topic,
        jobs.gas_count_job,
        jobs.gas_topic_dump_job,
    ],
    ids=lambda q: q.__name__,
)
def test_part_files_give_the_same_result(spark, parts, query):
    whole = query(spark, os.path.join(data_dir(), "odd")).collect()
    assert whole and as_multiset(query(spark, parts).collect()) == as_multiset(whole)


def test_topic_without_messages_gives_empty_results(spark, scratch):
    for name in ("sensor_messages", "schema_registry"):
        table = spark.read.parquet(os.path.join(data_dir(), "sf0.001", f"{name}.parquet"))
        table = table.where("topic != 'sensor-gas'") if "topic" in table.columns else table
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.gas_topic_dump_job(spark, scratch).count() == 0
    assert messages.decode_gas_messages(spark, scratch).count() == 0
    assert messages.decode_pm_messages(spark, scratch).count() > 0


def test_deleted_keys_stay_deleted_after_a_restart_and_compaction(spark, scratch):
    def table():
        schema = spark.createDataFrame([], "key string, value string").schema
        return ChangelogFolder(spark, f"{scratch}/t", ["key"], schema, tombstone_column="value")

    first = table()
    first.write_batch(spark.createDataFrame([("a", "1"), ("b", "1")], "key string, value string"), 0)
    again = table()
    again.write_batch(spark.createDataFrame([("a", None)], "key string, value string"), 1)
    reading = again.table()
    again.compact()
    assert [tuple(r) for r in reading.collect()] == [("b", "1")]
    again.compact()
    assert [tuple(r) for r in again.table().collect()] == [("b", "1")]
