"""Jobs that are stopped and started again under their name; versioned tables and upserts."""

import os

import pytest

from smogflow.plans import jobs, messages
from smogflow.streaming.job import Job
from smogflow.streaming.totals import PlaceTotals
from smogflow.streaming.upsert import begin_table, merge_by_position
from smogflow.streaming.versions import VersionedTable, list_names
from tests.conftest import as_multiset, data_dir

ODD = "odd"


@pytest.fixture
def arriving(spark, scratch):
    """A folder whose messages arrive in three parts; calling it brings the next part."""
    source = os.path.join(data_dir(), ODD)
    for name in ("gas_readings", "pm_readings", "schema_registry", "upgrade_schemas"):
        os.symlink(os.path.join(source, f"{name}.parquet"), f"{scratch}/{name}.parquet")
    parts = {}
    for name in ("sensor_messages", "upgrade_messages"):
        # By time, so that no message is too late for a join.
        whole = spark.read.parquet(os.path.join(source, f"{name}.parquet")).toPandas().sort_values("timestamp", ignore_index=True)
        parts[name] = whole.assign(__part=whole.index * 3 // len(whole))
    schema = spark.read.parquet(os.path.join(source, "sensor_messages.parquet")).schema

    def arrive(part):
        for name, rows in parts.items():
            some = rows[rows["__part"] == part].drop(columns="__part")
            spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    arrive.folder = scratch
    return arrive


@pytest.mark.parametrize(
    "job",
    [
        jobs.gas_count_job,
        jobs.pm10_max_job,
        jobs.gas_pm_join_job,
        jobs.station_status_job,
        jobs.tables_to_date_job,
        messages.ingest_gas_topic,
        messages.ingest_mixed_versions_job,
    ],
    ids=lambda job: job.__name__,
)
def test_a_job_continues_under_its_name(spark, arriving, job):
    for part in range(3):
        arriving(part)
        found = job(spark, arriving.folder, Job.named(spark, f"continued-{job.__name__}")).collect()
    assert found and as_multiset(found) == as_multiset(job(spark, os.path.join(data_dir(), ODD)).collect())


def test_a_finished_upsert_writes_nothing_again(spark, scratch):
    schema = "partition int, offset long, value string"
    table = VersionedTable(spark, f"{scratch}/t", spark.createDataFrame([], schema).schema, view_name="upserted")
    first = [(p, o, "old") for p in (0, 1) for o in range(0, 40, 3)]
    begin_table(table, spark.createDataFrame(first, schema), ["partition", "offset"], width=10)
    before = table.latest()
    incoming = spark.createDataFrame([(0, 3, "new"), (0, 4, "new"), (0, 4, "new"), (1, 0, "old")], schema)
    assert merge_by_position(table, incoming, ["partition", "offset"], width=10) == 1
    after = table.latest()
    assert {n for n in after.parts if after.parts[n] != before.parts.get(n)} == {"0-0"}
    assert merge_by_position(table, incoming, ["partition", "offset"], width=10) == 0
    assert table.latest() == after
    want = {(p, o): v for p, o, v in first} | {(0, 3): "new", (0, 4): "new"}
    assert sorted(map(tuple, table.read().collect())) == sorted((*k, v) for k, v in want.items())
    assert spark.table("upserted").count() == len(want)


def test_readers_see_whole_versions_also_after_a_restart(spark, scratch):
    schema = spark.createDataFrame([], "n long").schema
    writer = VersionedTable(spark, f"{scratch}/t", schema)
    assert writer.read().count() == 0
    writer.write(spark.range(3).toDF("n"))
    reading = VersionedTable(spark, f"{scratch}/t", schema).read()
    writer.write(spark.range(5).toDF("n"), keep=False)
    assert reading.count() == 3 and writer.read().count() == 5
    # A run that ends early leaves a data folder without a version, or half a commit file.
    spark.range(9).toDF("n").write.parquet(f"{scratch}/t/data/left")
    with open(f"{scratch}/t/commits/000000000002.json", "w") as file:
        file.write('{"parts": {"a"')
    again = VersionedTable(spark, f"{scratch}/t", schema)
    assert again.read().count() == 5
    assert [os.path.basename(f) for f in again.unused()] == ["left"]
    for n in range(6):
        again.write(spark.range(n).toDF("n"), keep=False)
    assert again.read().count() == 5 and again.latest().number == 8
    # Old folders of its own are gone; those of other runs are only reported.
    assert len(list_names(spark, f"{scratch}/t/data")) - len(again.unused()) == 3


def test_a_running_job_is_readable_and_stops_when_told(spark, arriving):
    import threading
    import time

    arriving(0)
    job = Job.named(spark, "running", trigger={"processingTime": "1 second"})
    runner = threading.Thread(target=jobs.processor_outputs_job, args=(spark, arriving.folder, job))
    runner.start()
    arriving(1)
    arriving(2)
    want = as_multiset(jobs.processor_outputs_job(spark, os.path.join(data_dir(), ODD)).where("output != 'joined'").collect())
    deadline = time.time() + 120
    while time.time() < deadline and not (len(job.queries) == 5 and all(q.lastProgress and q.lastProgress["numInputRows"] == 0 for q in job.queries.values())):
        time.sleep(1)
    job.stop()
    runner.join(60)
    assert not runner.is_alive()
    ended = jobs.processor_outputs_job(spark, arriving.folder, Job.named(spark, "running"))
    assert as_multiset(ended.where("output != 'joined'").collect()) == want


def test_totals_count_a_record_once_whatever_happens(spark, scratch, monkeypatch):
    def batch(offsets, place="Ptuj", pm10=20):
        rows = [("t", 0, o, i, pm10 is None, place, pm10) for i, o in enumerate(offsets)]
        return spark.createDataFrame(rows, "topic string, partition int, offset long, order long, is_gas boolean, stationLocation string, pm10 int")

    totals = PlaceTotals(spark, f"{scratch}/places", view_name="places_so_far")
    totals.take_in(batch([0, 1, 1, 32767, 32768]), "a", 0)
    totals.take_in(batch([0, 1, 1, 32767, 32768]), "a", 0)  # the same batch after a stop
    totals.take_in(batch([1, 32768, 5_000_000_000]), "a", 1)  # two late copies and a new record
    # A stop between the totals and the positions: the batch is repeated, and copies still don't count.
    with monkeypatch.context() as stopped:
        stopped.setattr(PlaceTotals, "_mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            totals.take_in(batch([7], "Koper", 5), "b", 0)
    again = PlaceTotals(spark, f"{scratch}/places", view_name="places_so_far")
    again.take_in(batch([7], "Koper", 5), "b", 0)
    again.take_in(batch([7, 8], "Koper", None), "b", 1)
    want = [("Koper", 1, None, 5.0), ("Ptuj", 0, 20, 20.0)]
    assert sorted(map(tuple, again.table().collect())) == want == sorted(map(tuple, spark.table("places_so_far").collect()))
    assert again.totals.read().where("stationLocation = 'Ptuj'").first()["readings"] == 5
    assert sorted(tuple(r) for r in again.changes.table().collect()) == want
