"""Tasks that sort or group a history stay small however long it is."""

import pytest

from smogflow.operators import sensors, spread
from smogflow.plans import messages, quality, readings
from smogflow.streaming.job import Job
from tests.fixtures import at, gas_df, pm_df


@pytest.fixture
def folder(spark, scratch, monkeypatch):
    """Readings of three stations, one a minute, made up for the tests."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    minutes = [(i, i * 60_000, f"E{i % 3}", "Ptuj") for i in range(2000)]
    pm_df(spark, [(*row, 5 + row[0] % 20) for row in minutes]).write.parquet(f"{scratch}/pm_readings.parquet")
    gas_df(spark, [(*row, 1, 2, 3) for row in minutes]).write.parquet(f"{scratch}/gas_readings.parquet")
    stations = [(i, f"E{i}", "Ptuj", 46.4, 15.9, at(0), None) for i in range(3)]
    columns = "entry_id long, stationId string, place string, latitude double, longitude double, valid_from timestamp, valid_until timestamp"
    spark.createDataFrame(stations, columns).write.parquet(f"{scratch}/stations.parquet")
    return scratch


def dealt_by_size(df) -> bool:
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        readings.alert_episodes,
        readings.avg_pm10_changelog,
        readings.max_pm10_changelog,
    ],
)
def test_running_values_come_from_parts_of_bounded_size(spark, folder, query):
    assert dealt_by_size(query(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        quality.clean_measurements_job,
        quality.eight_hour_means_job,
        quality.hourly_air_job,
        quality.sensor_agreement_job,
    ],
)
def test_clean_measurements_come_from_parts_of_bounded_size(spark, folder, job):
    # One part for every 100 readings, where a shuffle has 4 parts by itself.
    assert len(job(spark, folder).inputFiles()) > 20


def test_levels_come_from_parts_of_bounded_size(spark, folder):
    assert dealt_by_size(sensors.with_level(quality.clean_measurements_job(spark, folder)))


@pytest.mark.parametrize("job", [quality.eight_hour_means_job, quality.hourly_air_job, quality.sensor_agreement_job])
def test_hourly_levels_come_from_parts_of_bounded_size(spark, folder, job):
    assert dealt_by_size(job(spark, folder))


def test_registered_stations_are_counted_without_pairing_them_with_hours(spark, folder):
    air = quality.hourly_air_job(spark, folder)
    assert {r["registered"] for r in air.collect()} == {3}
    assert "Join" not in air._jdf.queryExecution().executedPlan().toString()


def test_messages_are_written_without_a_sort(spark, folder, monkeypatch):
    setting, seen, run = "spark.sql.maxConcurrentOutputFileWriters", [], Job.run

    def watched(job, writers):
        seen.append(spark.conf.get(setting))
        run(job, writers)

    monkeypatch.setattr(Job, "run", watched)
    before = spark.conf.get(setting)
    assert messages.publish_measurements_job(spark, folder).count() > 0
    assert seen == ["2"] and spark.conf.get(setting) == before
