"""Every query that SQL can state is compared with DuckDB over the same tables,
on the smallest scale and on the tables with nulls, repeats and dirty values."""

import os

import pytest

from smogflow.plans import messages, quality, readings, streams
from tests.conftest import as_multiset, data_dir, duckdb_rows

CASES = [
    (readings.rekey_gas, readings.REKEY_GAS_SQL),
    (readings.rekey_pm, readings.REKEY_PM_SQL),
    (readings.gas_count_by_location, readings.GAS_COUNT_BY_LOCATION_SQL),
    (readings.max_pm10_by_location, readings.MAX_PM10_BY_LOCATION_SQL),
    (readings.max_pm10_alerts, readings.MAX_PM10_ALERTS_SQL),
    (readings.avg_pm10_by_location, readings.AVG_PM10_BY_LOCATION_SQL),
    (readings.daily_pm10_summary, readings.DAILY_PM10_SUMMARY_SQL),
    (readings.count_changelog, readings.COUNT_CHANGELOG_SQL),
    (readings.max_pm10_changelog, readings.MAX_PM10_CHANGELOG_SQL),
    (readings.avg_pm10_changelog, readings.AVG_PM10_CHANGELOG_SQL),
    (readings.changelog_to_table, readings.CHANGELOG_TO_TABLE_SQL),
    (readings.join_gas_with_pm, readings.JOIN_GAS_WITH_PM_SQL),
    (readings.join_all_measurements, readings.JOIN_ALL_MEASUREMENTS_SQL),
    (readings.join_location_mismatch, readings.JOIN_LOCATION_MISMATCH_SQL),
    (readings.pm10_alert_onsets, readings.PM10_ALERT_ONSETS_SQL),
    (readings.alert_episodes, readings.ALERT_EPISODES_SQL),
    (readings.late_arrival_report, readings.LATE_ARRIVAL_REPORT_SQL),
    (readings.station_gaps, readings.STATION_GAPS_SQL),
    (readings.place_name_variants, readings.PLACE_NAME_VARIANTS_SQL),
    (readings.pm10_alerts_by_normalized_place, readings.PM10_ALERTS_BY_NORMALIZED_PLACE_SQL),
    (quality.hourly_air_job, quality.HOURLY_AIR_SQL),
    (quality.clean_measurements_job, quality.CLEAN_MEASUREMENTS_SQL),
    (quality.sensor_agreement_job, quality.SENSOR_AGREEMENT_SQL),
    (quality.sensor_spikes_job, quality.SENSOR_SPIKES_SQL),
    (quality.eight_hour_means_job, quality.EIGHT_HOUR_MEANS_SQL),
    (quality.register_check_job, quality.REGISTER_CHECK_SQL),
    (readings.audit_published_tables_job, readings.AUDIT_PUBLISHED_TABLES_SQL),
    (readings.latest_pm10_per_station, readings.LATEST_PM10_PER_STATION_SQL),
    (readings.station_location_changes, readings.STATION_LOCATION_CHANGES_SQL),
    (readings.dedupe_gas_readings, readings.DEDUPE_GAS_READINGS_SQL),
    (readings.dedupe_pm_readings, readings.DEDUPE_PM_READINGS_SQL),
    (readings.collapse_resent_pm_records, readings.COLLAPSE_RESENT_PM_RECORDS_SQL),
    (quality.validate_gas_readings, quality.VALIDATE_GAS_READINGS_SQL),
    (quality.validate_pm_readings, quality.VALIDATE_PM_READINGS_SQL),
    (messages.avro_roundtrip, messages.AVRO_ROUNDTRIP_SQL),
    (streams.topic_scan, streams.TOPIC_SCAN_SQL),
    (streams.declare_gas_stream, streams.DECLARE_GAS_STREAM_SQL),
    (streams.declare_pm_stream, streams.DECLARE_PM_STREAM_SQL),
    (streams.stream_preview, streams.STREAM_PREVIEW_SQL),
    (streams.count_by_location_stream, streams.COUNT_BY_LOCATION_STREAM_SQL),
    (streams.avg_pm10_table, streams.AVG_PM10_TABLE_SQL),
    (streams.max_pm10_stream_table, streams.MAX_PM10_STREAM_TABLE_SQL),
    (streams.join_late_arrivals, streams.JOIN_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder = os.path.join(data_dir(), scale)
    df = query(spark, folder)
    got = df.collect()
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    assert as_multiset(got) == as_multiset(expected)
