"""Laws that tie the queries together, on the tables with nulls and repeats."""

import os

from pyspark.sql import functions as F

from smogflow.operators import changelog, cleaning
from smogflow.plans import readings
from tests.conftest import as_multiset, data_dir


def _odd():
    return os.path.join(data_dir(), "odd")


def test_last_count_per_key_is_the_total(spark):
    log = readings.count_changelog(spark, _odd())
    last = log.withColumn("n", F.col("value").cast("long")).groupBy("key").agg(F.max("n").alias("n"))
    totals = readings.gas_count_by_location(spark, _odd())
    assert as_multiset(last.select("key", F.col("n").cast("string")).collect()) == as_multiset(
        totals.collect()
    )


def test_folding_the_max_changelog_gives_the_alerts(spark):
    log = readings.max_pm10_changelog(spark, _odd())
    folded = changelog.fold_changelog(log.withColumn("v", F.col("value")), ["key"], ["seq", "v"])
    alerts = readings.max_pm10_alerts(spark, _odd())
    assert as_multiset(folded.select("key", "value").collect()) == as_multiset(alerts.collect())


def test_dedupe_is_idempotent(spark):
    once = readings.dedupe_pm_readings(spark, _odd())
    twice = cleaning.drop_redelivered(once)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_fold_of_folded_table_is_itself(spark):
    table = readings.changelog_to_table(spark, _odd())
    again = changelog.fold_changelog(
        table.withColumn("t", F.lit(0)), ["topic", "key"], ["t"]
    ).select("topic", "key", "value")
    assert as_multiset(again.collect()) == as_multiset(table.collect())


def test_onsets_have_the_alert_keys(spark):
    onsets = readings.pm10_alert_onsets(spark, _odd()).select("key")
    alerts = readings.max_pm10_alerts(spark, _odd()).select("key")
    assert as_multiset(onsets.collect()) == as_multiset(alerts.collect())
