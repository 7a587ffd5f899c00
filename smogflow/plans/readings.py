"""Batch queries over the decoded measurement histories (gas_readings, pm_readings)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.operators import aggregates, changelog, cleaning, history, joins, rekey
from smogflow.sources.tables import read_table


def _gas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gas_readings")


def _pm(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pm_readings")


# --- re-keying ---------------------------------------------------------------

REKEY_GAS_SQL = """
SELECT seq, stationLocation AS key, dateFrom AS value
FROM gas_readings
WHERE stationLocation IS NOT NULL AND dateFrom IS NOT NULL
"""


def rekey_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Each gas reading keyed by its place, with its start date as the value."""
    return rekey.rekey_gas(_gas(spark, folder))


REKEY_PM_SQL = """
SELECT seq, stationLocation AS key, pm10 AS value
FROM pm_readings
WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
"""


def rekey_pm(spark: SparkSession, folder: str) -> DataFrame:
    """Each PM reading keyed by its place, with PM10 as the value."""
    return rekey.rekey_pm(_pm(spark, folder))


# --- per-place aggregates ----------------------------------------------------------

GAS_COUNT_BY_LOCATION_SQL = """
SELECT stationLocation AS key, CAST(count(*) AS VARCHAR) AS value
FROM gas_readings
WHERE stationLocation IS NOT NULL
GROUP BY stationLocation
"""


def gas_count_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Gas readings per place over all time, the count as text."""
    return aggregates.gas_count_by_location(_gas(spark, folder))


MAX_PM10_BY_LOCATION_SQL = """
SELECT stationLocation AS key, max(pm10) AS value
FROM pm_readings
WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
GROUP BY stationLocation
"""


def max_pm10_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Largest PM10 reading per place over all time."""
    return aggregates.max_pm10_by_location(_pm(spark, folder))


MAX_PM10_ALERTS_SQL = """
SELECT stationLocation AS key, max(pm10) AS value
FROM pm_readings
WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
GROUP BY stationLocation
HAVING max(pm10) > 10
"""


def max_pm10_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Places that have seen PM10 above 10, with their maximum."""
    return aggregates.max_pm10_alerts(_pm(spark, folder))


AVG_PM10_BY_LOCATION_SQL = """
SELECT stationLocation, avg(pm10) AS averagePM10
FROM pm_readings
WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
GROUP BY stationLocation
"""


def avg_pm10_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Average PM10 per place over all time."""
    return aggregates.avg_pm10_by_location(_pm(spark, folder))


DAILY_PM10_SUMMARY_SQL = """
SELECT stationLocation, day,
       count(pm10) AS readings,
       count(*) FILTER (WHERE pm10 <= 0) AS faults,
       min(pm10) FILTER (WHERE pm10 > 0) AS min_pm10,
       max(pm10) FILTER (WHERE pm10 > 0) AS max_pm10,
       avg(pm10) FILTER (WHERE pm10 > 0) AS mean_pm10,
       count(*) FILTER (WHERE pm10 > 10) AS above_threshold
FROM (
  SELECT stationLocation, pm10,
         coalesce(
           CASE WHEN regexp_matches(dateFrom, '^[0-9]{2}/[0-9]{2}/[0-9]{2}$')
                THEN CAST(try_strptime(dateFrom, '%d/%m/%y') AS DATE) END,
           CASE WHEN regexp_matches(dateFrom, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(dateFrom, '%Y-%m-%d') AS DATE) END,
           CAST(timezone('Europe/Ljubljana', event_time) AS DATE)) AS day
  FROM pm_readings
  WHERE stationLocation IS NOT NULL
)
GROUP BY stationLocation, day
"""


def daily_pm10_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and sensor-local day: readings, faults, min/max/mean of valid
    PM10 and how many readings were above 10."""
    return aggregates.daily_pm10_summary(_pm(spark, folder))


# --- per-record changelogs ------------------------------------------------------------

COUNT_CHANGELOG_SQL = """
SELECT seq, stationLocation AS key,
       CAST(count(*) OVER (PARTITION BY stationLocation ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS value
FROM gas_readings
WHERE stationLocation IS NOT NULL
"""


def count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the running gas count per place, in arrival order."""
    keyed = rekey.rekey(_gas(spark, folder), "stationLocation", F.lit(1))
    return changelog.count_changelog(keyed)


MAX_PM10_CHANGELOG_SQL = """
SELECT seq, key, CASE WHEN m > 10 THEN m END AS value
FROM (
  SELECT seq, stationLocation AS key,
         max(pm10) OVER (PARTITION BY stationLocation ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM pm_readings
  WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
)
"""


def max_pm10_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the filtered running PM10 maximum: null while it is 10 or less."""
    return changelog.max_changelog(rekey.rekey_pm(_pm(spark, folder)))


AVG_PM10_CHANGELOG_SQL = """
SELECT seq, stationLocation AS key,
       avg(pm10) OVER (PARTITION BY stationLocation ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM pm_readings
WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
"""


def avg_pm10_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the running PM10 average per place, in arrival order."""
    return changelog.average_changelog(rekey.rekey_pm(_pm(spark, folder)))


CHANGELOG_TO_TABLE_SQL = """
SELECT topic, key, value
FROM (
  SELECT topic, key, value,
         row_number() OVER (PARTITION BY topic, key
                            ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM changelog_records
)
WHERE rn = 1 AND value IS NOT NULL
"""


def changelog_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The exported changelog topics folded into their current tables."""
    updates = read_table(spark, folder, "changelog_records")
    return changelog.fold_changelog(
        updates, ["topic", "key"], ["timestamp", "partition", "offset"]
    ).select("topic", "key", "value")


AUDIT_PUBLISHED_TABLES_SQL = f"""
WITH published AS ({CHANGELOG_TO_TABLE_SQL}),
recomputed AS (
  SELECT '{schemas.GAS_COUNT_TOPIC}' AS topic, key, CAST(value AS DOUBLE) AS value FROM ({GAS_COUNT_BY_LOCATION_SQL})
  UNION ALL SELECT '{schemas.PM10_MAX_TOPIC}', key, value FROM ({MAX_PM10_ALERTS_SQL})
  UNION ALL SELECT '{schemas.PM10_AVG_TOPIC}', stationLocation, averagePM10 FROM ({AVG_PM10_BY_LOCATION_SQL})
)
SELECT topic, key, p.value AS published, r.value AS recomputed,
       CASE WHEN regexp_full_match(p.value, '-?[0-9]+(\\.[0-9]+)?') THEN abs(TRY_CAST(p.value AS DOUBLE) - r.value) END AS off_by
FROM (SELECT * FROM published WHERE topic IN (SELECT topic FROM recomputed)) p FULL JOIN recomputed r USING (topic, key)
"""


def audit_published_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """The published count, maximum and average of each place beside what the histories give."""
    tables = {
        schemas.GAS_COUNT_TOPIC: gas_count_by_location(spark, folder),
        schemas.PM10_MAX_TOPIC: max_pm10_alerts(spark, folder),
        schemas.PM10_AVG_TOPIC: avg_pm10_by_location(spark, folder),
    }
    anew = [t.toDF("key", "value").select(F.lit(topic).alias("topic"), "key", F.col("value").cast("double")) for topic, t in tables.items()]
    published = changelog_to_table(spark, folder).where(F.col("topic").isin(*tables))
    return changelog.compare_tables(published, reduce(DataFrame.unionByName, anew))


# --- interval joins ------------------------------------------------------------------

JOIN_GAS_WITH_PM_SQL = """
SELECT g.*, p.seq AS pm_seq, greatest(g.event_time, p.event_time) AS join_time
FROM gas_readings g
JOIN pm_readings p
  ON g.key = p.key
 AND p.event_time BETWEEN g.event_time - INTERVAL 5 MINUTE AND g.event_time + INTERVAL 5 MINUTE
"""


def join_gas_with_pm(spark: SparkSession, folder: str) -> DataFrame:
    """Each gas reading once per PM reading with the same record key within 5 minutes."""
    return joins.gas_with_pm(
        _gas(spark, folder), _pm(spark, folder), key="key", distance=schemas.SHORT_JOIN_WINDOW
    )


_SIDE_BY_SIDE_SQL = """
SELECT g.seq AS s1_seq, p.seq AS s2_seq,
       g.stationId AS s1_stationId, g.latitude AS s1_latitude, g.longitude AS s1_longitude,
       g.stationLocation AS s1_stationLocation, g.dateFrom AS s1_dateFrom,
       g.dateUntil AS s1_dateUntil, g.co AS s1_co, g.o3 AS s1_o3, g.no2 AS s1_no2,
       p.stationId AS s2_stationId, p.latitude AS s2_latitude, p.longitude AS s2_longitude,
       p.stationLocation AS s2_stationLocation, p.dateFrom AS s2_dateFrom,
       p.dateUntil AS s2_dateUntil, p.pm10 AS s2_pm10
FROM gas_readings g
JOIN pm_readings p
  ON g.stationId = p.stationId
 AND p.event_time BETWEEN g.event_time - INTERVAL 30 MINUTE AND g.event_time + INTERVAL 30 MINUTE
"""

JOIN_ALL_MEASUREMENTS_SQL = _SIDE_BY_SIDE_SQL


def join_all_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Gas and PM readings side by side for the same station id within 30 minutes."""
    return joins.side_by_side(
        _gas(spark, folder), _pm(spark, folder), distance=schemas.LONG_JOIN_WINDOW
    )


JOIN_LOCATION_MISMATCH_SQL = f"""
SELECT s1_seq, s2_seq, s1_stationId AS stationId, s1_stationLocation, s2_stationLocation
FROM ({_SIDE_BY_SIDE_SQL})
WHERE s1_stationLocation IS DISTINCT FROM s2_stationLocation
"""


def join_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """30-minute pairs of one station id whose two readings name different places."""
    pairs = join_all_measurements(spark, folder)
    return pairs.where(~F.col("s1_stationLocation").eqNullSafe(F.col("s2_stationLocation"))).select(
        "s1_seq",
        "s2_seq",
        F.col("s1_stationId").alias("stationId"),
        "s1_stationLocation",
        "s2_stationLocation",
    )


# --- history questions --------------------------------------------------------------

PM10_ALERT_ONSETS_SQL = """
SELECT key, seq, event_time, pm10
FROM (
  SELECT stationLocation AS key, seq, event_time, pm10,
         row_number() OVER (PARTITION BY stationLocation ORDER BY seq) AS rn
  FROM pm_readings
  WHERE stationLocation IS NOT NULL AND pm10 > 10
)
WHERE rn = 1
"""


def pm10_alert_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the reading at which its running PM10 maximum first went above 10."""
    return history.alert_onsets(_pm(spark, folder))


LATEST_PM10_PER_STATION_SQL = """
SELECT stationId, event_time, seq, stationLocation, pm10
FROM (
  SELECT *, row_number() OVER (PARTITION BY stationId ORDER BY event_time DESC, seq DESC) AS rn
  FROM pm_readings
  WHERE stationId IS NOT NULL
)
WHERE rn = 1
"""


def latest_pm10_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's current PM10 reading: its latest record by record time."""
    return history.latest_per_station(_pm(spark, folder))


STATION_LOCATION_CHANGES_SQL = """
SELECT stationId, count(DISTINCT stationLocation) AS places,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (
  SELECT stationId, stationLocation, event_time FROM gas_readings
  UNION ALL
  SELECT stationId, stationLocation, event_time FROM pm_readings
)
WHERE stationId IS NOT NULL AND stationLocation IS NOT NULL
GROUP BY stationId
HAVING count(DISTINCT stationLocation) >= 2
"""


def station_location_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids that report under more than one place name across both histories."""
    return history.stations_with_several_places(_gas(spark, folder), _pm(spark, folder))


ALERT_EPISODES_SQL = """
SELECT key, min(seq) AS start_seq, max(seq) AS end_seq,
       arg_min(event_time, seq) AS start_time, arg_max(event_time, seq) AS end_time,
       count(*) AS readings, max(pm10) AS peak_pm10
FROM (
  SELECT stationLocation AS key, seq, event_time, pm10,
         sum(CASE WHEN pm10 > 10 THEN 0 ELSE 1 END) OVER (
           PARTITION BY stationLocation ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM pm_readings
  WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
)
WHERE pm10 > 10
GROUP BY key, run
"""


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of a place's consecutive PM readings above 10: when it started and
    ended, how many readings it held and its peak."""
    return history.alert_episodes(_pm(spark, folder))


LATE_ARRIVAL_REPORT_SQL = """
SELECT topic, day, count(*) AS rows,
       count(*) FILTER (WHERE delay_seconds > 86400) AS late_rows,
       max(delay_seconds) AS max_delay_seconds
FROM (
  SELECT topic, CAST(timezone('UTC', event_time) AS DATE) AS day,
         (epoch_us(max(event_time) OVER (PARTITION BY topic ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - epoch_us(event_time)) / 1e6
           AS delay_seconds
  FROM (
    SELECT 'sensor-gas' AS topic, seq, event_time FROM gas_readings
    UNION ALL
    SELECT 'sensor-pm' AS topic, seq, event_time FROM pm_readings
  )
  WHERE event_time IS NOT NULL
)
GROUP BY topic, day
"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and day: rows, rows more than 24 hours behind the newest record
    read before them, and the largest delay, in seconds."""
    return history.late_arrival_report(
        {schemas.GAS_TOPIC: _gas(spark, folder), schemas.PM_TOPIC: _pm(spark, folder)}
    )


STATION_GAPS_SQL = """
SELECT stationId, gap_start, gap_end, gap_seconds
FROM (
  SELECT stationId, lag(event_time) OVER (PARTITION BY stationId ORDER BY event_time) AS gap_start,
         event_time AS gap_end,
         (epoch_us(event_time)
          - epoch_us(lag(event_time) OVER (PARTITION BY stationId ORDER BY event_time))) / 1e6
           AS gap_seconds
  FROM (
    SELECT stationId, event_time FROM gas_readings
    UNION ALL
    SELECT stationId, event_time FROM pm_readings
  )
  WHERE stationId IS NOT NULL AND event_time IS NOT NULL
)
WHERE gap_seconds > 1800
"""


def station_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences longer than 30 minutes between a station's consecutive readings
    (gas or PM), to find sensors that went offline; stations normally report
    every few minutes."""
    return history.station_gaps(_gas(spark, folder), _pm(spark, folder))


PLACE_NAME_VARIANTS_SQL = """
SELECT place, spelling, rows
FROM (
  SELECT nfc_normalize(lower(trim(stationLocation))) AS place, stationLocation AS spelling,
         count(*) AS rows,
         count(*) OVER (PARTITION BY nfc_normalize(lower(trim(stationLocation)))) AS spellings
  FROM (
    SELECT stationLocation FROM gas_readings
    UNION ALL
    SELECT stationLocation FROM pm_readings
  )
  WHERE stationLocation IS NOT NULL
  GROUP BY stationLocation
)
WHERE spellings >= 2
"""


def place_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Places written more than one way (spaces, case, Unicode form), with the row
    count of each spelling across both histories."""
    return history.place_name_variants(_gas(spark, folder), _pm(spark, folder))


PM10_ALERTS_BY_NORMALIZED_PLACE_SQL = """
SELECT first(spelling ORDER BY n DESC, encode(spelling)) AS key, max(top) AS value
FROM (
  SELECT stationLocation AS spelling, count(*) AS n, max(pm10) AS top
  FROM pm_readings
  WHERE stationLocation IS NOT NULL AND pm10 IS NOT NULL
  GROUP BY stationLocation
)
GROUP BY nfc_normalize(lower(trim(spelling)))
HAVING max(top) > 10
"""


def pm10_alerts_by_normalized_place(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose largest PM10 reading is above 10, however their name is spelled."""
    return history.alerts_by_normalized_place(_pm(spark, folder))


# --- cleaning ----------------------------------------------------------------------

DEDUPE_GAS_READINGS_SQL = "SELECT DISTINCT * FROM gas_readings"
DEDUPE_PM_READINGS_SQL = "SELECT DISTINCT * FROM pm_readings"


def dedupe_gas_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The gas history with redelivered copies removed: one row per delivery."""
    return cleaning.drop_redelivered(_gas(spark, folder))


def dedupe_pm_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The PM history with redelivered copies removed: one row per delivery."""
    return cleaning.drop_redelivered(_pm(spark, folder))


PM_RECORD_IDENTITY = ["key", "event_time", *schemas.PM_FIELDS]

COLLAPSE_RESENT_PM_RECORDS_SQL = """
SELECT seq, event_time, partition, "offset", key, stationId, latitude, longitude,
       stationLocation, dateFrom, dateUntil, pm10
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY key, event_time, stationId, latitude, longitude, stationLocation,
                        dateFrom, dateUntil, pm10
           ORDER BY seq) AS rn
  FROM pm_readings
)
WHERE rn = 1
"""


def collapse_resent_pm_records(spark: SparkSession, folder: str) -> DataFrame:
    """PM records the producer sent more than once, collapsed into the earliest delivery."""
    return cleaning.collapse_resent(_pm(spark, folder), PM_RECORD_IDENTITY)
