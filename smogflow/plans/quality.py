"""Schema validation of the measurement histories, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.operators import aggregates, cleaning, sensors
from smogflow.session import run_folder
from smogflow.sources.tables import read_table
from smogflow.streaming.versions import path_exists


def validate_readings(checked: DataFrame, folder: str) -> tuple[str, str]:
    """Write the checked rows once, split by outcome: rows without a reason go
    to the clean table ``<folder>/outcome=clean``, the others, with their reason,
    to the quarantine output ``<folder>/outcome=quarantine``.

    One scan and one write: the outcome is a partition column, so the two
    outputs never need the input computed twice.  ``folder`` must not exist
    yet.  Returns (clean, quarantine) paths.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(folder)
    return f"{folder}/outcome=clean", f"{folder}/outcome=quarantine"


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _validate(spark: SparkSession, folder: str, table: str, fields: tuple[str, ...]) -> DataFrame:
    run = run_folder(spark, f"validate_{table}")
    checked = cleaning.with_quarantine_reason(read_table(spark, folder, table), fields)
    clean_path, quarantine_path = validate_readings(checked, f"{run}/validated")
    schema = checked.schema
    clean = _read_or_empty(spark, clean_path, schema).select("seq", "reason")
    quarantined = _read_or_empty(spark, quarantine_path, schema).select("seq", "reason")
    return clean.unionByName(quarantined)


def _reason_sql(table: str, fields: tuple[str, ...]) -> str:
    missing = " OR ".join(f"{f} IS NULL" for f in fields)
    coord = r"'^-?[0-9]+\.[0-9]+$'"
    day = r"'^[0-9]{2}/[0-9]{2}/[0-9]{2}$'"

    def is_day(c: str) -> str:
        return f"(regexp_matches({c}, {day}) AND try_strptime({c}, '%d/%m/%y') IS NOT NULL)"

    return f"""
SELECT seq,
       CASE WHEN {missing} THEN 'missing_field'
            WHEN NOT (regexp_matches(latitude, {coord}) AND regexp_matches(longitude, {coord}))
                 THEN 'bad_coordinate'
            WHEN NOT ({is_day('dateFrom')} AND {is_day('dateUntil')}) THEN 'bad_date'
       END AS reason
FROM {table}
"""


VALIDATE_GAS_READINGS_SQL = _reason_sql("gas_readings", schemas.GAS_FIELDS)
VALIDATE_PM_READINGS_SQL = _reason_sql("pm_readings", schemas.PM_FIELDS)


def validate_gas_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, reason) for every gas history row; rows with a reason are quarantined."""
    return _validate(spark, folder, "gas_readings", schemas.GAS_FIELDS)


def validate_pm_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, reason) for every PM history row; rows with a reason are quarantined."""
    return _validate(spark, folder, "pm_readings", schemas.PM_FIELDS)


CLEAN_MEASUREMENTS_SQL = """
WITH valid AS (
  SELECT stationId, event_time, pollutant, min_by(value, seq) AS value
  FROM (
    SELECT stationId, event_time, seq, 'pm10' AS pollutant, pm10 AS value FROM pm_readings
    UNION ALL SELECT stationId, event_time, seq, 'co', co FROM gas_readings
    UNION ALL SELECT stationId, event_time, seq, 'o3', o3 FROM gas_readings
    UNION ALL SELECT stationId, event_time, seq, 'no2', no2 FROM gas_readings
  )
  WHERE value > 0
  GROUP BY ALL
)
SELECT v.stationId, event_time, pollutant, value, place, latitude, longitude
FROM valid v JOIN stations s
  ON v.stationId = s.stationId AND valid_from <= event_time AND (valid_until IS NULL OR event_time < valid_until)
QUALIFY row_number() OVER (PARTITION BY v.stationId, event_time, pollutant ORDER BY valid_from DESC, entry_id DESC) = 1
"""


def clean_measurements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both histories as one table of valid measurements with official places,
    written beside the readings set aside for want of a registered station."""
    stations = read_table(spark, folder, "stations")
    pm = cleaning.clean_measurements(read_table(spark, folder, "pm_readings"), ["pm10"], stations)
    gas = cleaning.clean_measurements(read_table(spark, folder, "gas_readings"), ["co", "o3", "no2"], stations)
    checked = pm.unionByName(gas)
    clean_path, _ = validate_readings(checked, f"{run_folder(spark, 'clean_measurements')}/measurements")
    return _read_or_empty(spark, clean_path, checked.schema).drop("reason")


HOURLY_AIR_SQL = f"""
WITH clean AS ({CLEAN_MEASUREMENTS_SQL}),
hours AS (
  SELECT place, date_trunc('hour', event_time) AS hour,
         avg(value) FILTER (pollutant = 'pm10') AS pm10, avg(value) FILTER (pollutant = 'co') AS co,
         avg(value) FILTER (pollutant = 'o3') AS o3, avg(value) FILTER (pollutant = 'no2') AS no2,
         count(DISTINCT stationId) AS reporting
  FROM clean
  GROUP BY ALL
)
SELECT h.*, (
  SELECT count(DISTINCT s.stationId) FROM stations s
  WHERE s.place = h.place AND s.valid_from < h.hour + INTERVAL 1 HOUR
    AND (s.valid_until IS NULL OR s.valid_until > h.hour)
) AS registered
FROM hours h
"""


def hourly_air_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mean of all four pollutants in each place and hour, and how many of its stations reported."""
    measurements = clean_measurements_job(spark, folder)
    return aggregates.hourly_air(measurements, read_table(spark, folder, "stations"), ["pm10", "co", "o3", "no2"])


SENSOR_AGREEMENT_SQL = f"""
WITH levels AS (
  SELECT stationId, place, pollutant, date_trunc('hour', event_time) AS hour, avg(value) AS level
  FROM ({CLEAN_MEASUREMENTS_SQL})
  GROUP BY ALL
),
shared AS (
  SELECT a.stationId, a.place, a.pollutant, a.hour, any_value(a.level) AS own, avg(b.level) AS others
  FROM levels a JOIN levels b
    ON a.place = b.place AND a.pollutant = b.pollutant AND a.hour = b.hour AND a.stationId <> b.stationId
  GROUP BY ALL
)
SELECT stationId, place, pollutant, count(*) AS hours, avg(own) AS own_mean, avg(others) AS others_mean
FROM shared
GROUP BY ALL
"""


def sensor_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's level beside that of the other stations at its place, to find drifting sensors."""
    return sensors.sensor_agreement(clean_measurements_job(spark, folder))


SENSOR_SPIKES_SQL = f"""
SELECT stationId, event_time, pollutant, place, value, level, readings
FROM (
  SELECT *, median(value) OVER around AS level, count(*) OVER around AS readings
  FROM ({CLEAN_MEASUREMENTS_SQL})
  WINDOW around AS (
    PARTITION BY stationId, pollutant ORDER BY event_time
    RANGE BETWEEN INTERVAL 12 HOURS PRECEDING AND INTERVAL 12 HOURS FOLLOWING
  )
)
WHERE value > 10 * level
"""


def sensor_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than ten times their station's level at the time, set aside
    from the clean table, which is written without them."""
    levelled = sensors.with_level(clean_measurements_job(spark, folder))
    checked = levelled.withColumn("reason", F.when(F.col("value") > 10 * F.col("level"), "spike"))
    _, spikes_path = validate_readings(checked, f"{run_folder(spark, 'sensor_spikes')}/measurements")
    spikes = _read_or_empty(spark, spikes_path, checked.schema)
    return spikes.select("stationId", "event_time", "pollutant", "place", "value", "level", "readings")


EIGHT_HOUR_MEANS_SQL = f"""
WITH levels AS (
  SELECT stationId, place, pollutant, date_trunc('hour', event_time) AS hour, avg(value) AS level
  FROM ({CLEAN_MEASUREMENTS_SQL})
  WHERE pollutant IN ('o3', 'co')
  GROUP BY ALL
),
means AS (
  SELECT stationId, place, pollutant, hour + to_hours(later) AS last, avg(level) AS mean
  FROM levels, (SELECT unnest(range(8)) AS later)
  GROUP BY ALL
  HAVING count(*) >= 6
)
SELECT stationId, place, pollutant, CAST(last AS DATE) AS day, max(mean) AS highest, count(*) AS periods
FROM means
GROUP BY ALL
"""


def eight_hour_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's highest eight-hour mean of ozone and carbon monoxide per day, as air-quality limits ask for."""
    return sensors.highest_means(clean_measurements_job(spark, folder).where("pollutant IN ('o3', 'co')"))


REGISTER_CHECK_SQL = """
WITH records AS (
  SELECT DISTINCT 'pm' AS topic, seq, stationId, event_time, stationLocation FROM pm_readings
  UNION ALL SELECT DISTINCT 'gas', seq, stationId, event_time, stationLocation FROM gas_readings
),
placed AS (
  SELECT r.stationId, event_time, nfc_normalize(lower(trim(stationLocation))) AS name, s.place
  FROM records r LEFT JOIN stations s
    ON r.stationId = s.stationId AND valid_from <= event_time AND (valid_until IS NULL OR event_time < valid_until)
  WHERE r.stationId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, seq ORDER BY valid_from DESC, entry_id DESC) = 1
),
marked AS (
  SELECT *, place IS DISTINCT FROM lag(place) OVER along OR row_number() OVER along = 1 AS begins
  FROM placed
  WINDOW along AS (PARTITION BY stationId ORDER BY event_time)
),
runs AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY stationId ORDER BY event_time) AS period FROM marked
),
names AS (
  SELECT stationId, period, place, name, min(event_time) AS first, max(event_time) AS last, count(*) AS n,
         name IS NOT NULL AND name IS DISTINCT FROM nfc_normalize(lower(trim(place))) AS differs
  FROM runs
  GROUP BY ALL
)
SELECT stationId, min(first) AS first_record, max(last) AS last_record, place, sum(n)::BIGINT AS records,
       first(name ORDER BY n DESC, encode(name)) FILTER (name IS NOT NULL) AS reported,
       coalesce(sum(n) FILTER (differs), 0)::BIGINT AS differing
FROM names
GROUP BY stationId, period, place
"""


def register_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """The station register beside what the stations report, to find entries that are missing, wrong or never closed."""
    columns = ["seq", "stationId", "event_time", "stationLocation"]
    records = [
        cleaning.drop_redelivered(read_table(spark, folder, table).select(*columns))
        for table in ("pm_readings", "gas_readings")
    ]
    return sensors.register_check(records[0].unionByName(records[1]), read_table(spark, folder, "stations"))
