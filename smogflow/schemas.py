"""Declared schemas of the sensor streams and of the envelopes they travel in.

The measurement schemas mirror the registered Avro value schemas: flat records
whose fields are all required, in a fixed order.  Spark file sources make every
column nullable, so required-ness is checked at ingest (see
``smogflow.operators.cleaning``), not by the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Station fields shared by both measurement records, in Avro schema order.
STATION_FIELDS = (
    "stationId",
    "latitude",
    "longitude",
    "stationLocation",
    "dateFrom",
    "dateUntil",
)

# Reading fields of each record, in Avro schema order.
GAS_READINGS = ("co", "o3", "no2")
PM_READINGS = ("pm10",)

GAS_FIELDS = STATION_FIELDS + GAS_READINGS
PM_FIELDS = STATION_FIELDS + PM_READINGS


def _record(fields: tuple[str, ...]) -> T.StructType:
    return T.StructType(
        [
            T.StructField(
                name, T.StringType() if name in STATION_FIELDS else T.IntegerType(), True
            )
            for name in fields
        ]
    )


GAS_RECORD = _record(GAS_FIELDS)
PM_RECORD = _record(PM_FIELDS)

# Every measurement that any schema version of either topic has, for one table of both.
MEASUREMENT_RECORD = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in STATION_FIELDS]
    + [T.StructField(name, T.IntegerType(), True) for name in ("pm10", "pm25", *GAS_READINGS)]
    + [T.StructField("unit", T.StringType(), True)]
)

# Columns that travel with a record but are not part of its Avro value.
DELIVERY_COLUMNS = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
    ]
)

GAS_HISTORY = T.StructType(DELIVERY_COLUMNS.fields + GAS_RECORD.fields)
PM_HISTORY = T.StructType(DELIVERY_COLUMNS.fields + PM_RECORD.fields)

# The row shape a Kafka source delivers (and the raw topic export keeps).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Exported updates of the derived changelog topics.
CHANGELOG = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema_type", T.StringType(), True),
        T.StructField("schema_text", T.StringType(), True),
        T.StructField("registered_at", T.TimestampType(), True),
    ]
)

# Topic names and the record layout each one carries.
GAS_TOPIC = "sensor-gas"
PM_TOPIC = "sensor-pm"
RECORD_OF_TOPIC = {GAS_TOPIC: GAS_RECORD, PM_TOPIC: PM_RECORD}

# Schema ids the publish job frames its messages with.
PM_SCHEMA_ID = 1
GAS_SCHEMA_ID = 2

# Derived changelog topics.
GAS_COUNT_TOPIC = "gas-count-by-location"
PM10_MAX_TOPIC = "pm10-max-by-location"
PM10_AVG_TOPIC = "pm10-avg-by-location"

# Default values of the processing rules.
PM10_ALERT_THRESHOLD = 10
SHORT_JOIN_WINDOW = "5 minutes"
LONG_JOIN_WINDOW = "30 minutes"
ALLOWED_LATENESS = "24 hours"
