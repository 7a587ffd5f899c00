"""Decoding the raw topic export, checked against a plain-Python reading of the
same file; publishing and ingest laws."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.operators import ingest
from smogflow.plans import messages
from smogflow.sources.tables import read_table
from smogflow.streaming.job import Job
from smogflow.streaming.upsert import merge_by_position
from smogflow.streaming.versions import VersionedTable
from tests.conftest import as_multiset, data_dir


def _varint(buf, pos):
    shift = value = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("cut short")
        b = buf[pos]
        value |= (b & 0x7F) << shift
        pos += 1
        if not b & 0x80:
            return value, pos
        shift += 7


def _plain_decode(value, fields):
    """Straightforward Avro reading of one framed message; raises on anything wrong."""
    pos = 5
    out = []
    for name in fields:
        raw, pos = _varint(value, pos)
        n = (raw >> 1) ^ -(raw & 1)
        if name in schemas.STATION_FIELDS:
            if n < 0 or pos + n > len(value):
                raise ValueError("bad length")
            out.append(value[pos : pos + n].decode("utf-8"))
            pos += n
        else:
            if raw >= 1 << 35:
                raise ValueError("int longer than five bytes")
            low = raw & 0xFFFFFFFF
            out.append((low >> 1) ^ -(low & 1))
    if pos != len(value):
        raise ValueError("trailing bytes")
    return out


def _plain_classify(folder):
    messages_ = pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    registry = pq.read_table(os.path.join(folder, "schema_registry.parquet")).to_pylist()
    subject_of = {r["schema_id"]: r["subject"] for r in registry}
    decoded, errors = [], []
    for m in messages_:
        v, topic = m["value"], m["topic"]
        fields = schemas.GAS_FIELDS if topic == schemas.GAS_TOPIC else schemas.PM_FIELDS
        key = m["key"].decode("utf-8") if m["key"] is not None else None
        reason = None
        if v is None:
            reason = "null_value"
        elif len(v) < 5:
            reason = "too_short"
        elif v[0] != 0:
            reason = "bad_magic"
        elif subject_of.get(int.from_bytes(v[1:5], "big", signed=True)) != f"{topic}-value":
            reason = "unknown_schema"
        else:
            try:
                record = _plain_decode(v, fields)
            except (ValueError, UnicodeDecodeError):
                reason = "bad_body"
        if reason:
            errors.append((topic, m["partition"], m["offset"], m["timestamp"], key, reason))
        else:
            decoded.append((topic, m["partition"], m["offset"], m["timestamp"], key, *record))
    return decoded, errors


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decoding_matches_a_plain_reading(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want_decoded, want_errors = _plain_classify(folder)
    envelopes = read_table(spark, folder, "sensor_messages")
    registry = read_table(spark, folder, "schema_registry")
    got_errors = ingest.decode_errors(envelopes, registry).collect()
    assert as_multiset(got_errors) == as_multiset(want_errors)
    for topic in (schemas.GAS_TOPIC, schemas.PM_TOPIC):
        got = ingest.decode_topic(envelopes, registry, topic).collect()
        want = [r[1:] for r in want_decoded if r[0] == topic]
        assert as_multiset(got) == as_multiset(want)


def test_error_counts_add_up(spark):
    folder = os.path.join(data_dir(), "odd")
    counts = messages.decode_error_counts(spark, folder)
    stream = messages.decode_error_stream(spark, folder)
    assert counts.agg(F.sum("n")).first()[0] == stream.count()


def test_publish_then_decode_gives_back_the_readings(spark):
    folder = os.path.join(data_dir(), "odd")
    published = messages.publish_measurements_job(spark, folder)
    registry = read_table(spark, folder, "schema_registry")
    envelopes = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "timestamp"
    )
    back = ingest.decode_topic(envelopes, registry, schemas.PM_TOPIC).select(
        F.col("offset").alias("seq"), *schemas.PM_FIELDS
    )
    pm = read_table(spark, folder, "pm_readings")
    complete = pm.dropna(subset=list(schemas.PM_FIELDS)).select("seq", *schemas.PM_FIELDS)
    assert as_multiset(back.collect()) == as_multiset(complete.collect())
    keys = published.where(F.col("topic") == schemas.PM_TOPIC).select(F.col("key").cast("string"))
    assert keys.where(F.col("key").isNull()).count() == 0


def test_ingest_is_idempotent_and_keyed_by_position(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    once = messages.ingest_gas_topic(spark, folder, Job.named(spark, "ingest-twice"))
    before = as_multiset(once.collect())
    assert once.count() == once.select("partition", "offset").distinct().count()
    again = messages.ingest_gas_topic(spark, folder, Job.named(spark, "ingest-twice"))
    assert as_multiset(again.collect()) == before
    # The same messages once more, as after a lost position, change no file.
    table = VersionedTable(spark, Job.named(spark, "ingest-twice").path("gas_readings"), again.schema)
    assert merge_by_position(table, again, ["partition", "offset"]) == 0


def test_a_reading_is_published_once(spark, scratch):
    """Readings arrive in two parts; a run in between and one too many publish nothing twice."""
    folder = os.path.join(data_dir(), "odd")
    os.symlink(os.path.join(folder, "pm_readings.parquet"), f"{scratch}/pm_readings.parquet")
    gas = read_table(spark, folder, "gas_readings")
    for half in ("seq % 2 = 0", "seq % 2 = 1", "false"):
        gas.where(half).write.mode("append").parquet(f"{scratch}/gas_readings.parquet")
        found = messages.publish_measurements_job(spark, scratch, Job.named(spark, "published-once"))
    assert as_multiset(found.collect()) == as_multiset(messages.publish_measurements_job(spark, folder).collect())
