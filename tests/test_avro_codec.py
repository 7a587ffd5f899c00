"""Framed Avro bytes against vectors written by the Apache Avro library, round trips
of awkward values, and every kind of damaged message."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.functions import avro
from smogflow.operators import ingest

PM_BODY = "04453706312e3506322e35124e47204772c48d6e611030312f30312f32341030312f30312f323416"
GAS_BODY = "04453706312e3506322e35085074756a1030312f30312f32341030312f30312f3234ca01624e"


def test_pm_and_gas_bodies_match_the_avro_library(spark):
    pm = spark.createDataFrame(
        [("E7", "1.5", "2.5", "NG Grčna", "01/01/24", "01/01/24", 11)], schema=schemas.PM_RECORD
    )
    gas = spark.createDataFrame(
        [("E7", "1.5", "2.5", "Ptuj", "01/01/24", "01/01/24", 101, 49, 39)],
        schema=schemas.GAS_RECORD,
    )
    pm_value = avro.encode_record(pm, schemas.PM_RECORD, 1).first().value
    gas_value = avro.encode_record(gas, schemas.GAS_RECORD, 2).first().value
    assert bytes(pm_value).hex() == "0000000001" + PM_BODY
    assert bytes(gas_value).hex() == "0000000002" + GAS_BODY


def test_round_trip_keeps_awkward_values(spark):
    nfd = unicodedata.normalize("NFD", "Tovarniška Cesta")
    rows = [
        ("E1", "46.1", "14.5", "Slapnik ", "01/03/25", "01/03/25", -999, 0, 2147483647),
        ("E2", "-0.5", "0.0", nfd, "2025-03-01", "02/03/25", -2147483648, 63, 64),
        ("E3", "", "NaN", "x" * 300, "", "", 8191, 8192, -65),
    ]
    df = spark.createDataFrame(rows, schema=schemas.GAS_RECORD)
    framed = avro.encode_record(df, schemas.GAS_RECORD, 2).select("value")
    back = avro.decode_record(framed, "value", schemas.GAS_RECORD)
    assert all(r.body_ok for r in back.collect())
    got = sorted(tuple(r[f] for f in schemas.GAS_FIELDS) for r in back.collect())
    assert got == sorted(rows)


def test_varints_of_every_width_match_a_plain_encoder(spark):
    def zigzag(n):
        return (n << 1) ^ (n >> 63)

    def varint(z):
        out = bytearray()
        while True:
            low, z = z & 0x7F, z >> 7
            out.append(low | (0x80 if z else 0))
            if not z:
                return bytes(out)

    numbers = [0, 1, -1, 63, -64, 64, -65, 8191, 8192, -8193, 2**20, 2**27, 2**31 - 1, -(2**31)]
    rows = [(f"E{n}", "x" * (abs(n) % 300), "", "b", "c", "d", n, n, n) for n in numbers]
    df = spark.createDataFrame(rows, schema=schemas.GAS_RECORD)
    for r in avro.encode_record(df, schemas.GAS_RECORD, 2).collect():
        body = b"".join(varint(zigzag(len(x.encode()))) + x.encode() for x in r[:6])
        body += b"".join(varint(zigzag(x) & (2**64 - 1)) for x in r[6:9])
        assert bytes(r.value) == bytes.fromhex("0000000002") + body


def test_decode_body_rejects_damaged_bodies():
    kinds = ("string", "int")
    good = bytes.fromhex("0000000001") + b"\x04E7" + b"\x16"
    assert avro.decode_body(good, kinds) == (["E7", 11], True)
    assert avro.decode_body(good[:-1], kinds)[1] is False  # cut short
    assert avro.decode_body(good + b"\x00", kinds)[1] is False  # trailing byte
    assert avro.decode_body(good[:5] + b"\x03E7\x16", kinds)[1] is False  # negative length
    assert avro.decode_body(good[:5] + b"\x04\xff\xfe\x16", kinds)[1] is False  # not UTF-8
    assert avro.decode_body(good[:5] + b"\x04E7\xff\xff\xff\xff\xff\x01", kinds)[1] is False


def _registry(spark):
    return spark.createDataFrame(
        [
            (1, "sensor-pm-value", 1, "AVRO", _schema_text(schemas.PM_RECORD, "Pm"), None),
            (2, "sensor-gas-value", 1, "AVRO", _schema_text(schemas.GAS_RECORD, "Gas"), None),
        ],
        schema=schemas.SCHEMA_REGISTRY,
    )


def _schema_text(record, name):
    import json

    fields = [
        {"name": f.name, "type": "string" if f.name in schemas.STATION_FIELDS else "int"}
        for f in record.fields
    ]
    return json.dumps({"type": "record", "name": name, "fields": fields})


@pytest.fixture
def damaged(spark):
    good = bytes.fromhex("0000000001" + PM_BODY)
    # Made-up messages for the test, each damaged in one way.
    values = [
        ("ok", good),
        ("null_value", None),
        ("too_short", good[:4]),
        ("bad_magic", b"\x01" + good[1:]),
        ("unknown_schema", bytes.fromhex("0000000009") + bytes.fromhex(PM_BODY)),
        ("unknown_schema", bytes.fromhex("0000000002") + bytes.fromhex(PM_BODY)),
        ("bad_body", good[:-1]),
        ("bad_body", good + b"\x00"),
        ("bad_magic", b'{"stationId": "E7"}'),
    ]
    rows = [
        (b"E7", v, "sensor-pm", 0, i, None) for i, (_, v) in enumerate(values)
    ]
    envelopes = spark.createDataFrame(rows, schema=schemas.ENVELOPE)
    return envelopes, [r for r, _ in values]


def test_every_damaged_message_gets_its_reason(spark, damaged):
    envelopes, reasons = damaged
    classified = ingest.classify_topic(envelopes, _registry(spark), "sensor-pm")
    got = {r.offset: r.reason for r in classified.collect()}
    assert [got[i] for i in range(len(reasons))] == [None if r == "ok" else r for r in reasons]
    records = ingest.decode_topic(envelopes, _registry(spark), "sensor-pm").collect()
    assert [(r.stationLocation, r.pm10) for r in records] == [("NG Grčna", 11)]


def test_good_and_error_rows_equal_the_input(spark, damaged):
    envelopes, reasons = damaged
    registry = _registry(spark)
    decoded = ingest.decode_topic(envelopes, registry, "sensor-pm").count()
    errors = ingest.decode_errors(envelopes, registry).count()
    assert decoded + errors == len(reasons)


def test_schema_id_is_read_big_endian(spark):
    df = spark.createDataFrame([(bytes.fromhex("0000000102"),)], "v binary")
    assert df.select(avro.frame_schema_id(F.col("v")).alias("id")).first().id == 258


def test_batch_decoder_equals_the_record_reader():
    import random

    import pyarrow as pa

    rng = random.Random(11)
    kinds = ("string",) * 6 + ("int",) * 3
    good = bytes.fromhex("0000000002" + GAS_BODY)
    # Made-up damaged messages: cut, overwritten and extended copies of one good body.
    messages = [good, None, b"", good[:5], good[:4]]
    for _ in range(3000):
        v = bytearray(good)
        op = rng.random()
        if op < 0.3:
            del v[rng.randrange(5, len(v)) :]
        elif op < 0.6:
            v[rng.randrange(len(v))] = rng.randrange(256)
        elif op < 0.8:
            v += bytes([rng.randrange(256)])
        messages.append(bytes(v))
    for values in (pa.array(messages, type=pa.binary()), pa.array(messages, type=pa.binary()).slice(7, 900)):
        fields, ok = avro.decode_bodies(values, kinds)
        for i, v in enumerate(values.to_pylist()):
            want, want_ok = avro.decode_body(v, kinds) if v is not None else ([], False)
            assert bool(ok[i]) == want_ok
            assert [f[i].as_py() for f in fields] == (want if want_ok else [None] * len(kinds))
