"""Messages of several schema versions, and the status of stations, against a plain-Python reading of the same files."""

import json
import os
import struct

import pyarrow.parquet as pq
import pytest

from smogflow import schemas
from smogflow.plans import jobs, messages
from tests.conftest import as_multiset, data_dir


def _varint(body, pos, most):
    value = 0
    for i in range(most):
        value |= (body[pos + i] & 0x7F) << 7 * i
        if body[pos + i] < 0x80:
            return (value >> 1) ^ -(value & 1), pos + i + 1
    raise ValueError("too long")


def _read(body, schema):
    pos, record = 5, {}
    for field in schema["fields"]:
        kind = field["type"]
        if isinstance(kind, list):
            branch, pos = _varint(body, pos, 5)
            if branch not in (0, 1):
                raise ValueError("no such branch")
            kind = kind[branch]
        if kind == "string":
            size, pos = _varint(body, pos, 10)
            if size < 0 or pos + size > len(body):
                raise ValueError("cut short")
            record[field["name"]] = body[pos : pos + size].decode("utf-8")
            pos += size
        elif kind == "int":
            record[field["name"]], pos = _varint(body, pos, 5)
        elif kind == "double":
            record[field["name"]], pos = struct.unpack_from("<d", body, pos)[0], pos + 8
        else:
            record[field["name"]] = None
    if pos != len(body):
        raise ValueError("trailing bytes")
    return record


def plain_records(folder, name, registry):
    """(topic, partition, offset) of every message that decodes, with its envelope, schema id and record."""
    found = {}
    subjects = {}
    for row in pq.read_table(os.path.join(folder, f"{registry}.parquet")).to_pylist():
        subjects.setdefault(row["subject"], {})[row["schema_id"]] = (row["version"], json.loads(row["schema_text"]))
    for m in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist():
        value, known = m["value"], subjects[f"{m['topic']}-value"]
        if value is None or len(value) < 5 or value[0] or int.from_bytes(value[1:5], "big") not in known:
            continue
        number = int.from_bytes(value[1:5], "big")
        newest = max(known.values(), key=lambda s: s[0])[1]
        usual = {f["name"]: f["default"] for f in newest["fields"] if "default" in f}
        try:
            record = _read(value, known[number][1])
        except (ValueError, IndexError, struct.error, UnicodeDecodeError):
            continue
        found[m["topic"], m["partition"], m["offset"]] = (m["timestamp"], m["key"] and m["key"].decode(), number, usual | record)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_version_is_read_with_its_own_schema(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want = plain_records(folder, "upgrade_messages", "upgrade_schemas")
    names = schemas.MEASUREMENT_RECORD.names
    rows = [(*at, time, key, number, *[record.get(n) for n in names]) for at, (time, key, number, record) in want.items()]
    got = messages.ingest_mixed_versions_job(spark, folder)
    assert got.columns == ["topic", "partition", "offset", "timestamp", "key", "schema_id", *names]
    assert len({row[5] for row in rows}) > 3 and as_multiset(got.collect()) == as_multiset(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_status_is_the_latest_of_each(spark, scale):
    folder = os.path.join(data_dir(), scale)
    latest = {"pm": {}, "gas": {}}

    def offer(side, age, record):
        known = latest[side].get(record["stationId"])
        if record["stationId"] is not None and (known is None or age > known[0]):
            latest[side][record["stationId"]] = (age, record)

    for side in latest:
        for row in pq.read_table(os.path.join(folder, f"{side}_readings.parquet")).to_pylist():
            offer(side, (row["event_time"].replace(tzinfo=None), 0, 0, row["seq"]), row)
    for (topic, partition, offset), (time, _, _, record) in plain_records(folder, "sensor_messages", "schema_registry").items():
        offer("gas" if topic == schemas.GAS_TOPIC else "pm", (time.replace(tzinfo=None), 1, partition, offset), record)

    want = []
    for station in latest["pm"].keys() | latest["gas"].keys():
        (pm_age, pm), (gas_age, gas) = (latest[side].get(station, ((None,), {})) for side in ("pm", "gas"))
        later = pm if not gas or pm and pm_age[0] > gas_age[0] else gas
        readings = [pm_age[0], pm.get("pm10"), gas_age[0], *[gas.get(n) for n in schemas.GAS_READINGS]]
        want.append((station, later["stationLocation"], *readings))
    assert as_multiset(jobs.station_status_job(spark, folder).collect()) == as_multiset(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_to_date_count_every_record_once(spark, scale):
    folder = os.path.join(data_dir(), scale)
    records = {}
    for side, topic in (("pm", schemas.PM_TOPIC), ("gas", schemas.GAS_TOPIC)):
        rows = pq.read_table(os.path.join(folder, f"{side}_readings.parquet")).to_pylist()
        for row in sorted(rows, key=lambda row: row["seq"]):
            records.setdefault((topic, row["partition"], row["offset"]), row)
    for name in ("sensor_messages", "upgrade_messages"):
        for at, (*_, record) in plain_records(folder, name, "upgrade_schemas").items():
            records.setdefault(at, record)
    want = []
    places = {}
    for (topic, *_), record in records.items():
        gas, values = places.setdefault(record["stationLocation"], ([], []))
        gas += [1] * (topic == schemas.GAS_TOPIC)
        values += [v for v in [record.get("pm10")] if v is not None]
    for place, (gas, values) in places.items():
        top = max(values, default=0)
        want += [(place, len(gas), top if top > 10 else None, sum(values) / len(values) if values else None)] * (place is not None)
    assert as_multiset(jobs.tables_to_date_job(spark, folder).collect()) == as_multiset(want)
