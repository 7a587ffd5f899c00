"""Raw-topic jobs checked against a plain-Python reading of the same messages."""

import json
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from smogflow import schemas
from smogflow.plans import jobs, messages
from tests.conftest import as_multiset, data_dir
from tests.test_messages import _plain_classify

GAS_NAMES = list(schemas.GAS_FIELDS)
PM_NAMES = list(schemas.PM_FIELDS)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def decoded(folder):
    """Decodable messages per topic as dicts, with raw key and value bytes kept."""
    rows, _ = _plain_classify(folder)
    raw = {
        (m["topic"], m["partition"], m["offset"]): m
        for m in pq.read_table(os.path.join(folder, "sensor_messages.parquet")).to_pylist()
    }
    out = {schemas.GAS_TOPIC: [], schemas.PM_TOPIC: []}
    for topic, partition, offset, ts, key, *fields in rows:
        names = GAS_NAMES if topic == schemas.GAS_TOPIC else PM_NAMES
        message = raw[(topic, partition, offset)]
        out[topic].append(
            dict(
                partition=partition,
                offset=offset,
                timestamp=ts,
                key=key,
                key_bytes=message["key"],
                value=message["value"],
                **dict(zip(names, fields)),
            )
        )
    return out


def _pairs(gas, pm, match, minutes):
    by_key = defaultdict(list)
    for p in pm:
        if match(p) is not None:
            by_key[match(p)].append(p)
    for g in gas:
        if match(g) is None:
            continue
        for p in by_key[match(g)]:
            if abs(g["timestamp"] - p["timestamp"]) <= timedelta(minutes=minutes):
                yield g, p


def _gas_json(g):
    return json.dumps({n: g[n] for n in GAS_NAMES}, separators=(",", ":"), ensure_ascii=False)


def test_gas_count_job(spark, folder, decoded):
    want = Counter(g["stationLocation"] for g in decoded[schemas.GAS_TOPIC])
    got = {r.key: r.value for r in jobs.gas_count_job(spark, folder).collect()}
    assert got == {k: str(v) for k, v in want.items()}


def _maxima(decoded):
    top = {}
    for p in decoded[schemas.PM_TOPIC]:
        top[p["stationLocation"]] = max(top.get(p["stationLocation"], p["pm10"]), p["pm10"])
    return {k: v for k, v in top.items() if v > 10}


def test_pm10_max_job(spark, folder, decoded):
    got = {r.key: r.value for r in jobs.pm10_max_job(spark, folder).collect()}
    assert got == _maxima(decoded)


def test_avg_pm10_table_job(spark, folder, decoded):
    sums = defaultdict(list)
    for p in decoded[schemas.PM_TOPIC]:
        sums[p["stationLocation"]].append(p["pm10"])
    got = {r.stationLocation: r.averagePM10 for r in jobs.avg_pm10_table_job(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for k, values in sums.items():
        assert got[k] == pytest.approx(sum(values) / len(values))


def test_gas_pm_join_job(spark, folder, decoded):
    want = [
        (g["partition"], g["offset"], g["key_bytes"], g["value"], max(g["timestamp"], p["timestamp"]))
        for g, p in _pairs(
            decoded[schemas.GAS_TOPIC], decoded[schemas.PM_TOPIC], lambda m: m["key_bytes"], 5
        )
    ]
    got = jobs.gas_pm_join_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(want)


def test_all_measurements_job(spark, folder, decoded):
    want = [
        (g["partition"], g["offset"], p["partition"], p["offset"])
        + tuple(g[n] for n in GAS_NAMES)
        + tuple(p[n] for n in PM_NAMES)
        for g, p in _pairs(
            decoded[schemas.GAS_TOPIC], decoded[schemas.PM_TOPIC], lambda m: m["stationId"], 30
        )
    ]
    got = jobs.all_measurements_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(want)


def test_processor_outputs_job(spark, folder, decoded):
    counts = Counter(g["stationLocation"] for g in decoded[schemas.GAS_TOPIC])
    want = [("count", k, str(v)) for k, v in counts.items()]
    want += [("max", k, str(v)) for k, v in _maxima(decoded).items()]
    want += [
        ("joined", g["key"], _gas_json(g))
        for g, _ in _pairs(
            decoded[schemas.GAS_TOPIC], decoded[schemas.PM_TOPIC], lambda m: m["key_bytes"], 5
        )
    ]
    got = jobs.processor_outputs_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(want)


def test_gas_topic_dump_job(spark, folder, decoded):
    want = [
        (
            g["partition"],
            g["offset"],
            f"offset = {g['offset']}, key = {g['key'] if g['key'] is not None else 'null'}, "
            f"value = {_gas_json(g)} ",
        )
        for g in decoded[schemas.GAS_TOPIC]
    ]
    got = jobs.gas_topic_dump_job(spark, folder).collect()
    assert as_multiset(got) == as_multiset(want)


def test_gas_stream_preview_job_takes_offset_prefixes(spark, folder, decoded):
    got = jobs.gas_stream_preview_job(spark, folder).collect()
    assert len(got) == 10
    by_partition = defaultdict(list)
    for g in decoded[schemas.GAS_TOPIC]:
        by_partition[g["partition"]].append(g)
    taken = Counter(r.partition for r in got)
    for partition, n in taken.items():
        first = sorted(by_partition[partition], key=lambda g: g["offset"])[:n]
        want = [(g["partition"], g["offset"], *[g[c] for c in GAS_NAMES]) for g in first]
        mine = [tuple(r) for r in got if r.partition == partition]
        assert sorted(mine) == sorted(want)


def test_decode_error_stream(spark, folder):
    _, want = _plain_classify(folder)
    assert as_multiset(messages.decode_error_stream(spark, folder).collect()) == as_multiset(want)


def test_ingest_pm_topic(spark, folder, decoded):
    existing = pq.read_table(os.path.join(folder, "pm_readings.parquet")).to_pylist()
    table = {}
    for r in existing:
        pos = (r["partition"], r["offset"])
        if pos not in table or r["seq"] > table[pos][0]:
            table[pos] = (r["seq"], (r["event_time"], r["key"], *[r[n] for n in PM_NAMES]))
    rows = {pos: v for pos, (_, v) in table.items()}
    for p in decoded[schemas.PM_TOPIC]:
        rows[(p["partition"], p["offset"])] = (p["timestamp"], p["key"], *[p[n] for n in PM_NAMES])
    want = [(*pos, *v) for pos, v in rows.items()]
    got = messages.ingest_pm_topic(spark, folder).collect()
    assert as_multiset(got) == as_multiset(want)
