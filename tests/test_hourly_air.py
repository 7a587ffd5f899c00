"""Registered stations per hour, against a plain count over all entries of the register."""

import random
from datetime import timedelta

from smogflow.operators.aggregates import hourly_air
from tests.fixtures import at

HOUR = 3_600_000


def test_registered_stations_match_a_plain_count(spark):
    # Made-up entries that overlap, repeat, touch hour bounds or end before they begin.
    draw = random.Random(5)
    bounds = [h * HOUR + ms for h in range(12) for ms in (0, 1, HOUR // 2, HOUR - 1)]
    entries = []
    for _ in range(60):
        begins, ends = draw.choice(bounds), draw.choice([*bounds, None])
        until = None if ends is None else at(ends) + timedelta(microseconds=draw.choice([0, 1]))
        entries.append((draw.choice(["Ptuj", "Koper"]), f"E{draw.randrange(12)}", at(begins), until))
    entries += entries[:10]
    stations = spark.createDataFrame(entries, "place string, stationId string, valid_from timestamp, valid_until timestamp")
    rows = [(place, at(h * HOUR + 60_000), "E1", "co", float(h + 1)) for h in range(-1, 14) for place in ("Ptuj", "Koper")]
    measured = spark.createDataFrame(rows, "place string, event_time timestamp, stationId string, pollutant string, value double")

    expected = {}
    for place in ("Ptuj", "Koper"):
        for h in range(-1, 14):
            start, end = at(h * HOUR), at((h + 1) * HOUR)
            there = {s for p, s, begins, until in entries if p == place and begins < end and (until is None or until > start)}
            if there:
                expected[place, h + 1.0] = len(there)
    found = hourly_air(measured, stations, ["co"]).collect()
    assert {(r["place"], r["co"]): r["registered"] for r in found} == expected and len(found) == len(expected)
