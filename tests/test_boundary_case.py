"""Join bounds to the millisecond, repeated join rows, the strict threshold and tombstones."""

from pyspark.sql import functions as F

from smogflow.operators import aggregates, changelog, joins, rekey
from tests.fixtures import gas_df, pm_df


def test_count_changelog_is_per_place_not_per_day(spark):
    keyed = rekey.rekey(gas_df(spark), "stationLocation", F.lit(1))
    got = [(r.key, r.value) for r in changelog.count_changelog(keyed).orderBy("seq").collect()]
    assert got == [("Ptuj", "1"), ("Ptuj", "2"), ("Ptuj", "3")]


def test_filtered_max_changelog_has_tombstones(spark):
    rows = changelog.max_changelog(rekey.rekey_pm(pm_df(spark))).orderBy("seq").collect()
    assert [(r.key, r.value) for r in rows] == [
        ("Ptuj", None),
        ("Ptuj", None),
        ("Ptuj", 11),
        ("Koper", None),
        ("Ptuj", 11),
        ("NG Grčna", 29),
        ("Koper", None),
    ]
    folded = changelog.fold_changelog(
        changelog.max_changelog(rekey.rekey_pm(pm_df(spark))), ["key"], ["seq"]
    )
    assert sorted((r.key, r.value) for r in folded.collect()) == [("NG Grčna", 29), ("Ptuj", 11)]


def test_alerts_use_a_strict_threshold(spark):
    got = sorted((r.key, r.value) for r in aggregates.max_pm10_alerts(pm_df(spark)).collect())
    assert got == [("NG Grčna", 29), ("Ptuj", 11)]


def test_average_per_place(spark):
    got = {r.stationLocation: r.averagePM10 for r in aggregates.avg_pm10_by_location(pm_df(spark)).collect()}
    assert got == {"Ptuj": 8.25, "Koper": 6.5, "NG Grčna": 29.0}


def test_five_minute_join_repeats_the_gas_row_per_partner(spark):
    pairs = joins.gas_with_pm(gas_df(spark), pm_df(spark), key="key", distance="5 minutes")
    got = sorted((r.seq, r.pm_seq) for r in pairs.collect())
    assert got == [(1, 1), (1, 2), (1, 3)]


def test_join_time_is_the_later_time(spark):
    pairs = joins.gas_with_pm(gas_df(spark), pm_df(spark), key="key", distance="5 minutes")
    times = {r.pm_seq: r.join_time for r in pairs.collect()}
    assert times[1] == [r.event_time for r in gas_df(spark).collect() if r.seq == 1][0]
    assert times[3] > times[1]


def test_thirty_minute_join_keeps_both_sides(spark):
    pairs = joins.side_by_side(gas_df(spark), pm_df(spark), distance="30 minutes")
    got = sorted((r.s1_seq, r.s2_seq) for r in pairs.collect())
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5)]
    places = {r.s2_seq: r.s2_stationLocation for r in pairs.collect()}
    assert places[4] == "Koper"


def test_chunked_running_aggregates_equal_one_window(spark):
    import random

    rng = random.Random(7)
    # Made-up readings: few keys, one of them hot, with repeated sequence numbers.
    rows = []
    for seq in range(1, 400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        value = rng.choice([-999, 0, 3, 10, 11, 40])
        rows.append((seq, key, value))
        if rng.random() < 0.05:
            rows.append((seq, key, value))
    df = spark.createDataFrame(rows, "seq long, key string, value int").where("key is not null")
    small = changelog.running_aggregates(df, "key", "seq", "value", ("count", "sum", "max"), 16)
    whole = changelog.running_aggregates(df, "key", "seq", "value", ("count", "sum", "max"), 1 << 40)
    cols = ["seq", "key", "running_count", "running_sum", "running_max"]
    assert sorted(small.select(cols).collect()) == sorted(whole.select(cols).collect())


def test_deletes_fold_away(spark):
    updates = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 2), (3, "a", None), (4, "b", None), (5, "b", 1)],
        "seq long, key string, value int",
    )
    got = [(r.key, r.value) for r in changelog.fold_changelog(updates, ["key"], ["seq"]).collect()]
    assert got == [("b", 1)]


def test_reducer_is_a_parameter(spark):
    keyed = rekey.rekey_pm(pm_df(spark))
    lowest = {r.key: r.value for r in aggregates.reduce_per_key(keyed, F.min).collect()}
    assert lowest == {"Ptuj": 5, "Koper": 3, "NG Grčna": 29}


def test_huge_copy_groups_are_expanded_in_blocks(spark):
    # Made-up readings: one record redelivered 23 times, next to ordinary rows.
    rows = [(5, "hot", 12)] * 23 + [(1, "hot", 3), (9, "hot", 40), (2, "cold", 11), (7, "cold", 11)]
    df = spark.createDataFrame(rows, "seq long, key string, value int")
    kinds = ("count", "sum", "max")
    cols = ["seq", "key", "running_count", "running_sum", "running_max"]
    blocks = changelog.running_aggregates(df, "key", "seq", "value", kinds, 4, block_rows=3)
    plain = changelog.running_aggregates(df, "key", "seq", "value", kinds, 4, collapse_copies=False)
    assert sorted(blocks.select(cols).collect()) == sorted(plain.select(cols).collect())
    counts = sorted(r.running_count for r in blocks.where("key = 'hot'").collect())
    assert counts == list(range(1, 26))
