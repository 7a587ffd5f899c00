"""Streams against batch results: per-record micro-batches, restart on a
checkpoint, late rows and the materialized table."""

import io
from functools import partial

from pyspark.sql import functions as F

from smogflow import schemas
from smogflow.operators import joins
from smogflow.plans.restart import gas_count_changelog, run_gas_count
from smogflow.plans.streams import join_late_arrivals
from smogflow.sources.tables import read_parts_stream
from smogflow.streaming import jobs
from smogflow.streaming.job import Job
from smogflow.streaming.pairs import StreamPairs
from smogflow.streaming.runner import run_available
from smogflow.streaming.sinks import ChangelogFolder
from tests.fixtures import GAS, gas_df, pm_df, write_one_file_per_row


def test_filtered_max_stream_one_record_per_batch(spark, scratch):
    source = write_one_file_per_row(spark, pm_df(spark), f"{scratch}/pm")
    out = ChangelogFolder(spark, f"{scratch}/max", ["key"], jobs.MAX_UPDATE, tombstone_column="value")
    stream = read_parts_stream(spark, source, schemas.PM_HISTORY, max_files_per_trigger=1)
    run_available(jobs.changelog_writer(jobs.running_filtered_max(stream), out, f"{scratch}/ckpt", "max"))
    updates = [(r.key, r.value) for r in out.updates().orderBy("batch_id").collect()]
    assert updates == [
        ("Ptuj", None),
        ("Ptuj", None),
        ("Ptuj", 11),
        ("Koper", None),
        ("Ptuj", 11),
        ("NG Grčna", 29),
        ("Koper", None),
    ]
    assert sorted((r.key, r.value) for r in out.table().collect()) == [("NG Grčna", 29), ("Ptuj", 11)]


def test_count_resumes_from_its_checkpoint(spark, scratch):
    source = write_one_file_per_row(spark, gas_df(spark), f"{scratch}/gas")
    run = f"{scratch}/run"
    first = run_gas_count(spark, source, run)
    assert [(r.key, r.value) for r in first.collect()] == [("Ptuj", "3")]
    batches_before = gas_count_changelog(spark, run).updates().agg(F.max("batch_id")).first()[0]
    extra = gas_df(spark, [(4, 60_000, "E9", "Ptuj", 5, 5, 5)])
    extra.coalesce(1).write.mode("append").parquet(source)
    second = run_gas_count(spark, source, run)
    assert [(r.key, r.value) for r in second.collect()] == [("Ptuj", "4")]
    new = gas_count_changelog(spark, run).updates().where(F.col("batch_id") > batches_before)
    assert [(r.key, r.value) for r in new.collect()] == [("Ptuj", "4")]


def _late_join(spark, scratch, lateness):
    """One file per trigger on each side: both E1 rows at 0, rows at +10 hours that
    match nothing (two batches of them, so the raised watermark is in force),
    then a PM E1 row stamped +1 second."""
    gas = gas_df(
        spark,
        [(1, 0, "E1", "Ptuj", 1, 1, 1), (3, 36_000_000, "X", "Ptuj", 1, 1, 1), (6, 36_000_000, "Z", "Ptuj", 1, 1, 1)],
    )
    pm = pm_df(
        spark,
        [
            (2, 0, "E1", "Ptuj", 5),
            (4, 36_000_000, "Y", "Ptuj", 5),
            (5, 36_000_000, "W", "Ptuj", 5),
            (7, 1_000, "E1", "Ptuj", 5),
        ],
    )
    g = read_parts_stream(
        spark, write_one_file_per_row(spark, gas, f"{scratch}/g"), schemas.GAS_HISTORY, 1
    )
    p = read_parts_stream(
        spark, write_one_file_per_row(spark, pm, f"{scratch}/p"), schemas.PM_HISTORY, 1
    )
    pairs = joins.gas_with_pm(g, p, key="key", distance="5 minutes", lateness=lateness)
    run_available(
        pairs.writeStream.format("parquet")
        .option("path", f"{scratch}/out")
        .option("checkpointLocation", f"{scratch}/ckpt")
    )
    return sorted((r.seq, r.pm_seq) for r in spark.read.parquet(f"{scratch}/out").collect())


def test_late_row_joins_within_the_allowed_lateness(spark, scratch):
    assert _late_join(spark, scratch, "24 hours") == [(1, 2), (1, 7)]


def test_late_row_is_dropped_beyond_the_allowed_lateness(spark, scratch):
    assert _late_join(spark, scratch, "10 minutes") == [(1, 2)]


def test_table_survives_retries_and_compaction(spark, scratch):
    table = ChangelogFolder(
        spark, f"{scratch}/avg", ["stationLocation"], jobs.AVERAGE_UPDATE, compact_every=2, view_name="avg_t"
    )

    def batch(rows):
        return spark.createDataFrame(rows, schema=jobs.AVERAGE_UPDATE)

    table.write_batch(batch([("Ptuj", 1.0)]), 0)
    table.write_batch(batch([("Ptuj", 2.0), ("Koper", 3.0)]), 1)
    table.write_batch(batch([("Ptuj", 2.0), ("Koper", 3.0)]), 1)  # a retried batch
    table.write_batch(batch([("Koper", 4.0)]), 2)  # compacts through batch 2
    table.write_batch(batch([("Ptuj", 5.0)]), 3)
    got = sorted((r.stationLocation, r.averagePM10) for r in table.table().collect())
    assert got == [("Koper", 4.0), ("Ptuj", 5.0)]
    assert sorted(tuple(r) for r in spark.table("avg_t").collect()) == got


def test_print_updates_writes_key_value_lines(spark):
    out = io.StringIO()
    updates = spark.createDataFrame([("Ptuj", 11), ("Koper", None)], schema=jobs.MAX_UPDATE)
    jobs.print_updates(updates, out=out)
    assert sorted(out.getvalue().splitlines()) == ["Koper, null", "Ptuj, 11"]


def test_stream_of_whole_history_equals_batch_count(spark, scratch):
    df = gas_df(spark, GAS * 1)
    source = write_one_file_per_row(spark, df, f"{scratch}/src")
    result = run_gas_count(spark, source, f"{scratch}/run")
    assert [(r.key, r.value) for r in result.collect()] == [("Ptuj", "3")]


def test_preview_of_a_short_stream_ends_with_all_rows(spark, scratch):
    from smogflow.streaming.runner import RowBudget, run_until, start_preview

    source = write_one_file_per_row(spark, gas_df(spark), f"{scratch}/gas")
    budget = RowBudget(10)
    stream = read_parts_stream(spark, source, schemas.GAS_HISTORY, max_files_per_trigger=1)
    query = start_preview(
        jobs.preview_writer(stream, f"{scratch}/out", f"{scratch}/ckpt", budget, ["seq"], "preview")
    )
    run_until(query, budget)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3]


def test_preview_stops_after_its_budget(spark, scratch):
    from smogflow.streaming.runner import RowBudget, run_until, start_preview

    source = write_one_file_per_row(spark, pm_df(spark), f"{scratch}/pm")
    budget = RowBudget(3)
    stream = read_parts_stream(spark, source, schemas.PM_HISTORY, max_files_per_trigger=1)
    query = start_preview(
        jobs.preview_writer(stream, f"{scratch}/out", f"{scratch}/ckpt", budget, ["seq"], "preview3")
    )
    run_until(query, budget)
    assert not query.isActive
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3]


def test_replay_over_many_batches_ends_at_the_batch_result(spark, scratch):
    import os

    from smogflow.operators import aggregates
    from smogflow.sources.tables import read_table
    from tests.conftest import as_multiset, data_dir

    folder = os.path.join(data_dir(), "odd")
    pm = read_table(spark, folder, "pm_readings")
    pm.repartitionByRange(6, "seq").write.parquet(f"{scratch}/pm")
    stream = read_parts_stream(spark, f"{scratch}/pm", schemas.PM_HISTORY, max_files_per_trigger=1)

    top = ChangelogFolder(spark, f"{scratch}/max", ["key"], jobs.MAX_UPDATE, tombstone_column="value")
    run_available(jobs.changelog_writer(jobs.running_filtered_max(stream), top, f"{scratch}/c1", "m"))
    assert top.updates().select("batch_id").distinct().count() > 1
    assert as_multiset(top.table().collect()) == as_multiset(aggregates.max_pm10_alerts(pm).collect())

    avg = ChangelogFolder(
        spark, f"{scratch}/avg", ["stationLocation"], jobs.AVERAGE_UPDATE, compact_every=2
    )
    run_available(jobs.changelog_writer(jobs.running_average(stream), avg, f"{scratch}/c2", "a"))
    got = {r.stationLocation: r.averagePM10 for r in avg.table().collect()}
    want = {r.stationLocation: r.averagePM10 for r in aggregates.avg_pm10_by_location(pm).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_join_state_stays_small_over_many_files(spark, scratch, monkeypatch):
    """Two weeks of made-up readings, one file a day: all pairs are found, and the state holds about two days."""
    day = 24 * 3600_000
    gas = [(i, i * day // 4, "E1", "Ptuj", 1, 1, 1) for i in range(56)]
    pm = [(100 + i, i * day // 4 + 60_000, "E1", "Ptuj", 5) for i in range(56)]
    for start in range(0, 56, 4):
        gas_df(spark, gas[start : start + 4]).coalesce(1).write.mode("append").parquet(f"{scratch}/gas_readings.parquet")
        pm_df(spark, pm[start : start + 4]).coalesce(1).write.mode("append").parquet(f"{scratch}/pm_readings.parquet")
    job = Job.named(spark, "two-weeks")
    kept, take_in = [], StreamPairs.take_in

    def watched(pairs, batch, batch_id):
        take_in(pairs, batch, batch_id)
        kept.append(pairs.waiting.read().count())

    monkeypatch.setattr(StreamPairs, "take_in", watched)
    found = join_late_arrivals(spark, scratch, job, max_bytes_per_trigger=1)
    assert sorted((r.seq, r.pm_seq) for r in found.collect()) == [(i, 100 + i) for i in range(56)]
    (query,) = job.queries.values()
    held = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
    assert len(held) >= 14 and max(held) <= 40 and held[-1] <= max(held[:6])
    assert len(kept) >= 14 and 0 < max(kept) <= 40 and kept[-1] <= max(kept[:6])


def test_a_repeated_batch_adds_no_pairs(spark, scratch):
    """Made-up readings in two batches, the second taken in again after a stop between its two steps."""
    later = 20 * 3600_000
    gas = gas_df(spark, [(1, 0, "E1", "Ptuj", 1, 1, 1), (2, later, "E1", "Ptuj", 1, 1, 1)])
    pm = pm_df(spark, [(3, 60_000, "E1", "Ptuj", 5), (4, later, "E1", "Ptuj", 5), (5, later, "E2", "Ptuj", 5)])
    join = partial(joins.gas_with_pm, key="key", distance="5 minutes")

    def batch(gas_rows, pm_rows):
        left, right = gas_rows.select(F.struct("*").alias("left")), pm_rows.select(F.struct("*").alias("right"))
        return left.unionByName(right, allowMissingColumns=True)

    pairs = StreamPairs(gas, pm, f"{scratch}/joined", join, "event_time", "5 minutes")
    pairs.take_in(batch(gas.where("seq = 1"), pm.where("seq > 3")), 0)
    assert pairs.table().count() == 0 and pairs.waiting.read().count() == 3
    second = batch(gas.where("seq = 2"), pm.where("seq = 3"))
    write, pairs.waiting.write = pairs.waiting.write, lambda *_, **__: None
    pairs.take_in(second, 1)
    pairs.waiting.write = write
    for _ in range(2):
        pairs.take_in(second, 1)
        assert sorted((r.seq, r.pm_seq) for r in pairs.table().collect()) == [(1, 3), (2, 4)]
