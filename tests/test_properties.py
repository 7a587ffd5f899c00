"""Properties over generated readings: results ignore row order and chunking,
and folding a changelog gives back its aggregate."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smogflow.operators import aggregates, changelog, rekey

# Made-up readings: a few places (one with a trailing space, one null), fault
# values, and repeated sequence numbers for redelivered copies.
PLACES = st.sampled_from(["Ptuj", "Ptuj ", "NG Grčna", None])
PM10 = st.sampled_from([-999, 0, 1, 9, 10, 11, 60, 400, None])
READING = st.tuples(st.integers(min_value=1, max_value=60), PLACES, PM10)

SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _frame(spark, rows):
    # Copies share a seq and are identical, as redeliveries are.
    by_seq = {}
    for row in rows:
        by_seq[row[0]] = min(by_seq.get(row[0], row), row, key=repr)
    data = [by_seq[seq] for seq, _, _ in rows]
    return spark.createDataFrame(data, "seq long, stationLocation string, pm10 int")


@SETTINGS
@given(rows=st.lists(READING, min_size=1, max_size=25), width=st.integers(min_value=1, max_value=30))
def test_chunk_width_does_not_change_the_changelog(spark, rows, width):
    keyed = rekey.rekey_pm(_frame(spark, rows))
    small = changelog.max_changelog(keyed, chunk_width=width).collect()
    whole = changelog.max_changelog(keyed, chunk_width=1 << 40).collect()
    assert sorted(small, key=str) == sorted(whole, key=str)
    avg_small = changelog.average_changelog(keyed, chunk_width=width).collect()
    avg_whole = changelog.average_changelog(keyed, chunk_width=1 << 40).collect()
    assert sorted(avg_small, key=str) == sorted(avg_whole, key=str)


@SETTINGS
@given(rows=st.lists(READING, min_size=1, max_size=25), data=st.data())
def test_aggregates_ignore_row_order(spark, rows, data):
    shuffled = data.draw(st.permutations(rows))
    a = _frame(spark, rows)
    b = _frame(spark, shuffled)
    for op in (aggregates.max_pm10_by_location, aggregates.avg_pm10_by_location):
        assert sorted(op(a).collect(), key=str) == sorted(op(b).collect(), key=str)


@SETTINGS
@given(rows=st.lists(READING, min_size=1, max_size=25), width=st.integers(min_value=1, max_value=30))
def test_folding_the_count_changelog_gives_the_count(spark, rows, width):
    df = _frame(spark, rows)
    keyed = rekey.rekey(df, "stationLocation", F.lit(1))
    log = changelog.count_changelog(keyed, chunk_width=width)
    last = log.groupBy("key").agg(F.max(F.col("value").cast("long")).cast("string").alias("value"))
    total = aggregates.gas_count_by_location(df)
    assert sorted(last.collect()) == sorted(total.collect())
