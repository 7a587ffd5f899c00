"""Inner interval joins of the gas and PM streams.

Two rows pair when their join keys are equal and non-null and their times
differ by at most a distance ``d``, both bounds included.  Every pair is a
row: a gas reading with three partners appears three times.

Batch histories cover weeks, so joining on the key alone would compare every
pair of a station's readings.  The batch form therefore adds a time bucket to
the equi-join key: buckets are ``2d`` wide, a right row sits in the bucket of
its time, and a left row is copied into the (at most two) buckets that its
``[t - d, t + d]`` range touches.  Each candidate pair meets in exactly one
bucket, and the exact range test runs after the equi-join.  A hot station is
spread over its buckets instead of landing in one task; AQE's skew handling
splits any bucket that is still too large.

The streaming form uses the same bucketed key, so a new row is only compared
with the buffered rows of its own bucket, and puts a watermark on both inputs;
the range condition on the event times lets Spark drop join state older than
the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.schemas import ALLOWED_LATENESS, GAS_FIELDS, PM_FIELDS


def _interval_micros(interval: str) -> int:
    amount, unit = interval.split()
    scale = {
        "second": 1,
        "seconds": 1,
        "minute": 60,
        "minutes": 60,
        "hour": 3600,
        "hours": 3600,
        "day": 86400,
        "days": 86400,
    }[unit.lower()]
    return int(float(amount) * scale * 1_000_000)


def _within(left_time: Column, right_time: Column, distance: str) -> Column:
    d = F.expr(f"INTERVAL {distance}")
    return (right_time >= left_time - d) & (right_time <= left_time + d)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    distance: str,
    lateness: str = ALLOWED_LATENESS,
    bucket_factor: int = 2,
) -> DataFrame:
    """Inner join of rows with equal keys and times at most ``distance`` apart.

    The two inputs must have disjoint column names.  Both forms use the
    bucketed plan described above; streaming inputs also get a ``lateness``
    watermark on each side and run as Spark's symmetric hash join.
    ``bucket_factor`` sets the bucket width in multiples of ``distance`` (at
    least 2): wider buckets copy fewer left rows into two buckets but put more
    candidates in each.
    """
    if bucket_factor < 2:
        raise ValueError("buckets must be at least twice the join distance wide")
    streaming = left.isStreaming or right.isStreaming
    if streaming:
        left = left.withWatermark(left_time, lateness)
        right = right.withWatermark(right_time, lateness)

    d = _interval_micros(distance)
    width = bucket_factor * d
    bucket = "__bucket"
    left_us = F.unix_micros(F.col(left_time))
    left_b = left.where(F.col(left_key).isNotNull() & F.col(left_time).isNotNull()).withColumn(
        bucket,
        F.explode(
            F.sequence(
                F.floor((left_us - F.lit(d)) / F.lit(width)),
                F.floor((left_us + F.lit(d)) / F.lit(width)),
            )
        ),
    )
    right_bucket = "__bucket_r"
    right_b = right.where(
        F.col(right_key).isNotNull() & F.col(right_time).isNotNull()
    ).withColumn(right_bucket, F.floor(F.unix_micros(F.col(right_time)) / F.lit(width)))
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(bucket) == F.col(right_bucket))
        & _within(F.col(left_time), F.col(right_time), distance)
    )
    return left_b.join(right_b, cond, "inner").drop(bucket, right_bucket)


def gas_with_pm(
    gas: DataFrame,
    pm: DataFrame,
    key: str = "key",
    distance: str = "5 minutes",
    time: str = "event_time",
    pm_id: str = "seq",
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Each gas row once per PM row with the same ``key`` within ``distance``.

    Keeps the gas row's columns and adds ``pm_<pm_id>`` and ``join_time``, the
    later of the two times.  This is not a semi join.
    """
    p = pm.select(
        F.col(key).alias("__pm_key"),
        F.col(time).alias("__pm_time"),
        F.col(pm_id).alias(f"pm_{pm_id}"),
    )
    joined = interval_join(gas, p, key, "__pm_key", time, "__pm_time", distance, lateness)
    return joined.select(
        *[F.col(c) for c in gas.columns],
        F.col(f"pm_{pm_id}"),
        F.greatest(F.col(time), F.col("__pm_time")).alias("join_time"),
    )


def side_by_side(
    gas: DataFrame,
    pm: DataFrame,
    ids: tuple[str, ...] = ("seq",),
    key: str = "stationId",
    distance: str = "30 minutes",
    time: str = "event_time",
    lateness: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Gas (``s1_``) and PM (``s2_``) rows side by side for equal ``key`` within ``distance``.

    Output columns: the ``ids`` of each side, then the nine gas fields and the
    seven PM fields, each prefixed.  Both sides keep their own place and
    coordinates.
    """
    s1 = gas.select(
        *[F.col(c).alias("s1_" + c) for c in ids + GAS_FIELDS], F.col(time).alias("__s1_time")
    )
    s2 = pm.select(
        *[F.col(c).alias("s2_" + c) for c in ids + PM_FIELDS], F.col(time).alias("__s2_time")
    )
    joined = interval_join(
        s1, s2, "s1_" + key, "s2_" + key, "__s1_time", "__s2_time", distance, lateness
    )
    cols = (
        [f"s1_{c}" for c in ids]
        + [f"s2_{c}" for c in ids]
        + [f"s1_{c}" for c in GAS_FIELDS]
        + [f"s2_{c}" for c in PM_FIELDS]
    )
    return joined.select(*cols)
