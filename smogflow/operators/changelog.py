"""Tables as changelogs and changelogs as tables.

``running_changelog`` turns keyed rows into the stream of successive values a
running aggregate takes, one update per input row in arrival order (the batch
form of publishing a table's updates).  ``fold_changelog`` goes the other
way: the latest update per key wins and a null value deletes the key.

A running aggregate per key in arrival order is a window over each key.  A
plain ``Window.partitionBy(key)`` would put every row of a hot place into one
task, so the history is cut into fixed ranges of the order column ("chunks").
Each (key, chunk) is aggregated on its own, the per-chunk totals (one row per
key and chunk, map-side combined) are turned into running offsets with a
small window over chunks, and each row adds the offset of the chunks before
it.  No task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogflow.operators.spread import spread
from smogflow.schemas import PM10_ALERT_THRESHOLD

# Width of one chunk in units of the order column.  Arrival sequence numbers
# grow by about one per record, so a chunk holds up to about a million rows.
DEFAULT_CHUNK_WIDTH = 1 << 20

_KINDS = ("count", "sum", "max")


# Copies of one record are expanded this many at a time.
DEFAULT_BLOCK_ROWS = 1 << 16


def _expand_copies(rows: DataFrame, copies: str, index: str, block_rows: int) -> DataFrame:
    """One row per copy: adds ``index`` = 1..copies.

    Copies are generated a block of at most ``block_rows`` at a time, so a
    huge group never builds one huge array; generation streams row by row.
    """
    n = F.col(copies)
    block = "__block"
    return (
        rows.withColumn(
            block, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / block_rows)))
        )
        .withColumn(
            index,
            F.explode(
                F.sequence(
                    F.col(block) * block_rows + 1, F.least(n, (F.col(block) + 1) * block_rows)
                )
            ),
        )
        .drop(block)
    )


def running_aggregates(
    df: DataFrame,
    key: str,
    order: str,
    measure: str | None,
    kinds: tuple[str, ...],
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    collapse_copies: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Adds ``running_<kind>`` for each kind in ``kinds``: the aggregate of
    ``measure`` over the key's rows up to and including this one, by ``order``.

    Rows with equal ``order`` must be identical copies; they are taken one
    after the other.  With ``collapse_copies`` they are first counted into one
    weighted row (a map-side aggregate), so even a huge group of copies never
    fills one window partition, and expanded again at the end.  Batch only.
    """
    for kind in kinds:
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    chunk = "__chunk"
    copies = "__copies"
    chunked = df.withColumn(chunk, F.floor(F.col(order) / F.lit(chunk_width)))
    if collapse_copies:
        # One shuffle by (key, chunk); counting copies and the windows below
        # all reuse that partitioning.
        rows = (
            spread(chunked, key, chunk)
            .groupBy(*chunked.columns)
            .agg(F.count(F.lit(1)).alias(copies))
        )
    else:
        rows = chunked.withColumn(copies, F.lit(1).cast("long"))
    w = F.col(copies)

    def agg(kind: str, over=None) -> Column:
        if kind == "count":
            expr = F.sum(w)
        elif kind == "sum":
            expr = F.sum(w * F.col(measure).cast("long"))
        else:
            expr = F.max(measure)
        return expr if over is None else expr.over(over)

    within = (
        Window.partitionBy(key, chunk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.select("*", *[agg(k, within).alias(f"__local_{k}") for k in kinds])

    # Straight from the input, so each task sends one row per key and chunk.
    whole = {
        "count": F.count(F.lit(1)),
        "sum": F.sum(F.col(measure).cast("long")) if measure else None,
        "max": F.max(measure) if measure else None,
    }
    totals = chunked.groupBy(key, chunk).agg(*[whole[k].alias(f"__total_{k}") for k in kinds])
    before = (
        Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        key,
        chunk,
        *[
            (F.sum if k != "max" else F.max)(f"__total_{k}").over(before).alias(f"__prior_{k}")
            for k in kinds
        ],
    )
    out = local.join(offsets, [key, chunk], "inner")
    for k in kinds:
        prior, here = F.col(f"__prior_{k}"), F.col(f"__local_{k}")
        if k == "max":
            value = F.when(prior.isNull(), here).otherwise(F.greatest(prior, here))
        else:
            value = F.coalesce(prior, F.lit(0)) + here
        out = out.withColumn(f"__last_{k}", value)
    if collapse_copies:
        out = _expand_copies(out, copies, "__copy", block_rows)
        later = w - F.col("__copy")
    else:
        later = F.lit(0)
    for k in kinds:
        last = F.col(f"__last_{k}")
        if k == "count":
            value = last - later
        elif k == "sum":
            value = last - F.coalesce(later * F.col(measure).cast("long"), F.lit(0))
        else:
            value = last
        out = out.withColumn(f"running_{k}", value)
    helpers = [chunk, copies, "__copy"] + [
        f"__{p}_{k}" for p in ("local", "prior", "total", "last") for k in kinds
    ]
    return out.drop(*helpers)


def count_changelog(keyed: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """(seq, key, value): the running row count of each key, as text."""
    r = running_aggregates(keyed, "key", "seq", None, ("count",), chunk_width)
    return r.select("seq", "key", F.col("running_count").cast("string").alias("value"))


def max_changelog(
    keyed: DataFrame,
    threshold: int | None = PM10_ALERT_THRESHOLD,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """(seq, key, value): the running maximum of each key.

    With a ``threshold``, an update whose maximum is not strictly above it
    carries a null value: a filtered table publishes a tombstone for a key
    that fails the filter.
    """
    r = running_aggregates(keyed, "key", "seq", "value", ("max",), chunk_width)
    value = F.col("running_max")
    if threshold is not None:
        value = F.when(value > F.lit(threshold), value)
    return r.select("seq", "key", value.cast("int").alias("value"))


def average_changelog(keyed: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """(seq, key, value): the running mean of each key's values."""
    r = running_aggregates(keyed, "key", "seq", "value", ("count", "sum"), chunk_width)
    mean = (F.col("running_sum") / F.col("running_count")).cast("double")
    return r.select("seq", "key", mean.alias("value"))


def fold_changelog(
    updates: DataFrame,
    keys: list[str],
    order: list[str],
    value: str = "value",
) -> DataFrame:
    """The table a changelog describes: per key, the value of the update with
    the greatest ``order``; keys whose latest value is null are deleted.

    ``max_by`` is a partial aggregate, so a hot key is folded map-side first.
    Updates that tie on the whole order must be copies of one another.
    """
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value)
    )
    return latest.where(F.col(value).isNotNull())


def compare_tables(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Published text values beside the numbers they should be.

    Both tables have ``topic``, ``key`` and ``value``; keys must be equal to the
    last character.  A row that one side lacks has null there.  ``off_by`` is
    the difference, null where a value is missing or isn't a plain number.
    """
    stored = published.select("topic", "key", F.col("value").alias("published"))
    right = recomputed.select("topic", "key", F.col("value").cast("double").alias("recomputed"))
    number = F.when(F.col("published").rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), F.col("published").cast("double"))
    return stored.join(right, ["topic", "key"], "full").withColumn("off_by", F.abs(number - F.col("recomputed")))
