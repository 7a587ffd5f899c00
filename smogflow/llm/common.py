"""Steps that several corpus operations share: cutting lineage, joining groups
that may be very large, and connected components."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from smogflow.session import checkpoint_root

# A group with more than one in so many of all rows counts as hot; there can
# be no more than this many such groups, so they are always safe to broadcast.
HOT_SHARE = 1000


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then neither repeat the work before nor depend on the
    executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def discard(*settled: DataFrame) -> None:
    """Free the disk of earlier steps, once all that read them is settled itself.

    Removes what ``settle`` wrote for the given tables.  Spark removes the
    shuffle files of finished steps as soon as the driver forgets the steps,
    which collecting its garbage brings about.
    """
    for df in settled:
        written = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(written.get())
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    gc.collect()
    SparkSession.active().sparkContext._jvm.System.gc()


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per ``key``), safe for groups of any size.

    ``size`` is the column of ``groups`` that counts a group's rows, ``total``
    the number of all rows.  Rows of the at most ``HOT_SHARE`` groups above
    that share meet theirs by broadcast and never gather in one task; all
    others are joined by a shuffle.  Both inputs are read twice, so settle
    them first.
    """
    hot = F.col(size) > max(total // HOT_SHARE, 1)
    large = F.broadcast(groups.filter(hot))
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(groups.filter(~hot), key)
    )


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``: each row's number within its ``group``, from 0 without gaps.

    ``group`` must rise with ``order``.  A global sort numbers the rows in each
    of its partitions; the first row and the count of every stretch of one
    group in one partition then give the places, so even a group that holds
    most rows is spread over many tasks.
    """
    placed = settle(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("stretch", F.shiftright("at", 33))
    starts = placed.groupBy(group, "stretch").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(group, "stretch", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    # At most one row per group and one more per sort partition, however many rows there are.
    return (
        placed.join(F.broadcast(starts), [group, "stretch"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("at", "stretch", "shift")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a``, ``b``: long ids of two linked nodes).

    Returns ``node`` and ``root`` for every linked node, where ``root`` is the
    smallest node that can be reached.  Each pass first hangs the larger
    neighbours of every node below its smallest neighbour, then does the same
    with the smaller ones, until nothing moves; the number of links never
    grows, and passes grow with the logarithm of the nodes.
    """
    spark = links.sparkSession
    pairs = (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    pairs, before = settle(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = settle(_hang(both, 2 * state[0], above=True))
        pairs = settle(_hang(pairs, state[0], above=False))
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def joined_clusters(clusters: DataFrame, links: DataFrame) -> DataFrame:
    """``clusters`` (``node``, ``root``) after ``links`` (``a``, ``b``) between their roots; the smallest root stays.

    A root that is linked but has no cluster of its own is added.
    """
    moved = components(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
    followed = clusters.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    lone = moved.join(clusters.select(F.col("node").alias("root")), "root", "left_anti")
    return followed.unionByName(lone.select(F.col("root").alias("node"), F.col("top").alias("root")))


def _hang(pairs: DataFrame, total: int, above: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest of them, or to ``a`` if it is smaller."""
    lowest = (
        pairs.groupBy("a")
        .agg(F.min("b").alias("low"), F.count("*").alias("n"))
        .withColumn("low", F.least("a", "low"))
    )
    moved = join_groups(pairs, lowest, "a", "n", total)
    moved = moved.filter("b > a") if above else moved
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not above:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()
