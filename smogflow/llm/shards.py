"""Shards of nearly equal size, by a histogram sort.

Rows are ordered by a hash of their text and then by id, so equal texts lie
side by side and any group of them can still be divided.  The boundaries of
the shards are found before anything moves: each pass counts the exact bytes
between candidate boundaries in all partitions at once and narrows the
candidates down, until every boundary is as close to its place as asked.
Then the rows are exchanged once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import number_rows, settle

BINS = 64
_KEY = "decimal(38,0)"


def balanced_shards(documents: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Divide ``documents`` (``doc_id``, ``text``) into ``shards`` of nearly equal bytes.

    A row's ``size`` is the bytes of its text in UTF-8 and one more; a null
    text has none.  A boundary is off by at most ``tolerance`` of a shard, or
    by one row if that is larger.  With fewer rows than shards, some shards
    stay empty.  Rows that are equal in id and text stay together, a null id
    comes first.  Other columns are ignored.

    Returns per row ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the place in the shard counted from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    # Both parts of the key are shifted to be at least 0: 61 bits of the hash, then the id.
    place = F.shiftrightunsigned(F.xxhash64(text), 3).cast(_KEY) * F.lit(Decimal(2**64)) + (
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).cast(_KEY) + F.lit(Decimal(2**63))
    )
    keys = settle(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            place.cast(_KEY).alias("key"),
        )
    )
    bounds = boundaries(keys, shards, tolerance)
    shard = sum((F.when(F.col("key") >= _literal(b), 1).otherwise(0) for b in bounds), F.lit(0))

    placed = number_rows(keys.withColumn("shard", shard), "shard", ["key"])
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))


def boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which new shards begin; ``keys`` has ``key`` and ``size``."""
    total, low, high = keys.agg(F.sum("size"), F.min("key"), F.max("key")).first()
    if not total:
        return []
    slack = tolerance * total / shards
    found: list[int] = []
    ranges = [(int(low), int(high), 0, [total * i / shards for i in range(1, shards)])]
    while ranges:
        counted = _histogram(keys, ranges)
        narrower = []
        for i, (_, _, below, targets) in enumerate(ranges):
            for size, first, last in counted[i]:
                inside = [t for t in targets if below < t <= below + size]
                wide = []
                for t in inside:
                    early, late = t - below, below + size - t
                    if min(early, late) <= slack or first == last:
                        found.append(first if early <= late else last + 1)
                    else:
                        wide.append(t)
                if wide:
                    narrower.append((first, last, below, wide))
                below += size
        ranges = narrower
    return sorted(found)


def _histogram(keys: DataFrame, ranges: list[tuple]) -> list[list[tuple[int, int, int]]]:
    """Bytes, first and last key in each filled bin of each range, in order."""
    which, bin_ = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (low, high, _, _) in enumerate(ranges):
        inside = F.col("key").between(_literal(low), _literal(high))
        step = (high - low) // BINS + 1
        which = F.when(inside, i).otherwise(which)
        bin_ = F.when(inside, F.expr(f"(key - {low}BD) div {step}BD")).otherwise(bin_)
    rows = (
        keys.select(which.alias("which"), bin_.alias("bin"), "size", "key")
        .filter("which IS NOT NULL")
        .groupBy("which", "bin")
        .agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last"))
        .collect()  # at most BINS rows for each boundary
    )
    counted: list[list] = [[] for _ in ranges]
    for row in sorted(rows, key=lambda r: (r["which"], r["bin"])):
        counted[row["which"]].append((row["size"], int(row["first"]), int(row["last"])))
    return counted


def _literal(key: int) -> Column:
    return F.lit(Decimal(key)).cast(_KEY)
