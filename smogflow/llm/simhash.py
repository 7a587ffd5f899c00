"""Near duplicates by SimHash fingerprints of 64 bits.

Fingerprints within a few bits of each other are found through their bit
counts: cut into segments of two bits, two fingerprints differ by at least the
Manhattan distance of their segment counts.  That distance can be spread over
at most as many blocks of segments as it has units, so the other blocks agree,
and a grid on every choice of such blocks brings all close fingerprints
together.  Each candidate is then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import components, join_groups, joined_clusters, settle

_EVEN_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half its shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip(starts, ends[shingle - 1 :])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Groups of ``documents`` (``doc_id``, ``text``) linked by fingerprints ``distance`` or fewer bits apart.

    A text is the words between ASCII white space with A-Z in lower case; its
    shingles are all runs of ``shingle`` words, repeats included, or the whole
    text if it has fewer.  Null and empty texts have fingerprint zero, which is
    linked like any other.  Rows that repeat an id count once for each row; a
    null id is only a component's id if it has no other.

    Returns per input row ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links lead to.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    marked = settle(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
            fingerprints, "doc_id long, print long"
        )
    )
    prints = settle(marked.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    roots = close_groups(prints.select("print"), distance)
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = settle(rooted.join(lowest, "root").select("print", "n", "component_id"))
    return join_groups(marked, found, "print", "n", marked.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def close_groups(prints: DataFrame, distance: int) -> DataFrame:
    """``node`` and ``root`` for fingerprints that pairs within ``distance`` bits connect.

    Every fingerprint is first compared with the smallest one in each of its
    cells.  In a crowd of near copies that already connects nearly all of them,
    so only cells that still hold unconnected fingerprints compare the rest.
    """
    bits, upper = F.col("print"), F.shiftrightunsigned("print", 1)
    one = bits.bitwiseXOR(upper).bitwiseAND(F.lit(_EVEN_BITS))
    two = bits.bitwiseAND(upper).bitwiseAND(F.lit(_EVEN_BITS))
    counts = one.bitwiseOR(F.shiftleft(two, 1))  # 0, 1 or 2 for each segment
    cells = F.array(*[counts.bitwiseAND(F.lit(mask)) for mask in _grids(distance)])
    placed = prints.select("print", F.posexplode(cells).alias("grid", "cell"))
    shared = placed.groupBy("grid", "cell").agg(F.min("print").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    crowd = settle(placed.join(shared.drop("n"), ["grid", "cell"]))
    led = crowd.filter((F.col("print") != F.col("lead")) & _within("print", "lead", distance))
    led = settle(led.select(F.col("print").alias("a"), F.col("lead").alias("b")).distinct())

    roots = settle(components(led))
    crowd = crowd.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "grid", "cell", "print", F.coalesce("root", "print").alias("root")
    )
    divided = crowd.groupBy("grid", "cell").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    rest = settle(crowd.join(divided.filter("low != high").select("grid", "cell"), ["grid", "cell"]))
    left = rest.select("grid", "cell", F.col("print").alias("a"), F.col("root").alias("root_a"))
    right = rest.select("grid", "cell", F.col("print").alias("b"), F.col("root").alias("root_b"))
    apart = (F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b"))
    pairs = left.join(
        right,
        (left["grid"] == right["grid"]) & (left["cell"] == right["cell"]) & apart & _within("a", "b", distance),
    )
    return joined_clusters(roots, pairs.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))


def _within(a: str, b: str, distance: int) -> Column:
    """Total bit counts bound the distance from below; the bits themselves decide."""
    bound = F.abs(F.bit_count(F.col(a)) - F.bit_count(F.col(b))) <= distance
    return bound & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance)


def _grids(distance: int) -> list[int]:
    """Masks over the packed segment counts, one for each choice of blocks that may have to agree."""
    blocks = distance + 3
    cuts = [round(i * 32 / blocks) for i in range(blocks + 1)]
    masks = [sum(3 << (2 * s) for s in range(low, high)) for low, high in zip(cuts, cuts[1:])]
    chosen = (sum(c) for c in combinations(masks, blocks - distance))
    return [m - 2**64 if m >= 2**63 else m for m in chosen]


def one_of_each_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with only the smallest id of each group that ``near_duplicates`` finds."""
    groups = near_duplicates(documents, shingle, distance)
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(copies, documents["doc_id"].cast("long") == F.col("_copy"), "left_anti")
