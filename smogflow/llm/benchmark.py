"""Benchmark passages in training documents, also with some words replaced.

A spaced seed is a hash of the words under a fixed mask; the words it leaves
out may differ.  Seeds of the benchmark are looked up at every position of
every document, and each hit is then checked word by word in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import settle

# Which words of a window count.  Short masks with gaps fit between replaced words: with one word in five
# replaced at random, they find practically every passage of 12 words or more.
MASKS = ("1101011", "1110011", "1011101")
# Seeds that are broadcast together; a larger benchmark is looked up in several blocks.
SEEDS_AT_ONCE = 1_000_000
MISMATCH_COST = 4


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(rows: DataFrame, *keep: str) -> DataFrame:
    """``seed`` and ``at`` for every mask and position of the hashed words in ``hashes``."""
    span = len(MASKS[0])
    starts = F.when(F.size("hashes") >= span, F.sequence(F.lit(0), F.size("hashes") - span))
    at = rows.select(*keep, "hashes", F.explode(starts).alias("at"))
    seeds = [
        F.xxhash64(F.lit(m), *[F.get("hashes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"])
        for m, mask in enumerate(MASKS)
    ]
    return at.select(*keep, "at", F.explode(F.array(*seeds)).alias("seed"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, least: int = 12) -> DataFrame:
    """Where ``documents`` (``doc_id``, ``text``) repeat passages of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits in lower case.  An overlap is a
    stretch of at least ``least`` words at the same distance in both texts, of
    which four in five or more agree; the longest one counts.  Items with fewer
    words are found where all their words stand in a row; those under 7 words
    say too little to be looked for.  Null texts and ids have no overlaps, and
    repeated rows are reported once.

    Returns one row per document, item and offset: ``doc_id``, ``item_id``,
    ``doc_start``, ``item_start`` (in words), ``n_words`` and ``n_equal``.
    """
    hashed = F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    items = settle(benchmark.filter("item_id IS NOT NULL").select("item_id", hashed).distinct())
    seeds = settle(_seeds(items, "item_id").withColumnRenamed("at", "item_at").distinct())
    blocks = -(-seeds.count() // SEEDS_AT_ONCE) or 1
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", hashed)
    hits = None
    for block in range(blocks):
        part = F.broadcast(seeds.filter(F.pmod("seed", F.lit(blocks)) == block))
        found = _seeds(texts, "doc_id").join(part, "seed")
        found = found.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
        hits = found if hits is None else hits.unionByName(found)
    hits = settle(hits.distinct())

    # Both texts from where they begin to lie side by side.
    item_from, doc_from = F.greatest(F.lit(0), -F.col("shift")), F.greatest(F.lit(0), F.col("shift"))
    sides = (
        hits.join(texts, "doc_id")
        .join(items.withColumnRenamed("hashes", "item"), "item_id")
        .select("doc_id", "item_id", "hashes", "item", item_from.alias("item_from"), doc_from.alias("doc_from"))
    )
    both = F.least(F.size("item") - F.col("item_from"), F.size("hashes") - F.col("doc_from"))
    equal = F.zip_with(
        F.slice("hashes", F.col("doc_from") + 1, both), F.slice("item", F.col("item_from") + 1, both), lambda a, b: a == b
    )
    words = F.size("item").alias("words")
    stretch = sides.select("doc_id", "item_id", "item_from", "doc_from", words, equal.alias("equal"))
    stretch = stretch.withColumn("best", _longest_stretch(F.col("equal")))
    length = (F.col("best.end") - F.col("best.start")).alias("n_words")
    agreed = F.size(F.filter(F.slice("equal", F.col("best.start") + 1, length), lambda same: same))
    whole_item = (F.col("words") < least) & (length == F.col("words")) & (agreed == length)
    return (
        stretch.filter((length >= least) | whole_item)
        .select(
            "doc_id",
            "item_id",
            (F.col("doc_from") + F.col("best.start")).alias("doc_start"),
            (F.col("item_from") + F.col("best.start")).alias("item_start"),
            length,
            agreed.alias("n_equal"),
        )
        .distinct()
    )


def _longest_stretch(equal: Column) -> Column:
    """``start`` and ``end`` of the longest stretch that begins and ends with an equal word and has four in five.

    With 1 for an equal word and ``MISMATCH_COST`` off for another, that is the
    longest stretch whose sum isn't negative.  It begins where the running sum
    is lower than ever before, so only those places are remembered.
    """
    zero, lows = F.lit(0), F.array().cast("array<struct<sum:int,at:int>>")
    state = F.struct(zero.alias("at"), zero.alias("sum"), lows.alias("lows"), zero.alias("start"), zero.alias("end"))

    def step(s: Column, same: Column) -> Column:
        lowest = F.get(s["lows"], F.size(s["lows"]) - 1)["sum"]
        new_low = same & (lowest.isNull() | (s["sum"] < lowest))
        lows = F.when(new_low, F.array_append(s["lows"], F.struct(s["sum"].alias("sum"), s["at"].alias("at")))).otherwise(s["lows"])
        total = s["sum"] + F.when(same, 1).otherwise(-MISMATCH_COST)
        start = F.get(F.filter(lows, lambda low: low["sum"] <= total), zero)["at"]
        longer = same & (s["at"] + 1 - start > s["end"] - s["start"])
        return F.struct(
            (s["at"] + 1).alias("at"),
            total.alias("sum"),
            lows.alias("lows"),
            F.when(longer, start).otherwise(s["start"]).alias("start"),
            F.when(longer, s["at"] + 1).otherwise(s["end"]).alias("end"),
        )

    return F.aggregate(equal, state, step)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least: int = 12) -> DataFrame:
    """``documents`` without the rows that repeat a passage of ``benchmark``."""
    found = benchmark_overlaps(documents, benchmark, least).select(F.col("doc_id").alias("_leaked")).distinct()
    return documents.join(found, documents["doc_id"] == F.col("_leaked"), "left_anti")
