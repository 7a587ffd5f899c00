"""Passages that documents share, also where some words differ.

Runs of a few words serve as seeds.  Seeds that two documents have in common
are chained where they follow each other in the same order in both, and every
chain is aligned word by word to find how far the shared passage reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from smogflow.llm.common import discard, join_groups, settle

SEED_WORDS = 5
# The smallest of so many seeds in a row is kept, so equal runs of 20 words always share one.
SEED_WINDOW = 16
GAP_COST = 0.1  # for each word between two seeds of a chain, in either text
MISMATCH_COST = 4  # a passage pays off while over four in five of its words agree
GIVE_UP = 12
PORTIONS = 4  # texts are paired in so many portions, and the disk holds one of them at a time


def word_codes(text: bytes | None) -> np.ndarray:
    """A 32-bit code for every word of a text, A-Z in lower case."""
    words = (text or b"").lower().split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def seeds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the seeds that are the smallest in some window."""
    count = len(codes) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        hashes = (hashes ^ codes[i : count + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    width = min(SEED_WINDOW, count)
    smallest = hashes[: count - width + 1].copy()
    for i in range(1, width):
        np.minimum(smallest, hashes[i : count - width + 1 + i], out=smallest)
    # A seed is kept if the largest minimum of the windows over it is its own.
    reach = np.zeros(count, np.uint64)
    for i in range(width):
        np.maximum(reach[i : i + len(smallest)], smallest, out=reach[i : i + len(smallest)])
    places = np.flatnonzero(reach == hashes)
    # The second time a text has a seed it becomes another one, so repetitive texts match in step.
    order = np.argsort(hashes[places], kind="stable")
    ordered = hashes[places][order]
    times = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    hashes[places[order]] += times.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return hashes[places].view(np.int64), places


def chains(ours: list[int], theirs: list[int]) -> list[list[int]]:
    """Chains of matches (places in either text), each as indices in order.

    The best chain up to a match adds it to the best one that ends before it
    in both texts, less a cost for the words between.  That cost is a sum over
    both texts, so the best predecessor is a prefix maximum, which a Fenwick
    tree over the places in the other text keeps while ours are passed in order.
    """
    order = sorted(range(len(ours)), key=lambda i: (ours[i], -theirs[i]))
    rank = {place: i + 1 for i, place in enumerate(sorted(set(theirs)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(ours), [-1] * len(ours)
    for i in order:
        far = GAP_COST * (ours[i] + theirs[i])
        best, at = (-1e18, -1), rank[theirs[i]] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - far
        score[i] = SEED_WORDS + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        at = rank[theirs[i]]
        while at <= len(rank):
            tree[at] = max(tree[at], (score[i] + far, i))
            at += at & -at
    used, found = set(), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _reach(equal: np.ndarray) -> int:
    """How many words to go on while they agree well enough."""
    total = np.cumsum(np.where(equal, 1, -MISMATCH_COST))
    if not len(total) or total.max() <= 0:
        return 0
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(total, 0)) - total > GIVE_UP)
    return int(total[: lost[0] if len(lost) else None].argmax()) + 1 if not len(lost) or lost[0] else 0


def align(a: np.ndarray, b: np.ndarray, matches: list[tuple[int, int]], least: int) -> list[tuple[int, ...]]:
    """Shared passages along one chain: start and length in ``a``, then in ``b``, and the equal words."""
    i, j = matches[0]
    room = min(i, j)
    back = _reach((a[i - room : i] == b[j - room : j])[::-1]) if room else 0
    at = [np.arange(i - back, i)]
    to = [np.arange(j - back, j)]
    for x, y in [*matches[1:], (None, None)]:
        if x is None:
            room = min(len(a) - i, len(b) - j)
            onward = max(SEED_WORDS, _reach(a[i : i + room] == b[j : j + room]))
            at.append(np.arange(i, i + onward))
            to.append(np.arange(j, j + onward))
            break
        # Between two seeds the words lie side by side first from the left, then from the right.
        side = min(x - i, y - j)
        left = np.r_[0, np.cumsum(a[i : i + side] == b[j : j + side])]
        right = np.r_[np.cumsum((a[x - side : x] == b[y - side : y])[::-1])[::-1], 0]
        cut = int((left + right).argmax())
        skipped = max(x - i, y - j) - side
        at += [np.arange(i, i + cut), np.full(skipped, -1), np.arange(x - side + cut, x)]
        to += [np.arange(j, j + cut), np.full(skipped, -1), np.arange(y - side + cut, y)]
        i, j = x, y
    ours, theirs = np.concatenate(at), np.concatenate(to)
    equal = (ours >= 0) & (a[ours] == b[theirs])

    found, begun, total, best, end = [], 0, 0, 0, 0
    for n, same in enumerate([*equal.tolist(), None]):
        total = -1 if same is None else total + (1 if same else -MISMATCH_COST)
        if total > best:
            best, end = total, n + 1
        if total < 0 or best - total > least:
            if end - begun >= least:
                x, y = ours[begun:end][equal[begun:end]], theirs[begun:end][equal[begun:end]]
                found.append((int(x[0]), int(x[-1] - x[0] + 1), int(y[0]), int(y[-1] - y[0] + 1), len(x)))
            begun, total, best, end = n + 1, 0, 0, n + 1
    return found


def _near_another(seeds_: DataFrame, least: int) -> DataFrame:
    """Seeds with another one less than ``least`` words away in their document.

    A repeated passage of that length always has two or more; a few words that
    agree by chance mostly stand alone.
    """
    along = Window.partitionBy("doc_id").orderBy("at")
    near = (F.col("at") - F.lag("at").over(along) < least) | (F.lead("at").over(along) - F.col("at") < least)
    return seeds_.withColumn("near", near).filter("near").drop("near")


def _with_first(seeds_: DataFrame) -> DataFrame:
    """The rows of ``seeds_`` that several documents have, with the smallest id among these as ``other_id``.

    ``seeds_`` must be settled, and is gone afterwards.
    """
    first = seeds_.groupBy("seed").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last"), F.count("*").alias("n")
    )
    first = settle(first.filter("other_id != last").drop("last"))
    found = settle(join_groups(seeds_, first, "seed", "n", seeds_.count()).drop("n"))
    discard(first, seeds_)
    return found


def _in_a_row(shared: DataFrame) -> DataFrame:
    """Seeds made of two and of three ``shared`` ones in a row, each at the place of its first.

    A few words also stand by chance in some earlier document, which then hides
    the one that has the whole passage; two or three such runs in a row do not.
    """
    along = Window.partitionBy("doc_id").orderBy("at", "seed")
    second, third = (F.lead("seed", i).over(along) for i in (1, 2))
    rows = shared.select("doc_id", "seed", "at").distinct().withColumns({"second": second, "third": third})
    two = F.when(F.col("second").isNotNull(), F.xxhash64("seed", "second"))
    three = F.when(F.col("third").isNotNull(), F.xxhash64("seed", "second", "third"))
    return rows.select("doc_id", F.explode(F.array(two, three)).alias("seed"), "at").filter("seed IS NOT NULL")


def shared_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` words that ``documents`` (``doc_id``, ``text``) share.

    Every seed, and every two or three in a row, lead to the document with the
    smallest id that has them, so each document is compared with the first ones
    that hold its passages, and many copies of a passage give a few rows each,
    not one for every pair.  Words are
    what stands between ASCII white space, A-Z in lower case.  Passages that
    repeat within one document only are not reported; rows with a null id or
    text have none, and of rows that repeat an id one is read.

    Returns ``doc_id``, ``start``, ``length``, ``other_id``, ``other_start``,
    ``other_length`` (in words) and ``n_equal``.
    """
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
                found = [seeds(word_codes(t.as_py())) for t in batch.column(1)]
                ids = np.repeat(np.asarray(batch.column(0)), [len(places) for _, places in found])
                hashes, places = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(hashes), pa.array(places.astype(np.int32))], ["doc_id", "seed", "at"]
                )

    marked = settle(texts.mapInArrow(seeded, "doc_id long, seed long, at int"))
    alone = _with_first(marked)
    in_a_row = _with_first(settle(_in_a_row(alone)))
    shared = alone.unionByName(in_a_row)
    here = shared.filter("doc_id != other_id")  # seeds that an earlier document has too
    there = shared.filter("doc_id = other_id").groupBy("seed").agg(F.min("at").alias("other_at"))
    size = here.groupBy("seed").agg(F.count("*").alias("n"))
    places = settle(there.join(size, "seed"))
    discard()
    matches = join_groups(_near_another(here, least), places, "seed", "n", here.count())
    matches = matches.groupBy("doc_id", "other_id").agg(F.collect_set(F.struct("at", "other_at")).alias("both"))
    pairs = settle(matches.select("doc_id", "other_id", "both.at", "both.other_at"))
    discard(alone, in_a_row, places)

    # The words of the documents in pairs only; a document that many others repeat is met by broadcast.
    involved = pairs.select("doc_id").unionByName(pairs.select(F.col("other_id").alias("doc_id"))).distinct()
    read = settle(texts.join(involved, "doc_id").dropDuplicates(["doc_id"]))
    discard()
    others = pairs.groupBy("other_id").agg(F.count("*").alias("n"))
    others = settle(others.join(read.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other")), "other_id"))
    discard()

    schema = "doc_id long, start int, length int, other_id long, other_start int, other_length int, n_equal int"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                doc_id, other_id, ours, theirs, text, other = (column[row].as_py() for column in batch.columns)
                a, b = word_codes(text), word_codes(other)
                found = set()
                for chain in chains(ours, theirs):
                    found.update(align(a, b, [(ours[i], theirs[i]) for i in chain], least))
                rows += [(doc_id, x, n, other_id, y, m, same) for x, n, y, m, same in sorted(found)]
            names = [field.split()[0] for field in schema.split(", ")]
            kinds = [pa.int64() if field.endswith("long") else pa.int32() for field in schema.split(", ")]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    total, found = pairs.count(), []
    for number in range(PORTIONS):
        portion = F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS)) == number
        both = join_groups(pairs.filter(portion), others, "other_id", "n", total).join(read.filter(portion), "doc_id")
        both = both.select("doc_id", "other_id", "at", "other_at", "text", "other")
        found.append(settle(both.mapInArrow(aligned, schema)))
        discard()
    discard(pairs, read, others)
    return reduce(DataFrame.unionByName, found)
