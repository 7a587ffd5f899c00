"""Ranked lexical search with a K2-treap over the grid of terms and documents.

An index row holds one block of documents as a compressed quadtree: rows of the
grid are terms, columns are documents, and every cell that is not empty keeps
the largest impact below it.  A query follows the row paths of all its terms
down the tree at once, always through the document ranges whose summed maxima
promise most, so ranges that cannot reach the best documents are never opened.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogflow.llm.common import settle

# Functions of this module travel with the task; workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_POSTINGS = 1 << 20
OPENED_AT_ONCE = 32  # document ranges of each query
QUERIES_AT_ONCE = 32
QUERIES_PER_PASS = 10_000

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_TERM_BYTES = bytes(b | 0x20 if chr(b).isupper() and b < 128 else b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256))

INDEX_SCHEMA = "doc_ids array<bigint>, terms binary, grid binary"


class Numbers(dict):
    """Numbers new words from 0 in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text, with A-Z in lower case; a null text has none."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class Postings:
    """Which terms stand how often in each of some documents."""

    doc_ids: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    terms: Numbers = field(default_factory=Numbers)
    found: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)
    size: int = 0

    def add(self, doc_id: int, text: bytes | None) -> None:
        words = terms_of(text)
        numbers, times = np.unique(np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words)), return_counts=True)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(words))
        self.found.append(numbers)
        self.times.append(times)
        self.size += len(numbers)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    block = Postings()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            block.add(doc_id, text)
            if block.size >= BLOCK_POSTINGS:
                yield block
                block = Postings()
    if block.doc_ids:
        yield block


# --- the tree -----------------------------------------------------------------------


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of ``x``, each followed by a zero bit."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def pack_grid(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> bytes:
    """The quadtree of a grid's filled cells, level by level from the top.

    Each inner node has four bits, one for each quarter that is not empty, and
    each node below the top says how far its maximum lies under its parent's.
    """
    depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, best = cells[order], values[order].astype(np.int64)
    levels = []
    for _ in range(depth):
        above = cells >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        top = np.maximum.reduceat(best, first)
        parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(cells))))
        quarters = np.zeros(4 * len(first), bool)
        quarters[4 * parent + (cells & np.uint64(3)).astype(np.int64)] = True
        levels.append((quarters, (top[parent] - best).astype(np.uint32)))
        cells, best = above[first], top
    levels.reverse()
    head = np.array([depth, best[0], *(len(below) for _, below in levels)], np.int64)
    bits = np.packbits(np.concatenate([quarters for quarters, _ in levels]))
    drops = np.concatenate([below for _, below in levels])
    return zstandard.ZstdCompressor(level=1).compress(head.tobytes() + drops.tobytes() + bits.tobytes())


class Grid:
    """An unpacked quadtree: for every node its maximum and its four children."""

    def __init__(self, packed: bytes):
        data = zstandard.ZstdDecompressor().decompress(packed)
        self.depth, top = (int(x) for x in np.frombuffer(data, np.int64, 2))
        sizes = np.frombuffer(data, np.int64, self.depth, 16)
        start, nodes = 16 + 8 * self.depth, int(sizes.sum())
        drops = np.frombuffer(data, np.uint32, nodes, start)
        inner = 1 + nodes - int(sizes[-1])
        bits = np.unpackbits(np.frombuffer(data, np.uint8, -1, start + 4 * nodes), count=4 * inner)
        filled = np.flatnonzero(bits)
        # The last node stands for every empty quarter.
        self.empty = nodes + 1
        self.children = np.full(4 * inner, self.empty, np.int32)
        self.children[filled] = np.arange(1, nodes + 1, dtype=np.int32)
        self.maxima = np.zeros(nodes + 2, np.int64)
        self.maxima[0], done = top, 0
        for size in sizes:
            level = slice(done, done + int(size))
            self.maxima[done + 1 : done + 1 + int(size)] = self.maxima[filled[level] >> 2] - drops[level]
            done += int(size)

    def below(self, nodes: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        """The child of each node in one quarter; empty nodes have empty children."""
        at = np.where(nodes == self.empty, 0, 4 * nodes.astype(np.int64) + quarters)
        return np.where(nodes == self.empty, self.empty, self.children[at])


# --- searching ------------------------------------------------------------------------


class Leaders:
    """The best documents of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, first: int):
        self.first = first
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        self.needed = np.ones(queries, np.int64)  # scores below this cannot enter

    def add(self, query: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        known = self.found[query] + list(zip((-scores).tolist(), doc_ids.tolist()))
        self.found[query] = sorted(known)[: self.first]
        if len(self.found[query]) == self.first:
            self.needed[query] = -self.found[query][-1][0]


def search_grid(grid: Grid, doc_ids: np.ndarray, rows: np.ndarray, weights: np.ndarray, leaders: Leaders, start: int = 0) -> None:
    """Offer ``leaders`` the best documents of one block for some queries.

    ``rows`` and ``weights`` have a line for each query and a column for each
    of its terms; a row of -1 is a term that the block doesn't have.  The
    first query is number ``start`` of the leaders.
    """
    query = np.flatnonzero((rows >= 0).any(axis=1))
    level, column = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
    nodes = np.where(rows[query] >= 0, 0, grid.empty).astype(np.int32)
    bound = (grid.maxima[nodes] * weights[query]).sum(axis=1)
    while len(query):
        # Each query opens its most promising ranges, and keeps the others for later.
        order = np.lexsort((-bound, query))
        places = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        chosen, later = order[places < OPENED_AT_ONCE], order[places >= OPENED_AT_ONCE]
        shift = (grid.depth - 1 - level[chosen])[:, None]
        upper = (rows[query[chosen]].clip(0) >> shift & 1) * 2
        opened = [grid.below(nodes[chosen], upper + half) for half in (0, 1)]
        new_query, new_level = np.tile(query[chosen], 2), np.tile(level[chosen] + 1, 2)
        new_column = np.concatenate([2 * column[chosen], 2 * column[chosen] + 1])
        new_nodes = np.concatenate(opened)
        new_bound = (grid.maxima[new_nodes] * weights[new_query]).sum(axis=1)

        done = (new_level == grid.depth) & (new_bound >= leaders.needed[start + new_query])
        for q in np.unique(new_query[done]):
            of_query = done & (new_query == q)
            leaders.add(start + int(q), new_bound[of_query], doc_ids[new_column[of_query]])
        open_still = new_level < grid.depth
        query = np.concatenate([query[later], new_query[open_still]])
        bound = np.concatenate([bound[later], new_bound[open_still]])
        # Equal bounds stay: such a range may hold an equal score with a smaller id.
        hopeful = bound >= leaders.needed[start + query]
        query, bound = query[hopeful], bound[hopeful]
        level = np.concatenate([level[later], new_level[open_still]])[hopeful]
        column = np.concatenate([column[later], new_column[open_still]])[hopeful]
        nodes = np.concatenate([nodes[later], new_nodes[open_still]])[hopeful]


# --- Spark ----------------------------------------------------------------------------


def term_counts(documents: DataFrame) -> DataFrame:
    """How many documents hold each term (``term`` binary, ``held``).

    The row without a term counts the documents that have any in ``held``,
    and all terms with repeats in ``tokens``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            held = np.bincount(np.concatenate(block.found), minlength=len(block.terms))
            some = sum(n > 0 for n in block.lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *block.terms], pa.binary()),
                    pa.array([some, *held.tolist()], pa.int64()),
                    pa.array([sum(block.lengths), *[0] * len(held)], pa.int64()),
                ],
                names=["term", "held", "tokens"],
            )

    counted = _readable(documents).mapInArrow(count, "term binary, held bigint, tokens bigint")
    return counted.groupBy("term").agg(F.sum("held").alias("held"), F.sum("tokens").alias("tokens"))


def build_index(documents: DataFrame, with_terms: int, tokens: int) -> DataFrame:
    """One row for each block of documents, to be searched by ``search_index``.

    ``with_terms`` counts the documents with at least one term, ``tokens``
    their terms with repeats; both set how much a long document is held back.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if not block.size:
                continue
            held_back = np.array([10 + 90 * n * with_terms // tokens for n in block.lengths], np.int64)
            columns = np.repeat(np.arange(len(block.found)), [len(f) for f in block.found])
            times = np.concatenate(block.times)
            impact = 1_000_000_000 * times // (1000 * times + 8 * held_back[columns])
            grid = pack_grid(np.concatenate(block.found), columns, impact)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.doc_ids], pa.list_(pa.int64())), pa.array([b" ".join(block.terms)]), pa.array([grid])],
                names=["doc_ids", "terms", "grid"],
            )

    return _readable(documents).mapInArrow(build, INDEX_SCHEMA)


def search_index(index: DataFrame, queries: list[tuple[int, dict[bytes, int]]], first: int = 10) -> DataFrame:
    """The ``first`` best documents of each query: ``query`` (its id), ``doc_id`` and ``score``.

    A query is its id and the weight of each of its terms.  All queries meet
    each block of the index together; one task keeps its best documents from
    block to block, so later blocks open fewer ranges.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(len(queries), first)
        for batch in batches:
            for doc_ids, terms, packed in zip(batch["doc_ids"], batch["terms"], batch["grid"]):
                row_of = {term: row for row, term in enumerate(terms.as_py().split(b" "))}
                grid, ids = Grid(packed.as_py()), doc_ids.values.to_numpy()
                for start in range(0, len(queries), QUERIES_AT_ONCE):
                    some = [weights for _, weights in queries[start : start + QUERIES_AT_ONCE]]
                    rows = np.full((len(some), max(map(len, some), default=0)), -1, np.int64)
                    heavy = np.zeros(rows.shape, np.int64)
                    for i, weights in enumerate(some):
                        rows[i, : len(weights)] = [row_of.get(term, -1) for term in weights]
                        heavy[i, : len(weights)] = list(weights.values())
                    search_grid(grid, ids, rows, heavy, leaders, start)
        found = [(queries[q][0], doc_id, -low) for q, best in enumerate(leaders.found) for low, doc_id in best]
        columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= first)


def ranked_documents(documents: DataFrame, items: DataFrame, first: int = 10) -> DataFrame:
    """The ``first`` best ``documents`` (``doc_id``, ``text``) for the text of each of the ``items``.

    A term counts by how few documents hold it and how often it stands in a
    document, less in long documents.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores go by the smaller ``doc_id``, and
    documents without a common term are not listed.

    A null text has no terms.  Items that repeat an ``item_id`` are one item
    with the terms of all; documents that repeat a ``doc_id`` are ranked each
    for itself, and those without one are left out, as are items without one.
    Other columns are ignored.
    """
    documents = documents.filter("doc_id IS NOT NULL")
    counts = settle(term_counts(documents))
    total = counts.filter("term IS NULL").agg(F.sum("held"), F.sum("tokens")).first()
    asked = settle(_weighted_terms(items, counts, total[0] or 0))
    index = settle(build_index(documents, *total)) if total[1] else build_index(documents.limit(0), 1, 1)
    numbers = asked.select("item_id").distinct()
    passes = -(-numbers.count() // QUERIES_PER_PASS) or 1
    found = None
    for turn in range(passes):
        of_turn = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn)
        queries = [(r["item_id"], {bytes(t["term"]): t["weight"] for t in r["terms"]}) for r in of_turn.collect()]
        best = search_index(index, queries, first)
        found = best if found is None else found.unionByName(best)
    return found.select(F.col("query").alias("item_id"), "rank", "doc_id", "score")


def _weighted_terms(items: DataFrame, counts: DataFrame, with_terms: int) -> DataFrame:
    """``item_id`` and its ``terms``, each with the weight its rarity gives it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i, t) for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for t in set(terms_of(text))]
            arrays = [pa.array([i for i, _ in pairs], pa.int64()), pa.array([t for _, t in pairs], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["item_id", "term"])

    texts = items.filter("item_id IS NOT NULL").select(F.col("item_id").alias("doc_id"), "text")
    terms = _readable(texts).mapInArrow(split, "item_id bigint, term binary").distinct()
    weight = F.floor(1000 * F.log(F.lit(2.0 * with_terms + 2) / (2 * F.col("held") + 1)))
    return terms.join(counts, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))


def _readable(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
