"""Collocations: phrases whose words stand together more often than by chance.

Every shard of the corpus counts its phrases of one to three words, sorts them
and builds a weighted acyclic automaton from them: a path is a phrase, the
weight where it ends its count.  Automata of the same prefix range are united
with their weights summed, which gives exact counts; automata of the frequent
phrases, forwards and backwards, then tell the counts of a phrase's parts.

Rare phrases cannot matter, nor can phrases with a rare part.  A first pass
therefore counts hashed phrases in a table of fixed size; phrases in a cell
with too low a count are left out.  A cell never counts too little, so this
loses nothing; it only saves work.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogflow.llm.common import settle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_WORDS = 1 << 21
CELL_BITS, BLOCK_BITS = 27, 20  # cells of the table of phrases, and those that are summed together
# The phrases of a first word that stands so often are divided into so many parts.
OFTEN, SPREAD = 1 << 17, 16

# Pieces end at these characters; 0xFF is in no UTF-8 text and marks such an end.
_BREAK = b"\xff"
_PIECE_BYTES = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b | 0x20 if 65 <= b <= 90 else b for b in range(256))

State = tuple[int, tuple[bytes, ...], tuple[int, ...]]  # weight, labels, targets


# --- weighted automata -----------------------------------------------------------------


class Builder:
    """Builds a minimal acyclic automaton from phrases in sorted order.

    Only the states along the last phrase are open.  Once a later phrase leaves
    a state it cannot change any more, and equal states become one.
    """

    def __init__(self) -> None:
        self.states: dict[State, int] = {}
        self.open: list[list] = [[0, [], []]]
        self.last: tuple[bytes, ...] = ()

    def add(self, phrase: tuple[bytes, ...], weight: int) -> None:
        shared = 0
        while shared < min(len(phrase), len(self.last)) and phrase[shared] == self.last[shared]:
            shared += 1
        self._close(shared)
        for word in phrase[shared:]:
            self.open[-1][1].append(word)
            self.open.append([0, [], []])
        self.open[-1][0] += weight
        self.last = phrase

    def keep(self, weight: int, labels: list[bytes], targets: list[int]) -> int:
        return self.states.setdefault((weight, tuple(labels), tuple(targets)), len(self.states))

    def _close(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            state = self.keep(*self.open.pop())
            self.open[-1][2].append(state)

    def finish(self) -> list[State]:
        """All states; the last one is the start."""
        self._close(0)
        weight, labels, targets = self.open[0]
        return [*self.states, (weight, tuple(labels), tuple(targets))]


def union(automata: list[list[State]]) -> list[State]:
    """One automaton for the phrases of all, with the weights of equal phrases summed."""
    whole = Builder()
    copied: list[dict[int, int]] = [{} for _ in automata]

    def copy(which: int, state: int) -> int:
        if state not in copied[which]:
            weight, labels, targets = automata[which][state]
            copied[which][state] = whole.keep(weight, labels, [copy(which, t) for t in targets])
        return copied[which][state]

    def merge(states: list[tuple[int, int]]) -> State:
        weight, following = 0, {}
        for which, state in states:
            own, labels, targets = automata[which][state]
            weight += own
            for label, target in zip(labels, targets):
                following.setdefault(label, []).append((which, target))
        labels = sorted(following)
        targets = []
        for label in labels:
            below = following[label]
            targets.append(copy(*below[0]) if len(below) == 1 else whole.keep(*merge(below)))
        return weight, tuple(labels), tuple(targets)

    start = merge([(i, len(a) - 1) for i, a in enumerate(automata)])
    return [*whole.states, start]


def weighted_paths(automaton: list[State], least: int = 1) -> Iterator[tuple[tuple[bytes, ...], tuple[int, ...], int]]:
    """Every phrase of at least the weight ``least``, in order.

    With each come the weights of all its beginnings, from the empty one to
    itself, and the largest weight of a phrase that is one word longer.
    """

    def walk(state: int, phrase: tuple[bytes, ...], weights: tuple[int, ...]) -> Iterator:
        weight, labels, targets = automaton[state]
        weights += (weight,)
        if weight >= least:
            yield phrase, weights, max((automaton[t][0] for t in targets), default=0)
        for label, target in zip(labels, targets):
            yield from walk(target, (*phrase, label), weights)

    return walk(len(automaton) - 1, (), ())


# --- shards ---------------------------------------------------------------------------


class Words(dict):
    """Numbers words from 1 and keeps a hash of each; 0 is the end of a piece."""

    def __init__(self, lang: str):
        super().__init__({_BREAK: 0})
        self.seed = xxhash.xxh3_64_intdigest(lang.encode())
        self.hashes = [0]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word, self.seed))
        return number


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Language, words and word numbers of some texts, a bounded number of words at a time."""
    shard: dict[str, tuple[Words, list[np.ndarray]]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in shard:
                shard[lang] = Words(lang), []
            words, parts = shard[lang]
            split = text.translate(_PIECE_BYTES).replace(_BREAK, b" \xff ").split()
            split.append(_BREAK)
            parts.append(np.fromiter(map(words.__getitem__, split), np.int64, len(split)))
            size += len(split)
            if size >= SHARD_WORDS:
                yield from ((lang, w, np.concatenate(p)) for lang, (w, p) in shard.items())
                shard, size = {}, 0
    yield from ((lang, w, np.concatenate(p)) for lang, (w, p) in shard.items())


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of word hashes."""
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequent_cells(texts: DataFrame, least: int) -> np.ndarray:
    """One bit for each cell of the table: whether its phrases come ``least`` times or more.

    The table has a fixed size, 16 MB, for a corpus of any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, numbers in _shards(batches):
            hashes = np.array(words.hashes, np.uint64)[numbers]
            at = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
            pairs = _mixed(hashes[at], hashes[at + 1])
            follows = np.flatnonzero(at[1:] == at[:-1] + 1)
            triples = _mixed(pairs[follows], hashes[at[follows] + 2])
            found = np.concatenate([_cells(hashes[numbers > 0]), _cells(pairs), _cells(triples)])
            cells, times = np.unique(found, return_counts=True)
            ends = np.searchsorted(cells >> BLOCK_BITS, np.arange(1 + (1 << CELL_BITS - BLOCK_BITS)))
            cells = (cells & (1 << BLOCK_BITS) - 1).astype(np.uint32)
            times = np.minimum(times, least).astype(np.uint16)
            for block, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if b > a:
                    yield _row(["block", "cells", "times"], [block, cells[a:b].tobytes(), times[a:b].tobytes()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("block", "cells", "times"))))
        for block, same in groupby(rows, key=lambda row: row[0]):
            counts = np.zeros(1 << BLOCK_BITS, np.uint16)
            for _, cells, times in same:
                at = np.frombuffer(cells, np.uint32)
                counts[at] = np.minimum(counts[at] + np.frombuffer(times, np.uint16), least)
            yield _row(["block", "bits"], [block, np.packbits(counts >= least).tobytes()])

    counted = texts.mapInArrow(count, "block bigint, cells binary, times binary")
    counted = counted.repartition("block").sortWithinPartitions("block")
    bits = np.zeros((1 << CELL_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in counted.mapInArrow(add, "block bigint, bits binary").collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _row(names: list[str], values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([value]) for value in values], names=names)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = _cells(hashes)
    return (bits[cells >> 3] >> (7 - (cells & 7)) & 1).astype(bool)


def _counted(words: Words, numbers: np.ndarray, bits: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a shard that may be frequent, in sorted order.

    Returns the words in order, three word ranks for each phrase (from 1; 0 for
    none), its count, and a hash of its first two words.
    """
    hashes = np.array(words.hashes, np.uint64)
    kept = _passes(bits, hashes)
    kept[0] = False
    by_number = list(words)
    order = sorted(np.flatnonzero(kept).tolist(), key=by_number.__getitem__)
    rank = np.zeros(len(by_number), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    ranks, sorted_hashes = rank[numbers], np.concatenate([[np.uint64(0)], hashes[order]])

    single, single_times = np.unique(ranks[ranks > 0], return_counts=True)
    at = np.flatnonzero((ranks[:-1] > 0) & (ranks[1:] > 0))
    hashed = _mixed(sorted_hashes[ranks[at]], sorted_hashes[ranks[at + 1]])
    known = _passes(bits, hashed)
    at, hashed = at[known], hashed[known]
    pairs, which, pair_times = np.unique(ranks[at] << 32 | ranks[at + 1], return_inverse=True, return_counts=True)
    # Two pairs in a row make a phrase of three words.
    follows = np.flatnonzero(at[1:] == at[:-1] + 1)
    follows = follows[_passes(bits, _mixed(hashed[follows], sorted_hashes[ranks[at[follows] + 2]]))]
    triples, triple_times = np.unique(which[follows] << 32 | ranks[at[follows] + 2], return_counts=True)

    none, low = np.zeros, (1 << 32) - 1
    begins = pairs[triples >> 32]
    phrases = np.concatenate(
        [
            np.stack([single, none(len(single), np.int64), none(len(single), np.int64)], 1),
            np.stack([pairs >> 32, pairs & low, none(len(pairs), np.int64)], 1),
            np.stack([begins >> 32, begins & low, triples & low], 1),
        ]
    )
    prefix = _mixed(sorted_hashes[phrases[:, 0]], sorted_hashes[phrases[:, 1]])
    return [b"", *(by_number[i] for i in order)], phrases, np.concatenate([single_times, pair_times, triple_times]), prefix


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Counts of all phrases of one to three words that stand ``least`` times or more in their language.

    ``texts`` has ``lang`` and ``text`` (binary).  Returns ``lang``, ``phrase``
    (its words), and ``f``; the phrase without words counts all words.
    """
    spark = texts.sparkSession
    bits = spark.sparkContext.broadcast(frequent_cells(texts, least))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _shards(batches):
            names, phrases, times, prefix = _counted(words, numbers, bits.value)
            part = (prefix % np.uint64(ranges)).astype(np.int64)
            order = np.lexsort((phrases[:, 2], phrases[:, 1], phrases[:, 0], part))
            ends = np.searchsorted(part[order], np.arange(ranges + 1))
            for number, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                builder = Builder()
                if number == words.seed % ranges:
                    builder.add((), int(np.count_nonzero(numbers)))
                for ranks, n in zip(phrases[order[a:b]].tolist(), times[order[a:b]].tolist()):
                    builder.add(tuple(names[r] for r in ranks if r), n)
                if builder.last or builder.open[0][0]:
                    yield _row(["range", "lang", "automaton"], [number, lang, pickle.dumps(builder.finish(), 5)])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("range", "lang", "automaton"))))
        for (_, lang), same in groupby(rows, key=lambda row: row[:2]):
            automata = [pickle.loads(packed) for _, _, packed in same]
            found = [(b" ".join(p), w[-1]) for p, w, _ in weighted_paths(union(automata)) if w[-1] >= least or not p]
            phrases = pa.array([p for p, _ in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), phrases, pa.array([n for _, n in found], pa.int64())], names=["lang", "phrase", "f"])

    shards = texts.mapInArrow(build, "range bigint, lang string, automaton binary")
    return shards.repartition("range").sortWithinPartitions("range", "lang").mapInArrow(unite, "lang string, phrase string, f bigint")


def part_counts(frequent: DataFrame, backwards: bool) -> DataFrame:
    """For each phrase of two or three words the counts of the parts it begins (or ends) with.

    Returns ``lang``, ``phrase``, ``f``, ``one`` and ``two`` (counts of the
    first or last one and two words) and ``longer``, the largest count of a
    phrase with one more word on the other side.
    """
    words = F.split("phrase", " ")
    words = F.reverse(words) if backwards else words
    rows = frequent.filter("phrase != ''").select("lang", words.alias("words"), "f").withColumn("first", F.col("words")[0])
    often = rows.filter((F.size("words") == 1) & (F.col("f") >= OFTEN)).select("lang", "first", F.lit(True).alias("divided"))
    # A divided word's own count goes to all parts; of any other word all phrases fit into one.
    part = F.when(F.col("divided").isNull(), F.array(F.lit(0).cast("bigint")))
    part = part.when(F.size("words") > 1, F.array(F.pmod(F.xxhash64(F.col("words")[1]), F.lit(SPREAD))))
    part = part.otherwise(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<bigint>"))
    rows = rows.join(F.broadcast(often), ["lang", "first"], "left").withColumn("part", F.explode(part))
    rows = rows.repartition("lang", "first", "part").select("lang", "words", "f")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same word may be here for several parts; its count must not be added up.
        known = {(lang, tuple(w.encode() for w in words)): f for b in batches for lang, words, f in zip(*(b[c].to_pylist() for c in ("lang", "words", "f")))}
        builder = Builder()
        for lang, phrase in sorted(known):
            builder.add((lang.encode(), *phrase), known[lang, phrase])
        found = []
        for (lang, *phrase), weights, longer in (p for p in weighted_paths(builder.finish()) if len(p[0]) > 2):
            whole = b" ".join(phrase[::-1] if backwards else phrase)
            found.append((lang.decode(), whole.decode(), weights[-1], weights[2], weights[3] if len(phrase) > 2 else 0, longer))
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        arrays = [pa.array([row[i] for row in found], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(arrays, names=["lang", "phrase", "f", "one", "two", "longer"])

    return rows.mapInArrow(look_up, "lang string, phrase string, f bigint, one bigint, two bigint, longer bigint")


def collocations(documents: DataFrame, least: int = 10, first: int = 2000, covered: int = 50) -> DataFrame:
    """The ``first`` phrases of two or three words in each language whose words belong together most.

    Texts are split at punctuation and line ends; no phrase reaches across.
    ``a`` is how often a phrase stands in its language, ``l`` and ``r`` how often
    its two parts do, ``n`` all words.  The score compares ``a`` squared with
    ``l`` times ``r``, in millionths, at the cut that gives the lowest score.
    Phrases that stand fewer than ``least`` times are left out, and those of
    which ``covered`` percent or more belong to one longer phrase.

    Null texts are empty, documents without ``lang`` belong to ``und``; other
    columns, ``doc_id`` among them, are ignored, and repeated rows count again.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = settle(frequent_phrases(texts, least))
    sides = part_counts(frequent, False).withColumns({"end_one": F.lit(0), "end_two": F.lit(0)}).unionByName(
        part_counts(frequent, True).withColumnsRenamed({"one": "end_one", "two": "end_two"}).withColumns({"one": F.lit(0), "two": F.lit(0)})
    )
    counts = [F.max(c).cast("bigint").alias(c) for c in ("f", "one", "two", "end_one", "end_two", "longer")]
    whole = sides.groupBy("lang", "phrase").agg(*counts).filter(100 * F.col("longer") < covered * F.col("f"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = []
            for a, one, two, end_one, end_two in zip(*(batch[c].to_pylist() for c in ("f", "one", "two", "end_one", "end_two"))):
                cuts = [(one, end_two), (two, end_one)] if two else [(one, end_one)]
                scored.append(min(((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts)), key=lambda c: c[:2]))
            arrays = [batch["lang"], batch["phrase"], batch["f"], *(pa.array([row[i] for row in scored], pa.int64()) for i in (2, 3, 0))]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "phrase", "a", "l", "r", "score"])

    scored = whole.mapInArrow(score, "lang string, phrase string, a bigint, l bigint, r bigint, score bigint")
    order: list[Column] = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= first)
    words = frequent.filter("phrase = ''").groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
