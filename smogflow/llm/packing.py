"""Packing documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for how well they pack, and
there are at most as many lengths as a sequence has tokens.  So the corpus is
counted once, the packing is planned on that histogram, and every piece then
looks up its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import number_rows, settle
from smogflow.llm.tokens import default_vocabulary, word_tokens

END_ID = 1

# A kind of sequence: how many there are, the free tokens, and the lengths inside.
Kind = tuple[int, int, tuple[int, ...]]


def packed_sequences(
    documents: DataFrame, capacity: int = 4096, vocabulary: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Place all ``documents`` (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    A document is the ids of its text and then id 1; a null or empty text is
    that id alone.  Only documents longer than a sequence are cut, into full
    pieces and a last shorter one.  Repeated rows are packed as often as they
    come.  Other columns are ignored.

    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``; with ``keep_ids`` also ``ids``, those bytes.
    """
    path = vocabulary or default_vocabulary()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + keep_ids])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.binary()))],
                names=[field.split()[0] for field in schema.split(", ")],
            ) if rows else pa.RecordBatch.from_pylist([], schema=_arrow(keep_ids))

    cut = settle(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pieces, schema)
    )
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lookup = _places(plan(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = lookup
        order = length * _RUN + first
        for batch in batches:
            own, number = (np.asarray(batch.column(c)) for c in ("length", "place"))
            run = np.searchsorted(order, own * _RUN + number, side="right") - 1
            kept = batch.select([n for n in batch.schema.names if n != "place"])
            kept = kept.append_column("sequence_id", pa.array(sequence[run] + number - first[run]))
            yield kept.append_column("offset", pa.array(offset[run]))

    numbered = number_rows(cut, "length", ["length", "doc_id", "piece"])
    numbered = numbered.select(*cut.columns, "place")
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


# More than the pieces of any one length; 4096 lengths times this fit in 63 bits.
_RUN = 2**48


def _arrow(keep_ids: bool) -> pa.Schema:
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    return pa.schema([*fields, ("ids_crc32", pa.int64()), *[("ids", pa.binary())] * keep_ids])


def plan(histogram: dict[int, int], capacity: int, rounds: int = 200) -> list[Kind]:
    """Kinds of sequences that together hold every piece of ``histogram`` (length: count) once.

    A linear program over all ways to fill a sequence says how often to use
    each; it is solved approximately, rounded down, and what is left is added
    longest first where it fits best, in bulk for all pieces of a length.
    What a length is worth in the program decides which pieces meet, so
    several prices are tried until a plan needs no more sequences than any must.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    prices = [_shares(lengths, capacity, parts) for parts in range(4)]
    least = max(-(-int(counts @ price) // unit) for price, unit in prices)
    best, fewest = [], None
    for price, unit in prices:
        fillings = _fractional(lengths, counts, price / unit + lengths / capacity / 64, capacity, rounds)
        kinds = _filled_up(histogram, fillings, capacity)
        needed = sum(many for many, _, _ in kinds)
        if fewest is None or needed < fewest:
            best, fewest = kinds, needed
        if fewest <= least:
            break
    return best


def _shares(lengths: np.ndarray, capacity: int, parts: int) -> tuple[np.ndarray, int]:
    """Integer shares of a sequence that each length takes, and how many make up one sequence.

    No filling has more than one sequence's worth, so their sum over all pieces
    bounds the number of sequences from below.  With no ``parts`` a share is
    the length itself; otherwise lengths are rounded down to one in ``parts``
    after growing by one part: with one, all over half a sequence take it whole.
    """
    if not parts:
        return lengths, capacity
    grown = (parts + 1) * lengths
    return np.where(grown % capacity, grown // capacity * capacity, parts * lengths), parts * capacity


def _filled_up(histogram: dict[int, int], fillings: dict[tuple[int, ...], int], capacity: int) -> list[Kind]:
    """Sequences of ``fillings`` and, longest first where they fit best, all other pieces."""
    left = dict(histogram)
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for filling, count in fillings.items():
        open_[capacity - sum(filling)].append((count, filling))
        for length in filling:
            left[length] -= count
    for length in sorted(left, reverse=True):
        count = left[length]
        for free in sorted(f for f in open_ if f >= length):
            # Sequences with this much room take as many copies as fit, the rest of them stay open.
            while count and open_[free]:
                many, inside = open_[free].pop()
                copies = min(free // length, count)
                used = min(many, count // copies)
                if used < many:
                    open_[free].append((many - used, inside))
                open_[free - copies * length].append((used, inside + (length,) * copies))
                count -= used * copies
        each = capacity // length
        if full := count // each:
            open_[capacity - each * length].append((full, (length,) * each))
        if rest := count % each:
            open_[capacity - rest * length].append((1, (length,) * rest))
    return [(many, free, inside) for free, kinds in open_.items() for many, inside in kinds]


def _fractional(
    lengths: np.ndarray, counts: np.ndarray, prices: np.ndarray, capacity: int, rounds: int
) -> dict[tuple[int, ...], int]:
    """How often to use each filling, by multiplicative weights.

    Every length has a weight, its price at first, that falls as its pieces are
    covered.  Each round finds the most valuable filling by dynamic programming
    over the room in a sequence and uses it for half of what its scarcest
    length has left, so no length is ever used up beyond its count.
    """
    left, times = counts.copy(), defaultdict(int)
    for _ in range(rounds):
        chosen = np.flatnonzero(left)
        if not len(chosen):
            break
        # Of the lengths that can meet in many ways, those with most tokens left keep the pricing small.
        short = chosen[2 * lengths[chosen] <= capacity]
        short = short[np.argsort(-lengths[short] * left[short], kind="stable")[:256]]
        chosen = np.r_[np.sort(short), chosen[2 * lengths[chosen] > capacity]]
        value = prices[chosen] * np.exp(-0.05 * (1 - left[chosen] / counts[chosen]))
        filling = chosen[_best_filling(lengths[chosen], value, capacity)]
        kinds, copies = np.unique(filling, return_counts=True)
        amount = (int((left[kinds] // copies).min()) + 1) // 2
        if amount:
            left[kinds] -= amount * copies
            times[tuple(lengths[filling].tolist())] += amount
        else:
            left[kinds[left[kinds] < copies]] = 0  # too few for another sequence like this
    return times


def _best_filling(lengths: np.ndarray, value: np.ndarray, capacity: int) -> list[int]:
    """Indices of ``lengths`` (sorted) that fit in ``capacity`` together with the highest value."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    short = int(np.searchsorted(lengths, capacity // 2, side="right"))
    fits = np.searchsorted(lengths[:short], np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1) if short else ():
        total = value[: fits[room]] + best[room - lengths[: fits[room]]]
        top = int(total.argmax())
        best[room], last[room] = total[top], top
    filling, room = [], capacity
    if short < len(lengths):  # at most one piece is longer than half a sequence
        total = value[short:] + best[capacity - lengths[short:]]
        top = int(total.argmax())
        if total[top] > best[capacity]:
            filling.append(short + top)
            room -= int(lengths[short + top])
    while last[room] >= 0:
        filling.append(int(last[room]))
        room -= int(lengths[last[room]])
    return filling


def _places(kinds: list[Kind]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: length, number of the first, its sequence and offset."""
    runs, used, sequence = [], defaultdict(int), 0
    for many, _, inside in kinds:
        offset = 0
        for length in inside:
            runs.append((length, used[length], sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 4).T)
