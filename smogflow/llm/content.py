"""Which texts are worth keeping, judged line by line.

A linear-chain conditional random field marks each line of a text as content
or boilerplate from what its characters look like and from the lines around it
(Viterbi decoding).  A text stays if enough of it is content and if it passes
two plain rules on its length and its repetitions.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOILERPLATE, CONTENT = 0, 1
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
CONTENT_SHARE = 0.5
STRETCH = 32  # lines of one training sequence

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"


def _class_table() -> np.ndarray:
    """A character class for each byte: 0 other, then small letters, capitals, digits, symbols, sentence marks, white space."""
    table = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        if b >= 128 or "a" <= c <= "z":
            table[b] = 1
        elif "A" <= c <= "Z":
            table[b] = 2
        elif "0" <= c <= "9":
            table[b] = 3
        elif b in _SYMBOLS:
            table[b] = 4
        elif c in ".,;:!?":
            table[b] = 5
        elif b in _SPACE:
            table[b] = 6
    return table


_CLASS = _class_table()
MEASURES = 12


def line_measures(text: bytes) -> np.ndarray:
    """One row of measures for each line of a text, each from 0 to 1; the last one is always 1."""
    data = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(data == 10), len(data))
    lengths = np.diff(ends, prepend=-1) - 1
    line = np.repeat(np.arange(len(ends)), lengths + 1)[: len(data)]
    classes = _CLASS[data]
    counts = np.bincount(line * 7 + classes, minlength=7 * len(ends)).reshape(-1, 7)
    counts[:-1, 6] -= 1  # the line end itself
    spaces = classes == 6
    begins = ~spaces & np.concatenate([[True], spaces[:-1]])
    words = np.bincount(line[begins], minlength=len(ends))
    # A mark right after a mark, as in "!!" or "...".
    doubled = (classes[1:] == 5) & (classes[:-1] == 5)
    visible = np.maximum(lengths - counts[:, 6], 1)
    letters = np.maximum(counts[:, 1] + counts[:, 2], 1)
    some = np.maximum(words, 1)
    return np.stack(
        [
            counts[:, 1] / visible,
            counts[:, 2] / letters,
            counts[:, 3] / visible,
            np.minimum(counts[:, 4] / some, 1),
            np.minimum(counts[:, 5] / some, 1),
            np.minimum(np.bincount(line[1:][doubled], minlength=len(ends)) / some, 1),
            counts[:, 0] / visible,
            np.minimum(words, 10) / 10,
            np.minimum(words, 100) / 100,
            np.minimum(visible / some, 20) / 20,
            (words == 0) * 1.0,
            np.ones(len(ends)),
        ],
        axis=1,
    )


# --- the random field --------------------------------------------------------------------


@dataclass(frozen=True)
class LineField:
    """Weights of each measure for either label, and of each label after each other."""

    measures: np.ndarray  # (MEASURES, 2)
    after: np.ndarray  # (label before, label)

    def labels(self, lines: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines, all taken together (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.after.tolist()
        back, (best0, best1) = [], (0.0, 0.0)
        for i, (own0, own1) in enumerate((lines @ self.measures).tolist()):
            if i:
                from0, from1 = best1 + to0 > best0 + stay0, best1 + stay1 >= best0 + to1
                back.append((from0, from1))
                best0, best1 = (best1 + to0 if from0 else best0 + stay0), (best1 + stay1 if from1 else best0 + to1)
            best0, best1 = best0 + own0, best1 + own1
        found = [int(best1 >= best0)]
        for step in reversed(back):
            found.append(int(step[found[-1]]))
        return np.array(found[::-1], np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def likelihood(field: LineField, lines: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log-likelihood of some sequences' labels and its gradients, by the forward-backward algorithm.

    ``lines`` is (sequences, lines, measures), ``labels`` (sequences, lines).
    """
    own, steps = lines @ field.measures, lines.shape[1]
    forward, backward = np.empty_like(own), np.zeros_like(own)
    forward[:, 0] = own[:, 0]
    for t in range(1, steps):
        forward[:, t] = own[:, t] + _log_sum(forward[:, t - 1, :, None] + field.after, 1)
    for t in range(steps - 2, -1, -1):
        backward[:, t] = _log_sum(field.after + (own[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
    whole = _log_sum(forward[:, -1], 1)
    each = np.exp(forward + backward - whole[:, None, None])
    pairs = forward[:, :-1, :, None] + field.after + (own[:, 1:] + backward[:, 1:])[:, :, None, :]
    expected = np.exp(pairs - whole[:, None, None, None]).sum(axis=(0, 1))

    truth = np.eye(2)[labels]
    seen = np.einsum("sta,stb->ab", truth[:, :-1], truth[:, 1:])
    score = (own * truth).sum() + (field.after * seen).sum() - whole.sum()
    return score / len(lines), np.einsum("stm,stl->ml", lines, truth - each) / len(lines), (seen - expected) / len(lines)


def fit_field(lines: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1, decay: float = 0.001) -> LineField:
    """Weights that make the labels of a long row of lines likeliest, by gradient ascent with adaptive steps."""
    whole = -(-len(lines) // STRETCH) * STRETCH
    around = np.resize(np.arange(len(lines)), whole)
    lines, labels = lines[around].reshape(-1, STRETCH, MEASURES), labels[around].reshape(-1, STRETCH)
    weights, mean, square = (np.zeros((MEASURES + 2, 2)) for _ in range(3))
    for step in range(1, rounds + 1):
        _, by_measure, by_label = likelihood(LineField(weights[:-2], weights[-2:]), lines, labels)
        slope = np.concatenate([by_measure, by_label]) - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineField(weights[:-2], weights[-2:])


def fit_lines(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> LineField | None:
    """Learn what content looks like from texts of known quality; None if either kind is missing.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; others are left
    out).  The lines of at most ``per_label`` whole texts of either kind, picked
    by a hash of their id, count as content or as boilerplate.  The texts follow
    each other in mixed order, so the field also learns where the kind changes.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    picked = None
    for kind in (0, 1):
        some = known.filter(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = some if picked is None else picked.unionByName(some)
    texts = documents.filter("text != ''").select("doc_id", F.col("text").cast("binary").alias("text"))
    chosen = texts.join(F.broadcast(picked), "doc_id").select(F.xxhash64("doc_id").alias("at"), "quality", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [line_measures(text).astype(np.float32).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["at"], batch["quality"], pa.array(rows, pa.binary())], names=["at", "quality", "lines"])

    rows = sorted(chosen.mapInArrow(measure, "at bigint, quality int, lines binary").collect())
    if len({r["quality"] for r in rows}) < 2:
        return None
    lines = [np.frombuffer(r["lines"], np.float32).reshape(-1, MEASURES) for r in rows]
    kinds = np.repeat([r["quality"] for r in rows], [len(x) for x in lines])
    return fit_field(np.concatenate(lines).astype(float), kinds)


# --- judging texts -------------------------------------------------------------------------


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    often = np.array([times[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(often)] |= often
    return int(covered.sum())


def content_share(text: bytes, field: LineField | None) -> float:
    """Share of a text's visible bytes that stand in lines of content; 0 for a text without any."""
    if not text.strip(_SPACE):
        return 0.0
    lines = text.split(b"\n")
    sizes = np.array([len(line.translate(None, _SPACE)) for line in lines])
    if field is None:
        return 1.0
    return float(sizes[field.labels(line_measures(text)) == CONTENT].sum() / sizes.sum())


def judged_texts(documents: DataFrame, field: LineField | None) -> DataFrame:
    """What is in each of the ``documents`` (``doc_id``, ``text``) and whether it is worth keeping.

    Returns one row per document: ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    windows of three found more than once), ``base_failed`` (under 50 words, or
    more than half of them repeated), ``kept`` and ``content_share``.  A text is
    kept if the base rules pass and half of it or more is content by ``field``;
    without a field, the base rules decide alone.

    A null text has no words.  Rows that repeat a ``doc_id`` are judged each
    for itself; a null id stays null, and other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_judged(text or b"", field) for text in batch["text"].to_pylist()]
            types = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64()]
            columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
    types = ["bigint"] * 5 + ["boolean", "boolean", "double"]
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {doc_id}", *(f"{n} {t}" for n, t in zip(names, types))])
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(judge, schema)


def _judged(text: bytes, field: LineField | None) -> tuple:
    words = text.split()
    visible = text.translate(None, _SPACE)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    share = content_share(text, field)
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    kept = not failed and share >= CONTENT_SHARE
    return len(words), len(visible.decode()), symbols, len(lines) - len(set(lines)), repeated, failed, kept, share
