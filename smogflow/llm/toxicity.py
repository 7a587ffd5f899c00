"""Toxic texts by how well they compress.

Two Zstandard dictionaries are trained: one on ordinary texts, one on the
passages that set toxic texts apart.  A text is compressed window by window,
with the ordinary dictionary alone and with both; windows that the second one
shortens hold something that toxic texts keep repeating.  How much that is, and
in how many windows it passes a calibrated threshold, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 64
GRAM = 7  # bytes; also the shortest match that counts
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
REJECTED_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: tuple[float, ...]  # one for each measure, then the constant

    def score(self, text: bytes | None) -> float:
        """From 0 to 1; higher means that the text is more likely toxic."""
        measures = _measures(_savings(text, self.ordinary, self.toxic), self.threshold)
        logit = float(np.dot(self.weights[:-1], measures)) + self.weights[-1]
        return 1 / (1 + float(np.exp(-np.clip(logit, -30, 30))))


def _even(text: bytes | None) -> bytes:
    return b" " + b" ".join((text or b"").lower().split()) + b" "


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Literals stay as they are, so a length tells exactly what the dictionary's matches save."""
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=1,
        min_match=GRAM,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def _savings(text: bytes | None, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves in each window of a text."""
    # The plain side is padded, so that both see the ordinary part at the same distance.
    plain, both = _compressor(ordinary + bytes(len(toxic))).compress, _compressor(ordinary + toxic).compress
    text = _even(text)
    windows = [text[i : i + WINDOW] for i in range(0, len(text), WINDOW)]
    return np.array([len(plain(w)) - len(both(w)) for w in windows])


def _measures(saved: np.ndarray, threshold: int) -> np.ndarray:
    over = np.count_nonzero(saved >= threshold)
    return np.array([saved.mean(), np.log1p(max(0, saved.sum())), over / len(saved), np.log1p(over)])


def sample_labelled(documents: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list[tuple[bytes, int]]:
    """At most ``per_label`` texts of either label, picked by a hash of their id."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    picked = None
    for label in (0, 1):
        some = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = some if picked is None else picked.unionByName(some)
    texts = documents.select("doc_id", "text").filter(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(picked), "doc_id").select(F.xxhash64("doc_id").alias("at"), "toxic", "text").collect()
    return [(r["text"].encode(), r["toxic"]) for r in sorted(rows)]


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 50_000
) -> ToxicityModel | None:
    """Learn from a bounded sample of labelled texts; None if either label has no text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).  At
    most ``per_label`` texts of either label and of at most ``max_chars``
    characters are used: two in three for the dictionaries, the others to
    calibrate the threshold and the weights.
    """
    rows = sample_labelled(documents, labels, per_label, max_chars)
    sides = [[text for text, toxic in rows if toxic == label] for label in (0, 1)]
    if not all(sides):
        return None
    # With few texts, the same ones have to serve for both.
    enough = min(map(len, sides)) >= 30
    building = [[t for i, t in enumerate(side) if i % 3 or not enough] for side in sides]
    blocks = [t[i : i + 256] for t in map(_even, building[0]) for i in range(0, len(t), 256)]
    ordinary = _dictionary(blocks, ORDINARY_BYTES, 32, 8)
    toxic = _dictionary([p + b" " for p in telling_passages(*building[::-1])], TOXIC_BYTES, 16, 6)

    judged = [(t, y) for y, side in enumerate(sides) for i, t in enumerate(side) if not i % 3 or not enough]
    saved = [_savings(t, ordinary, toxic) for t, _ in judged]
    truth = np.array([y for _, y in judged], float)
    fits = []
    for threshold in range(1, 9):
        weights, loss = _logistic(np.array([_measures(s, threshold) for s in saved]), truth, _prior(labels))
        fits.append((loss, threshold, weights))
    _, threshold, weights = min(fits)
    return ToxicityModel(ordinary, toxic, threshold, weights)


def _prior(labels: DataFrame) -> float:
    """Share of toxic rows among all labelled ones, which the sample does not keep."""
    return labels.filter("toxic IN (0, 1)").agg(F.avg("toxic")).first()[0]


def _dictionary(samples: list[bytes], size: int, segment: int, part: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=part).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(samples)[-size:] or b" " * 8


def _grams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    last = max(0, len(codes) - GRAM + 1)
    grams = np.zeros(last, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(8) | codes[i : last + i]
    return grams


def telling_passages(toxic: list[bytes], ordinary: list[bytes], ratio: float = 4, evidence: float = 15) -> list[bytes]:
    """Passages of toxic texts made of byte sequences that ordinary texts rarely have.

    A sequence counts if it is in at least three toxic texts, ``ratio`` times
    as common among them, and its log-likelihood ratio reaches ``evidence``.
    """
    toxic, ordinary = [_even(t) for t in toxic], [_even(t) for t in ordinary]
    grams, found = np.unique(np.concatenate([np.unique(_grams(t)) for t in toxic]), return_counts=True)
    grams, found = grams[found >= 3], found[found >= 3].astype(float)
    if not len(grams):
        return []
    other = np.zeros(len(grams))
    for text in ordinary:
        own = np.unique(_grams(text))
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        other[at[grams[at] == own]] += 1

    def likelihood(k: np.ndarray, n: int, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    a, b = len(toxic), len(ordinary)
    together = (found + other) / (a + b)
    apart = likelihood(found, a, found / a) + likelihood(other, b, other / b)
    gain = 2 * (apart - likelihood(found, a, together) - likelihood(other, b, together))
    telling = grams[(gain >= evidence) & (found / a > ratio * other / b)]
    passages = []
    for text in toxic:
        marked = np.zeros(len(text) + 2, np.int8)
        for at in np.flatnonzero(np.isin(_grams(text), telling)):
            marked[at + 1 : at + 1 + GRAM] = 1
        edges = np.flatnonzero(np.diff(marked))
        passages += [text[i:j] for i, j in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return passages


def _logistic(measures: np.ndarray, truth: np.ndarray, prior: float) -> tuple[tuple[float, ...], float]:
    """Weights by Newton's method, and the loss; rows count so that ``prior`` of them are toxic."""
    share = truth.mean()
    counts = np.where(truth == 1, prior / share, (1 - prior) / (1 - share))
    scale = measures.std(0) + 1e-9
    inputs = np.c_[measures / scale, np.ones(len(measures))]
    keep = np.r_[np.ones(measures.shape[1]), 1e-3]
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (p - truth)) + keep * weights
        weights = weights - np.linalg.solve((inputs.T * (counts * p * (1 - p))) @ inputs + np.diag(keep), slope)
    p = np.clip(1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    loss = -(counts * (truth * np.log(p) + (1 - truth) * np.log(1 - p))).sum()
    return (*(weights[:-1] / scale).tolist(), float(weights[-1])), float(loss)


def toxicity_scores(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``score`` for the whole ``text`` (null: empty); 0 without a model."""
    if model is None:
        return documents.withColumn("score", F.lit(0.0))

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: model.score(t.encode() if t else b""))

    return documents.withColumn("score", score(F.col("text")))


def without_toxic(documents: DataFrame, model: ToxicityModel | None, least: float = REJECTED_FROM) -> DataFrame:
    """``documents`` without the rows that score ``least`` or more."""
    marked = toxicity_scores(documents.select(F.struct("*").alias("row"), "text"), model)
    return marked.filter(F.col("score") < least).select("row.*")
