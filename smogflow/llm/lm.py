"""A recurrent language model, trained and applied where the documents are.

Every word belongs to a class.  A gated recurrent network reads a text word by
word and predicts the class of the next one; for common words it also predicts
the word within its class.  Rarer words are classed by their ending, and their
share of the class follows from their count in the whole training corpus, so
the vocabulary has no limit.  Before any training the model is the smoothed
word frequencies themselves.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogflow.llm.common import settle

END = b""  # the end of a text is counted like a word
HIDDEN, EMBEDDED = 32, 24
CLASS_SIZE, HEAD_CLASSES, ENDINGS = 64, 32, 63
HEAD = CLASS_SIZE * HEAD_CLASSES
# Counts of this many words, each of at most LONGEST bytes, go to every task.
COMMON, LONGEST = 65_536, 64
STEPS = 24  # words through which errors are carried back
PORTION = 32 << 20  # bytes of text that are scored side by side
WINDOW = 64  # words of each text that are scored at a time
BLOCK = 1024  # words whose next classes are scored at a time
STRETCH = 4096  # words of a text that are trained in one go; a longer text gives several stretches

Weights = dict[str, np.ndarray]


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (bytes, A-Z in lower case; empty: the end of a text) and its count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update((text.as_py() or b"").lower().split())
            found[END] += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    parts = documents.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(dict):
    """Maps a word to its place among the common words, or past them to the class of its ending."""

    def __init__(self, counts: DataFrame):
        """``counts`` as ``count_words`` returns it, settled."""
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.distinct = total[0] or 0, total[1]
        common = _common_words(counts)
        super().__init__({bytes(r["word"]): i for i, r in enumerate(common)})
        self.counts = np.array([r["n"] for r in common] or [0], float)
        head = counts.sparkSession.createDataFrame([(bytes(r["word"]),) for r in common[:HEAD]], "word binary")
        tail = counts.join(F.broadcast(head), "word", "left_anti")
        endings = tail.groupBy(F.substring("word", -3, 3).alias("ending")).agg(F.sum(F.col("n") + 1).alias("mass"))
        endings = settle(endings)
        top = endings.orderBy(F.desc("mass"), "ending").limit(ENDINGS).collect()
        self.endings = {bytes(r["ending"]): i for i, r in enumerate(top)}
        mass = np.array([r["mass"] for r in top] + [0] * (ENDINGS + 1 - len(top)), float)
        mass[-1] = (endings.agg(F.sum("mass")).first()[0] or 0) - mass.sum()
        self.mass = mass + 1  # one more for words that were never seen

        # For every common word and every ending: class, place in the class or -1, and input.
        places = np.arange(COMMON + ENDINGS + 1)
        by_ending = np.array([self._ending(w) for w in self] + [0] * (COMMON - len(self)) + list(range(ENDINGS + 1)))
        in_head = places < min(HEAD, len(self))
        self.classes = np.where(in_head, places // CLASS_SIZE, HEAD_CLASSES + by_ending)
        self.slots = np.where(in_head, places % CLASS_SIZE, -1)
        self.inputs = np.where(in_head, places, HEAD + by_ending)
        self.logs = np.zeros(len(places))
        self.logs[: len(self.counts)] = np.log10(self.counts + 1)

    def __reduce__(self):
        return _restored, (dict(self), self.__dict__)

    def _ending(self, word: bytes) -> int:
        return self.endings.get(word[-3:], ENDINGS)

    def __missing__(self, word: bytes) -> int:
        return COMMON + self._ending(word)

    def places(self, text: bytes | None) -> tuple[list[bytes], np.ndarray]:
        words = (text or b"").lower().split()
        words.append(END)
        return words, np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _common_words(counts: DataFrame) -> list:
    """The most frequent words with the end of a text first: at most ``COMMON``, and all of equal rank or none."""
    short = counts.filter(F.length("word") <= LONGEST).withColumn("rank", F.floor(16 * F.log("n")))
    cut, room = None, COMMON - 1
    for row in sorted(short.groupBy("rank").agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row["words"]
        if room < 0:
            break
        cut = row["rank"]
    rows = short.filter((F.length("word") == 0) | (F.col("rank") >= F.lit(cut))).select("word", "n").collect()
    return sorted(rows, key=lambda r: (len(r["word"]) > 0, -r["n"], bytes(r["word"])))


def _restored(words: dict, state: dict) -> Vocabulary:
    made = Vocabulary.__new__(Vocabulary)
    made.update(words)
    made.__dict__.update(state)
    return made


def first_weights(vocabulary: Vocabulary) -> Weights:
    """Small random inputs and no influence on the outputs, which start at the word frequencies.

    The last row of ``class`` and of each class in ``word`` is what holds whatever the state is.
    """
    draw = np.random.default_rng(1).normal
    head = np.zeros(HEAD)
    known = vocabulary.counts[:HEAD]
    head[: len(known)] = known + 1
    head = head.reshape(HEAD_CLASSES, CLASS_SIZE)
    classes = np.r_[head.sum(1), vocabulary.mass]
    made = {
        "embedding": draw(0, 0.3, (HEAD + ENDINGS + 1, EMBEDDED)),
        "input": draw(0, 0.2, (EMBEDDED, 3 * HIDDEN)),
        "input_bias": np.zeros(3 * HIDDEN),
        "state": draw(0, 0.15, (HIDDEN, 3 * HIDDEN)),
        "class": np.zeros((HIDDEN + 1, len(classes))),
        "word": np.zeros((HEAD_CLASSES, HIDDEN + 1, CLASS_SIZE)),
    }
    made["class"][-1] = np.log(np.maximum(classes, 1e-9))
    made["word"][:, -1] = np.log(np.maximum(head, 1e-9))
    return {name: value.astype(np.float32) for name, value in made.items()}


def _step(gates: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """One word further: the new state, and what going back needs.

    All have a row for each text.  This is fastest when they are stored column by column.
    """
    fed = (weights.T @ state.T).T
    open_ = gates[:, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN]
    open_ *= 0.5  # the logistic function, by way of tanh
    np.tanh(open_, out=open_)
    open_ *= 0.5
    open_ += 0.5
    keep, reset, fed = open_[:, :HIDDEN], open_[:, HIDDEN:], fed[:, 2 * HIDDEN :]
    fresh = reset * fed
    fresh += gates[:, 2 * HIDDEN :]
    np.tanh(fresh, out=fresh)
    following = state - fresh
    following *= keep
    following += fresh
    return following, keep, reset, fresh, fed


def _errors(scores: np.ndarray, chosen: np.ndarray, weight: np.float32) -> np.ndarray:
    """Slopes of the loss by ``scores`` (a column for each word), which are used up: the softmax less one where ``chosen``."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores *= weight / scores.sum(0)
    scores[chosen, np.arange(len(chosen))] -= weight
    return scores


def _by_class(classes: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings common words of one class together, and each such class's blocks in it."""
    groups = np.where(slots < 0, HEAD_CLASSES, classes).astype(np.uint8)
    order = np.argsort(groups, kind="stable")
    cuts = np.searchsorted(groups[order], np.arange(HEAD_CLASSES + 1)).tolist()
    return order, [(c, part) for c in range(HEAD_CLASSES) for part in _blocks(cuts[c], cuts[c + 1])]


def _blocks(first: int, end: int) -> Iterator[slice]:
    """Parts of a range of words whose scores fit a processor's own cache."""
    return (slice(at, min(at + BLOCK, end)) for at in range(first, end, BLOCK))


def _log_chosen(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-softmax of one row in each column; ``scores`` is used up."""
    scores -= scores.max(0)
    picked = scores[chosen, np.arange(len(chosen))]
    return picked - np.log(np.exp(scores, out=scores).sum(0))


def log_probabilities(w: Weights, states: np.ndarray, classes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Natural log of the next word's class and, for a common word, of the word in it."""
    order, parts = _by_class(classes, slots)
    own = np.ones((len(order), HIDDEN + 1), states.dtype)
    own[:, :HIDDEN] = states[order]
    classes, slots = classes[order], slots[order]
    logs = np.empty(len(order), states.dtype)
    for part in _blocks(0, len(order)):
        logs[part] = _log_chosen(w["class"].T @ own[part].T, classes[part])
    for c, part in parts:
        logs[part] += _log_chosen(w["word"][c].T @ own[part].T, slots[part])
    found = np.empty_like(logs)
    found[order] = logs
    return found


def gradients(
    w: Weights, inputs: np.ndarray, classes: np.ndarray, slots: np.ndarray, valid: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Slopes of the mean loss over one window (steps x texts), and the state to carry on with."""
    steps, texts = inputs.shape
    grad = {name: np.zeros_like(value) for name, value in w.items()}
    embedded = w["embedding"][inputs]
    gates = w["input"].T @ embedded.transpose(0, 2, 1)
    gates += w["input_bias"][:, None]
    states, kept = [state], []
    for t in range(steps):
        state, *rest = _step(gates[t].T, state, w["state"])
        states.append(state)
        kept.append(rest)

    read = np.flatnonzero(valid)
    classes, slots = classes.ravel()[read], slots.ravel()[read]
    order, parts = _by_class(classes, slots)
    read, classes, slots = read[order], classes[order], slots[order]
    flat = np.ones((steps, texts, HIDDEN + 1), state.dtype)
    for t in range(steps):
        flat[t, :, :HIDDEN] = states[t + 1]
    own = flat.reshape(-1, HIDDEN + 1)[read]
    weight = state.dtype.type(1 / max(1, len(read)))
    back_read = np.empty((len(read), HIDDEN), state.dtype)
    for part in _blocks(0, len(read)):
        error = _errors(w["class"].T @ own[part].T, classes[part], weight)
        grad["class"] += own[part].T @ error.T
        back_read[part] = error.T @ w["class"][:HIDDEN].T
    for c, part in parts:
        error = _errors(w["word"][c].T @ own[part].T, slots[part], weight)
        grad["word"][c] += own[part].T @ error.T
        back_read[part] += error.T @ w["word"][c, :HIDDEN].T
    back = np.zeros((steps * texts, HIDDEN), state.dtype)
    back[read] = back_read
    back = back.reshape(steps, texts, HIDDEN).transpose(0, 2, 1).copy()

    into = gates  # no longer needed
    through = np.empty((3 * HIDDEN, texts), state.dtype)
    carried = np.zeros((HIDDEN, texts), state.dtype)
    for t in reversed(range(steps)):
        before, (keep, reset, fresh, fed) = states[t].T, (x.T for x in kept[t])
        carried += back[t]
        held = carried * keep
        new = carried - held
        np.multiply(new, before - fresh, out=through[:HIDDEN])
        through[:HIDDEN] *= keep
        new *= 1 - fresh * fresh
        np.multiply(new, reset, out=through[2 * HIDDEN :])
        np.multiply(through[2 * HIDDEN :], fed, out=through[HIDDEN : 2 * HIDDEN])
        through[HIDDEN : 2 * HIDDEN] *= 1 - reset
        into[t, : 2 * HIDDEN], into[t, 2 * HIDDEN :] = through[: 2 * HIDDEN], new
        grad["state"] += before @ through.T
        carried = w["state"] @ through
        carried += held
    grad["input"] = (embedded.transpose(0, 2, 1) @ into.transpose(0, 2, 1)).sum(0)
    grad["input_bias"] = into.sum((0, 2))
    slopes = (into.transpose(0, 2, 1) @ w["input"].T).reshape(-1, EMBEDDED)
    order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
    inputs = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(inputs, prepend=-1))
    grad["embedding"][inputs[first]] = np.add.reduceat(slopes[order], first)
    return grad, state


def stretches(text: np.ndarray) -> list[np.ndarray]:
    """Pieces of at most ``STRETCH`` words to predict, each led by the word before: at the start, the end of a text."""
    led = np.r_[0, text]
    return [led[at : at + STRETCH + 1] for at in range(0, len(text), STRETCH)]


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 3, rate: float = 0.01) -> Weights:
    """Train on every word of every document, in all partitions at once.

    Each document is read whole in one of the rounds, which its id decides.
    In a round every partition goes on from the same weights; the mean of their
    weights, by words read, starts the next one.  Errors are carried back
    through ``STEPS`` words, the state goes on through a whole stretch.
    """
    weights = first_weights(vocabulary)
    for number in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            own, words = _Learner(start, rate), 0
            for whole in batches:
                for batch in (whole.slice(at, 4096) for at in range(0, len(whole), 4096)):
                    texts = [vocabulary.places(t.as_py())[1] for t in batch.column(0)]
                    words += own.read([part for text in texts for part in stretches(text)], vocabulary)
            if words:
                packed = np.concatenate([own.weights[n].ravel() for n in sorted(own.weights)]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([packed], pa.binary())], ["words", "weights"])

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, mean = 0, None
            for batch in batches:
                for words, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                    part = np.frombuffer(packed.as_py(), np.float32)
                    total += words
                    mean = part.copy() if mean is None else mean + (part - mean) * np.float32(words / total)
            if total:
                yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([mean.tobytes()], pa.binary())], ["words", "weights"])

        due = (F.length("text") > 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number)
        texts = documents.filter(due).select(F.col("text").cast("binary"))
        parts = texts.mapInArrow(learn, "words long, weights binary").repartition(8)
        merged = parts.mapInArrow(merge, "words long, weights binary").collect()  # at most 8 rows
        if not merged:
            return weights
        total = sum(r["words"] for r in merged)
        flat = sum(np.frombuffer(r["weights"], np.float32) * np.float32(r["words"] / total) for r in merged)
        at, following = 0, {}
        for name in sorted(weights):
            size = weights[name].size
            following[name] = flat[at : at + size].reshape(weights[name].shape)
            at += size
        weights = following
    return weights


class _Learner:
    """Adam steps over windows of many texts side by side."""

    def __init__(self, start: Weights, rate: float):
        self.weights = {name: value.copy() for name, value in start.items()}
        self.rate, self.steps = rate, 0
        self.mean = {name: np.zeros_like(value) for name, value in start.items()}
        self.square = {name: np.zeros_like(value) for name, value in start.items()}

    def read(self, texts: list[np.ndarray], vocabulary: Vocabulary) -> int:
        """Learn every word of ``texts`` but the first of each, which leads it; returns how many these are."""
        lanes = min(256, max(8, len(texts) // 16))
        texts = sorted(texts, key=len)  # texts of like length side by side leave no gaps
        for at in np.random.default_rng(self.steps).permutation(range(0, len(texts), lanes)).tolist():
            group = texts[at : at + lanes]
            length = -(-(max(map(len, group)) - 1) // STEPS) * STEPS
            places, valid = np.zeros((length + 1, len(group)), np.int64), np.zeros((length, len(group)), bool)
            for i, text in enumerate(group):
                places[: len(text), i] = text
                valid[: len(text) - 1, i] = True
            state = np.zeros((len(group), HIDDEN), np.float32)
            for t in range(0, length, STEPS):
                going = valid[t].argmax()  # shorter texts come first and have ended
                window, following = places[t : t + STEPS, going:], places[t + 1 : t + STEPS + 1, going:]
                grad, state = gradients(
                    self.weights,
                    vocabulary.inputs[window],
                    vocabulary.classes[following],
                    vocabulary.slots[following],
                    valid[t : t + STEPS, going:],
                    state[going - len(group) :],
                )
                self._move(grad)
        return sum(map(len, texts)) - len(texts)

    def _move(self, grad: Weights) -> None:
        self.steps += 1
        size = math.sqrt(sum(float(np.vdot(g, g)) for g in grad.values()))
        correct = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, g in grad.items():
            mean, square = self.mean[name], self.square[name]
            g *= np.float32(0.1 * min(1, 1 / (size + 1e-9)))
            mean *= np.float32(0.9)
            mean += g
            square *= np.float32(0.99)
            square += np.square(g, out=g)  # a hundredth of the squared slope, as a tenth was squared
            step = np.sqrt(square, out=g)
            step += np.float32(1e-6)
            np.divide(mean, step, out=step)
            step *= np.float32(self.rate * correct)
            self.weights[name] -= step


def text_logs(w: Weights, vocabulary: Vocabulary, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log of what the network gives each whole text; the state runs through all its windows."""
    table = w["embedding"] @ w["input"] + w["input_bias"]
    found = np.zeros(len(texts))
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    for at in range(0, len(order), 512):
        group = order[at : at + 512]
        lengths = np.array([len(texts[i]) for i in group])
        state, last = np.zeros((len(group), HIDDEN), np.float32), np.zeros(len(group), np.int64)
        for start in range(0, lengths[0], WINDOW):
            # The next words side by side; texts are sorted, so those still running come first.
            window = np.zeros((min(WINDOW, lengths[0] - start), int((lengths > start).sum())), np.int64)
            for i in range(window.shape[1]):
                part = texts[group[i]][start : start + WINDOW]
                window[: len(part), i] = part
            active = np.searchsorted(-lengths, -np.arange(start, start + len(window)), side="left")
            before = vocabulary.inputs[np.concatenate([last[None, : window.shape[1]], window[:-1]])]
            states, at_word = np.empty((active.sum(), HIDDEN), np.float32), 0
            for t, count in enumerate(active.tolist()):
                gates = np.asfortranarray(table[before[t, :count]])
                state = _step(gates, np.asfortranarray(state[:count]), w["state"])[0]
                states[at_word : at_word + count] = state
                at_word += count
            last = window[-1, : active[-1]]
            running = np.arange(window.shape[1]) < active[:, None]
            following, rows = window[running], np.nonzero(running)[1]
            logs = log_probabilities(w, states, vocabulary.classes[following], vocabulary.slots[following])
            found[group[: window.shape[1]]] += np.bincount(rows, logs, window.shape[1])
    return found


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of about ``PORTION`` bytes: many texts, so that long ones too find others of their length."""
    rows = max(1, len(batch) * PORTION // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def text_scores(documents: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Log10 probability of every whole text of ``documents`` (``doc_id``, ``text``; null: empty).

    ``base_score`` is that of the smoothed word frequencies, ``score`` that of
    the model; ``n_tokens`` counts the words and one end, ``n_known`` those
    seen in training.  Counts of words that are not among the common ones are
    looked up by a join.  Other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, n_common long, base double, score double, rare array<binary>"
    rest = np.log10(vocabulary.mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _portions(whole):
                texts, rare, base, tail = [], [], [], []
                for text in batch.column(1):
                    words, places = vocabulary.places(text.as_py())
                    unknown = np.flatnonzero(places >= COMMON).tolist()
                    classed = places[vocabulary.slots[places] < 0]
                    logs = vocabulary.logs[classed] - rest[vocabulary.classes[classed] - HEAD_CLASSES]
                    texts.append(places)
                    rare.append([words[i] for i in unknown])
                    base.append(vocabulary.logs[places].sum())
                    tail.append(logs.sum())
                scores = text_logs(weights, vocabulary, texts) / math.log(10) + np.array(tail)
                sizes = [len(t) for t in texts]
                columns = [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([n - len(r) for n, r in zip(sizes, rare)], pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(scores),
                    pa.array(rare, pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    scored = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(score, schema)
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()))
    looked_up = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    floor = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def fit_and_score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``text_scores`` of ``documents`` by a model of the texts of ``training``."""
    counts = settle(count_words(training))
    vocabulary = Vocabulary(counts)
    return text_scores(documents, counts, vocabulary, train(training, vocabulary))
