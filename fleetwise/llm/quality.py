"""A quality classifier on n-gram indicators: Naive Bayes features in a support
vector machine.

**Symbols.** What tells prose from junk is rarely a certain word. So a text is
first written in symbols: a capital, a small letter and a digit each stand for
all of their kind, punctuation stands for itself, a repeated symbol is written
once, and a word equal to the one before it is a symbol of its own. The features
are the 1- to 5-grams of these symbols, hashed into ``BUCKETS`` numbers, each
present or absent.

**Scale.** Each feature is scaled by the log-ratio of its frequency in the two
classes.

**Fit.** A linear model with hinge loss is fitted by dual coordinate descent, and
its margins are turned into probabilities by a logistic curve. Both use a sample of
at most about ``SAMPLE_ROWS`` labelled texts; every text is scored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed, slices, widened
from fleetwise.llm.words import distinct, mix, split, text_bytes

BUCKETS = 1 << 16
ORDERS = 5
SAMPLE_ROWS = 16_000

_SAME = 1
SYMBOLS = np.arange(256, dtype=np.uint8)
SYMBOLS[[*range(9, 14)]] = 32
SYMBOLS[[*range(48, 58)]] = ord("0")
SYMBOLS[[*range(65, 91)]] = ord("A")
SYMBOLS[[*range(97, 123), *range(128, 256)]] = ord("a")


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted by text, and where each text's
    begin, with the end added."""
    data, offsets = text_bytes(column)
    rows = len(column)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(rows + 1, dtype=np.int64)
    words, symbols = split(data, offsets), SYMBOLS[data]
    text = words.text
    same = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])) + 1
    if len(same):
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(inside, words.start[same], 1)
        np.add.at(inside, words.end[same], -1)
        symbols[np.cumsum(inside[:-1], dtype=np.int8) > 0] = _SAME
    text = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets))
    new = np.ones(len(data), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (text[1:] != text[:-1])
    symbols, text = symbols[new].astype(np.uint64), text[new]
    found, keys = [], np.zeros(len(symbols), dtype=np.uint64)
    for order in range(1, ORDERS + 1):
        n = len(symbols) - order + 1
        if n <= 0:
            break
        keys = keys[:n] << np.uint64(8) | symbols[order - 1 :]
        inside = text[:n] == text[order - 1 :]
        once = distinct(text[:n][inside].astype(np.uint64) << np.uint64(44) | keys[inside])
        gram = mix((once & np.uint64((1 << 44) - 1)) * np.uint64(8) + np.uint64(order))
        bucket = (gram % np.uint64(BUCKETS)).astype(np.int64)
        found.append((once >> np.uint64(44)).astype(np.int64) * BUCKETS + bucket)
    keys = distinct(np.concatenate(found))
    return keys % BUCKETS, np.searchsorted(keys // BUCKETS, np.arange(rows + 1))


@dataclass
class Classifier:
    """``weight`` has each feature's share in the margin, ``scale`` its log-ratio;
    the probability is that of ``slope * margin + shift``."""

    weight: np.ndarray
    scale: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How far each text lies from the border, by its features."""
        sums = np.zeros((2, len(keys) + 1))
        np.cumsum(self.weight[keys] * self.scale[keys], out=sums[0, 1:])
        np.cumsum(self.scale[keys] ** 2, out=sums[1, 1:])
        dot, square = sums[:, first[1:]] - sums[:, first[:-1]]
        return dot / np.sqrt(np.maximum(square, 1e-12)) + self.bias

    def score(self, column: pa.Array) -> np.ndarray:
        margin = self.margin(*features(column))
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def fit_hinge(
    rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 20
) -> tuple[np.ndarray, float]:
    """Dual coordinate descent: each step solves one row's multiplier exactly and
    keeps the weights it implies. ``labels`` are 1 or -1; both classes weigh the
    same in total."""
    weight, bias = np.zeros(len(scale)), 0.0
    values = [scale[x] / np.sqrt(max((scale[x] ** 2).sum(), 1e-12)) for x in rows]
    share = {y: len(labels) / max(1, 2 * (labels == y).sum()) for y in (1, -1)}
    limit = np.array([cost * share[y] for y in labels.tolist()])
    size = np.array([(v**2).sum() + 1 for v in values])
    held, order = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        most = 0.0
        for i in order.permutation(len(rows)):
            x, v, y = rows[i], values[i], labels[i]
            slack = y * (weight[x] @ v + bias) - 1
            now = min(max(held[i] - slack / size[i], 0.0), limit[i])
            if step := (now - held[i]) * y:
                weight[x] += step * v
                bias += step
                held[i], most = now, max(most, abs(step))
        if most < 1e-3:
            break
    return weight, bias


def fit_curve(margin: np.ndarray, labels: np.ndarray, rounds: int = 100) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins best, by Newton
    steps that are halved until they help."""
    spread = max(float(margin.std()), 1e-9)
    x = np.stack([margin / spread, np.ones(len(margin))], axis=1)
    goal = np.where(labels > 0, 1 - 1 / (2 + (labels > 0).sum()), 1 / (2 + (labels < 0).sum()))

    def loss(by: np.ndarray) -> float:
        at = x @ by
        return float((np.logaddexp(0, at) - goal * at).sum() + 1e-3 * by @ by)

    by = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ by, -500, 500)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 2e-3
        step = np.linalg.solve(hessian, x.T @ (goal - p) - 2e-3 * by)
        while loss(by + step) > loss(by) and np.abs(step).max() > 1e-9:
            step = step / 2
        by = by + step
        if np.abs(step).max() < 1e-6:
            break
    return float(by[0] / spread), float(by[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` texts of ``docs`` (doc_id, text) with their ``labels`` (doc_id,
    label 0 or 1; others are ignored), chosen by id. Labels of that number are
    broadcast, so that texts stay where they are."""
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    chance = min(1.0, rows / max(1, labels.count()))
    taken = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000
    return checkpointed(
        docs.select("doc_id", "text").join(F.broadcast(labels.where(taken)), "doc_id")
    )


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn from a sample of about ``sample_rows`` labelled texts. Without rows of
    both classes, every text gets nearly the share of label 1, or a half if there are
    no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keys, first = features(part.column("text"))
            lists = pa.ListArray.from_arrays(first.astype(np.int32), keys.astype(np.int32))
            yield pa.RecordBatch.from_arrays([lists, part.column("label")], names=["keys", "label"])

    sample = labelled_sample(docs, labels, sample_rows).select("text", "label")
    got = sample.mapInArrow(run, "keys array<int>, label int").toArrow()
    labels = np.where(got["label"].to_numpy() == 1, 1, -1)
    if len(set(labels.tolist())) < 2:
        share = 0.5 if not len(labels) else 0.999 if labels[0] == 1 else 0.001
        none = np.zeros(BUCKETS)
        return Classifier(none, none, 0.0, 1.0, float(np.log(share / (1 - share))))
    rows = [x.values.to_numpy() for x in got["keys"]]
    counts = np.ones((2, BUCKETS))
    for keys, label in zip(rows, labels.tolist(), strict=True):
        counts[int(label > 0), keys] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weight, bias = fit_hinge(rows, labels, ratio)
    out = Classifier(weight, ratio, bias, 1.0, 0.0)
    margin = np.array([out.margin(x, np.array([0, len(x)]))[0] for x in rows])
    out.slope, out.shift = fit_curve(margin, labels)
    return out


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the probability of label 1 by the whole text, to each row.
    Null and empty texts have no features and get the score that the model gives
    to that. A column of this name is replaced."""
    docs = docs.drop("score")
    schema = widened(docs, "score double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            got = pa.array(classifier.score(part.column("text")))
            yield pa.RecordBatch.from_arrays([*part.columns, got], names=schema.names)

    return docs.mapInArrow(run, schema)
