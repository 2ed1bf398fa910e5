"""Text quality scores from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's context vector is the sum of the index
vectors of its neighbours over all documents, labelled or not, so words used alike get similar vectors. A
document is the mean of its words' vectors. A two-layer network turns that into a score, and a
temperature fitted on rows kept out of training makes scores read as probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of
from churnlens.llm.labelled import MAX_FIT_ROWS, labelled_sample
from churnlens.sources.working_tables import WorkingTables

# Words share this many vectors by hash, which bounds the model whatever the vocabulary.
WORD_SLOTS = 1 << 14
DIMENSIONS = 64
INDEX_ENTRIES = 4
WINDOW = 2
# The first slots stand for a word in capitals and for a word that repeats the one before it.
CAPITALS, REPEAT, FIRST_WORD = 0, 1, 2
# The words met are remembered up to this number, then afresh.
REMEMBERED_WORDS = 200_000
WORDS = re.compile(r"\w+|[^\w\s]+")
# Words are turned into vectors at most this many at a time.
BLOCK = 1 << 16


class Slots(dict):
    """Remembers the slot of each word met, up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(word) > 1 and word.isupper():
            slot = CAPITALS
        else:
            slot = FIRST_WORD + zlib.crc32(word.lower().encode()) % (WORD_SLOTS - FIRST_WORD)
        self[word] = slot
        return slot

    def of(self, text: str) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, WORDS.findall(text)), np.int64)
        found[1:][found[1:] == found[:-1]] = REPEAT
        return found


def index_vectors() -> np.ndarray:
    """A fixed sparse random vector of +1 and -1 entries for every slot."""
    rng = np.random.default_rng(7)
    out = np.zeros((WORD_SLOTS, DIMENSIONS), np.float32)
    for _ in range(INDEX_ENTRIES):
        out[np.arange(WORD_SLOTS), rng.integers(0, DIMENSIONS, WORD_SLOTS)] = rng.choice([-1, 1], WORD_SLOTS)
    return out


def context_sums(texts: Iterable[str]) -> np.ndarray:
    """For every slot, the sum of its neighbours' index vectors in ``texts``."""
    index, slots = index_vectors(), Slots()
    # Only a few entries of an index vector are not zero: their places and values.
    places = np.argsort(index == 0, axis=1, kind="stable")[:, :INDEX_ENTRIES]
    values = np.take_along_axis(index, places, axis=1).astype(np.int64)
    sums = np.zeros(WORD_SLOTS * DIMENSIONS, np.int64)

    def add(words: np.ndarray, neighbours: np.ndarray) -> None:
        np.add.at(sums, (words[:, None] * DIMENSIONS + places[neighbours]).ravel(), values[neighbours].ravel())

    for text in texts:
        words = slots.of(text)
        for start in range(0, len(words), BLOCK):
            part = words[start : start + BLOCK]
            for step in range(1, WINDOW + 1):
                add(part[:-step], part[step:])
                add(part[step:], part[:-step])
    return sums.reshape(WORD_SLOTS, DIMENSIONS)


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Context vectors at unit length, each joined by the word's own index vector."""
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.hstack([sums / np.maximum(length, 1e-9), index_vectors()]).astype(np.float32)


def pooled(text: str, vectors: np.ndarray, slots: Slots) -> np.ndarray:
    """The mean vector of a text's words and, last, the logarithm of their number."""
    words = slots.of(text)
    total = np.zeros(vectors.shape[1])
    for start in range(0, len(words), BLOCK):
        total += vectors[words[start : start + BLOCK]].sum(axis=0)
    return np.append(total / max(1, len(words)), np.log1p(len(words)) / 10)


@dataclass
class Network:
    """Two layers with a hyperbolic tangent between them, on standardised inputs."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def log_loss(logit: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logit) - y * logit))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """Fit by Adam on four fifths of the rows; choose the best epoch and temperature on the rest."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(y))
    x, y = x[order], y[order].astype(float)
    held = max(1, len(y) // 5)
    net = Network(
        x.mean(axis=0), x.std(axis=0) + 1e-3,
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, hidden**-0.5, hidden), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
    )
    if len(y) < 10 or y.min() == y.max():  # nothing to tell apart: the share of ones is the score
        net.w2 = np.zeros(hidden)
        return net
    z = (x - net.mean) / net.scale
    params = [net.w1, net.b1, net.w2, np.array([net.b2])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    best, kept, step = np.inf, None, 0
    for _ in range(epochs):
        for rows in np.array_split(held + rng.permutation(len(y) - held), max(1, (len(y) - held) // 128)):
            a = np.tanh(z[rows] @ params[0] + params[1])
            error = (1 / (1 + np.exp(-np.clip(a @ params[2] + params[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, params[2]) * (1 - a * a)
            slopes = [z[rows].T @ back + 1e-4 * params[0], back.sum(axis=0), a.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        net.w1, net.b1, net.w2, net.b2 = (*params[:3], float(params[3][0]))
        loss = log_loss(net.logit(x[:held]), y[:held])
        if loss < best:
            best, kept = loss, [p.copy() for p in params]
    net.w1, net.b1, net.w2, net.b2 = (*kept[:3], float(kept[3][0]))
    logit = net.logit(x[:held])
    net.temperature = float(min(np.geomspace(0.25, 8, 41), key=lambda t: log_loss(logit / t, y[:held])))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """Fit on the ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, label``, 1: good) name.

    At most about ``max_rows`` of them are used for the network; word vectors come from all ``docs``.
    Rows with a null label are left out and a null text counts as empty. Without rows of both
    labels every score is the share of ones, or a half without any rows.
    """
    tables = WorkingTables(docs.sparkSession, "quality-sample")
    sample = tables.store(labelled_sample(docs, labels, max_rows))

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = context_sums(t for batch in slices(batches, "text") for t in texts_of(batch, "text").to_pylist())
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["slot", "sums"])

    parts = docs.select("text").mapInArrow(contexts, "slot long, sums array<long>")
    total = parts.groupBy("slot").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(DIMENSIONS))).toArrow()
    sums = np.zeros((WORD_SLOTS, DIMENSIONS))
    sums[total.column("slot").to_numpy()] = np.column_stack([total.column(f"s{i}").to_numpy() for i in range(DIMENSIONS)])
    vectors = word_vectors(sums)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in slices(batches, "text"):
            rows = [pooled(t, vectors, slots).tolist() for t in texts_of(batch, "text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "x"])

    found = sample.select("label", "text").mapInArrow(pool, "label int, x array<double>").toArrow()
    tables.drop(sample)
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, vectors.shape[1] + 1)
    if not len(x):
        x = np.zeros((1, vectors.shape[1] + 1))
        return QualityModel(vectors, fit_network(np.vstack([x, x]), np.array([0, 1])))
    return QualityModel(vectors, fit_network(x, found.column("label").to_numpy()))


def quality_of(text: Column, model: QualityModel) -> Column:
    """How likely each text is good, from 0 to 1. A null text is scored as an empty one."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots, own = Slots(), shared.value
        for texts in columns:
            x = [pooled(t or "", own.vectors, slots) for t in texts.to_pylist()]
            yield pa.array(own.network.probability(np.array(x)) if x else [], pa.float64())

    return score(text)
