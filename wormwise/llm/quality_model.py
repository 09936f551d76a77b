"""Quality classifier: random-indexing word vectors, pooled per text, then a small network.

A word's vector is the sum of the fixed random vectors of the words found near
it. The mean over a text, its length and the length of the text go through two
layers, whose output a temperature turns into calibrated probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the model is fitted on, at most (about).
SAMPLE = 6_000
WORDS, SIZE, WINDOW, HIDDEN = 4_096, 48, 2, 24
#: Share of the sample that sets the temperature.
HELD_OUT = 0.2
#: Characters of a text handled at once, which bounds a task's memory.
SLICE = 1 << 20

_TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words unknown to the model: in capitals, others.
CAPITALS, UNKNOWN = "\0A", "\0a"


class QualityModel(NamedTuple):
    words: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    scale: tuple[np.ndarray, np.ndarray]
    temperature: float


def _ids(text: str, words: dict[str, int]) -> np.ndarray:
    own = _TOKEN.findall(text)
    capitals, unknown = words[CAPITALS], words[UNKNOWN]
    return np.fromiter((i if (i := words.get(w)) is not None else capitals if w.isupper() and len(w) > 1 else unknown for w in own), np.int64, len(own))


def _parts(text: str) -> list[str]:
    """The text cut after white space into parts of about ``SLICE`` characters."""
    cuts, at = [], 0
    while len(text) - at > SLICE:
        gap = re.compile(r"\s").search(text, at + SLICE)
        if not gap:
            break
        cuts.append(text[at:gap.end()])
        at = gap.end()
    return [*cuts, text[at:]]


def _features(text: str | None, words: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    total, n = np.zeros(len(words)), 0
    for part in _parts(text or ""):
        ids = _ids(part, words)
        total += np.bincount(ids, minlength=len(words))
        n += len(ids)
    mean = total @ vectors / max(n, 1)
    return np.concatenate([mean, [np.sqrt(mean @ mean), np.sqrt((total / max(n, 1)) @ (total / max(n, 1))), np.log1p(n)]])


def _word_vectors(texts: list[str], words: dict[str, int], seed: int = 7) -> np.ndarray:
    random = np.random.default_rng(seed)
    index = np.zeros((len(words), SIZE))
    places = random.random((len(words), SIZE)).argsort(1)[:, :6]
    np.put_along_axis(index, places, random.choice([-1.0, 1.0], places.shape), 1)
    near = np.zeros((len(words), len(words)), np.float32)
    for text in texts:
        ids = _ids(text, words)
        for step in range(1, WINDOW + 1):
            np.add.at(near, (ids[step:], ids[:-step]), 1)
    near += near.T
    vectors = near @ index
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Half of its own random vector keeps words apart that share their neighbours.
    return vectors + index / np.sqrt(6) / 2


def _output(x: np.ndarray, layers: tuple) -> np.ndarray:
    first, shift, second, constant = layers
    return np.tanh(x @ first + shift) @ second + constant


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600, decay: float = 1e-3, seed: int = 11) -> tuple:
    """Two layers fitted to the log-loss with Adam over the whole sample."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN),
              np.array(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - y) / len(y)
        back = np.outer(error, layers[2]) * (1 - inner**2)
        gradients = [x.T @ back + decay * layers[0], back.sum(0), inner.T @ error + decay * layers[2], error.sum()]
        for i, g in enumerate(gradients):
            m, v = moments[i]
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            moments[i] = m, v
            layers[i] = layers[i] - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit(texts: list[str | None], labels: list[int]) -> QualityModel:
    """The model of labelled texts, which should be in random order."""
    texts, y = [t or "" for t in texts], np.array(labels, float)
    counts = Counter(w for t in texts for w in _TOKEN.findall(t))
    words = {w: i for i, (w, _) in enumerate([(CAPITALS, 0), (UNKNOWN, 0), *sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:WORDS]])}
    vectors = _word_vectors(texts, words)
    x = np.array([_features(t, words, vectors) for t in texts]).reshape(len(texts), SIZE + 3)
    scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(SIZE + 3), np.ones(SIZE + 3))
    if len(set(labels)) < 2:  # nothing to tell apart: the share of label 1, or a half without labels
        share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
        return QualityModel(words, vectors, (np.zeros((SIZE + 3, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))), scale, 1.0)
    x = (x - scale[0]) / scale[1]
    held = np.arange(len(x)) < HELD_OUT * len(x)
    layers = _train(x[~held], y[~held])
    out = _output(x[held], layers)
    temperatures = np.geomspace(0.5, 20, 60)
    loss = [np.logaddexp(0, np.where(y[held] > 0, -out, out) / t).mean() for t in temperatures]
    return QualityModel(words, vectors, layers, scale, float(temperatures[int(np.argmin(loss))]))


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          most: int = SAMPLE) -> QualityModel:
    """The model fitted on about ``most`` labelled texts, chosen by a hash of the id; null labels and ids are left out."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null").distinct()
    share = min(1.0, most / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = found.orderBy(F.xxhash64("id", F.lit(1)), "label", "text").select("text", "label").toArrow()
    return fit(sample["text"].to_pylist(), sample["label"].to_pylist())


def probability(text: Column, model: QualityModel) -> Column:
    """How likely each text has label 1; null and empty texts are scored like any other."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        x = np.array([_features(t, model.words, model.vectors) for t in texts]).reshape(len(texts), SIZE + 3)
        return pd.Series(1 / (1 + np.exp(-_output((x - model.scale[0]) / model.scale[1], model.layers) / model.temperature)))

    return of(text)
