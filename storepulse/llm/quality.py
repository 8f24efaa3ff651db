"""A quality classifier over random-indexing word vectors.

Every word has a random sparse index vector. A word's vector adds up the index
vectors of the words around it in sample texts, so words used alike come out
alike; a word not seen there keeps its own index vector. A document is the mean
of its words' vectors, with one more number for how much each word resembles the
next. A network of two layers turns this into a score, and a temperature fitted
on texts left out of the training makes the scores probabilities.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.lineage import stored
from storepulse.llm.memo import Memo

#: What bounds the training: labelled texts, and those of them that word vectors learn from. All are read whole.
SAMPLE_TEXTS, CONTEXT_TEXTS = 8000, 3000
#: Words of a text that are looked up at a time.
POOLED_WORDS = 50_000
WORD_ROWS, WIDTH, ONES, REACH = 2**15, 64, 8, 2
HIDDEN, STEPS, RATE = 32, 600, 0.01
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _word_row(word: str) -> int:
    """The table row of a word; words in capitals share rows by length."""
    shape = f"{min(len(word), 9)} capitals" if len(word) > 1 and word.isupper() else word.lower()
    return zlib.crc32(shape.encode("utf-8", "replace")) % WORD_ROWS


_ROWS = Memo(_word_row)


def word_rows(text: str | None) -> np.ndarray:
    return np.fromiter(map(_ROWS.__getitem__, _TOKEN.findall(text or "")), dtype=np.int64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def learn_word_vectors(texts: list[str], seed: int = 0) -> np.ndarray:
    """One vector per table row, from the words within ``REACH`` of each word."""
    drawn = np.random.default_rng(seed)
    index = np.zeros((WORD_ROWS, WIDTH), dtype=np.float32)
    places = np.argsort(drawn.random((WORD_ROWS, WIDTH)), axis=1)[:, :ONES]
    np.put_along_axis(index, places, drawn.choice([-1.0, 1.0], (WORD_ROWS, ONES)).astype(np.float32), axis=1)
    context = np.zeros_like(index)
    for text in texts:
        rows = word_rows(text)
        for step in range(1, REACH + 1):
            np.add.at(context, rows[step:], index[rows[:-step]])
            np.add.at(context, rows[:-step], index[rows[step:]])
    return _unit(_unit(index) + _unit(context)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """A document's features; all 0 for a text without words."""
    features, rows = np.zeros(WIDTH + 1, dtype=np.float32), word_rows(text)
    if len(rows):
        total = np.zeros(WIDTH + 1)
        for at in range(0, len(rows), POOLED_WORDS):
            words = vectors[rows[at : at + POOLED_WORDS + 1]]  # and the next one, for the last pair
            total[:WIDTH] += words[:POOLED_WORDS].sum(axis=0)
            total[WIDTH] += np.einsum("ij,ij->", words[1:], words[:-1])
        features[:] = total / len(rows)
    return features


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Word vectors, feature scaling, two layers of weights, and a temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _train_layers(x: np.ndarray, y: np.ndarray, seed: int) -> list[np.ndarray]:
    """Logistic loss with a little weight decay, minimised by Adam over all rows."""
    drawn = np.random.default_rng(seed)
    w1 = drawn.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1])
    layers = [w1, np.zeros(HIDDEN), drawn.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        w1, b1, w2, b2 = layers
        hidden = np.maximum(x @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y) / len(y)
        back = np.outer(error, w2) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            layers[i] = layers[i] - RATE * change
    return layers


def _fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels are most likely."""
    choices = np.geomspace(0.5, 20, 60)
    losses = [np.logaddexp(0, np.where(y == 1, -1, 1) * logits / t).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_features(features: np.ndarray, labels: np.ndarray, vectors: np.ndarray, seed: int = 0) -> QualityModel:
    """Train on four fifths of the rows and calibrate on the rest."""
    x, y = features.astype(np.float64), labels.astype(np.float64)
    left_out = np.arange(len(y)) % 5 == 4
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    layers = _train_layers(((x - mean) / scale)[~left_out], y[~left_out], seed)
    model = QualityModel(vectors, mean, scale, layers, 1.0)
    held = left_out if left_out.any() else ~left_out
    temperature = _fit_temperature(model.logits(x[held]), y[held])
    return QualityModel(vectors, mean, scale, layers, temperature)


def train_quality_model(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """Fit a model to the texts of ``docs`` under ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``SAMPLE_TEXTS`` labels are used, chosen by a hash of ``doc_id``; other
    values of ``label`` are left out. With no text to learn from, every text
    scores 0.5.
    """
    known = labels.filter("label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    at = F.xxhash64("doc_id").alias("at")
    chosen = F.broadcast(known.select("doc_id", "label", at).orderBy("at", "doc_id", "label").limit(SAMPLE_TEXTS))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled-sample")
    context = sample.select("at", "text").orderBy("at", "text").limit(CONTEXT_TEXTS).toPandas()
    if context.empty:
        layers = [np.zeros((WIDTH + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(np.zeros((WORD_ROWS, WIDTH)), np.zeros(WIDTH + 1), np.ones(WIDTH + 1), layers, 1.0)
    vectors = learn_word_vectors(context["text"].tolist(), seed)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, vectors) for t in texts])

    rows = sample.select("at", "label", features("text").alias("features")).toPandas()
    rows = rows.sort_values(["at", "label"], kind="stable")
    return fit_features(np.stack(rows["features"].to_numpy()), rows["label"].to_numpy(), vectors, seed)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a whole text has label 1; null counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([pooled(t, model.vectors) for t in texts])))

    return scored(text)
