"""Scoring the quality of texts.

Every word of the training texts gets a vector by random indexing: the sum of fixed sparse random vectors of the words
around it.  A document is the mean of its words' vectors, together with how often words repeat and marks of how they are
written.  A network of two layers turns that into a probability, calibrated by a temperature fitted on texts that the
training did not see.

A null, empty or blank text is scored like any other, from zeros.  Labels that are null count for nothing; a document
with several labels counts by their mean.  Without labels of both kinds every score is the share of good ones
(0.5 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import in_fold, read_table

#: The model is fitted on about this many labelled documents, and on at most this many characters of them.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 20_000_000

#: Length of word vectors, non-zero places in a random vector, and words to either side that count as neighbours.
WIDTH, PLACES, REACH = 48, 4, 2

#: Words in fewer training texts get no vector of their own.
MIN_TEXTS = 3

HIDDEN, PASSES, BATCH, RATE, DECAY = 32, 60, 64, 0.003, 1e-4

#: Share of the sample kept back to fit the temperature.
KEPT_BACK = 5

_TOKEN = re.compile(r"\w+|[^\w\s]+")

#: How words without a vector are written; also marks that are counted for every text.
_KINDS = ["<upper>", "<title>", "<lower>", "<digits>", "<signs>"]


def kind_of(word: str) -> str:
    """How a word is written."""
    if word.islower():
        return "<lower>"
    if word.isupper() and len(word) > 1:
        return "<upper>"
    if word[0].isalpha():
        return "<title>"
    return "<digits>" if word[0].isalnum() else "<signs>"


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float
    prior: float

    def pool(self, text: str | None) -> np.ndarray:
        """The document vector of a text."""
        words = _TOKEN.findall(text or "")
        out = np.zeros(WIDTH + len(_KINDS) + 3)
        if not words:
            return out
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(ids < 0)
        kinds = Counter(kind_of(words[i]) for i in unknown)
        # Very long texts add up their words first, so that no array grows with words times width.
        counts = np.bincount(ids[ids >= 0], minlength=len(self.vectors)) if len(ids) > len(self.vectors) else None
        out[:self.vectors.shape[1]] = self.vectors[ids[ids >= 0]].sum(axis=0) if counts is None else counts @ self.vectors
        for k, kind in enumerate(_KINDS):
            out[WIDTH + k] += kinds[kind]
        out[-3] = sum(map(eq, words, words[1:]))
        out /= len(words)
        out[-2] = len(set(words)) / len(words)
        out[-1] = np.log1p(len(words))
        return out

    def scaled(self, pooled: np.ndarray) -> np.ndarray:
        return np.clip((pooled - self.centre) / self.spread, -10, 10)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of document vectors."""
        if not self.layers:
            return np.full(len(pooled), self.prior)
        return _sigmoid(_forward(self.layers, self.scaled(pooled))[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def word_vectors(texts: list[list[str]], seed: int = 1) -> tuple[dict[str, int], np.ndarray]:
    """Random-indexing vectors of the words in at least ``MIN_TEXTS`` texts, each followed by marks of how it is written."""
    seen = Counter(chain.from_iterable(map(set, texts)))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= MIN_TEXTS))}
    rng = np.random.default_rng(seed)
    own = np.zeros((len(vocabulary) + 1, WIDTH))
    places = rng.integers(0, WIDTH, (len(vocabulary), PLACES))
    np.put_along_axis(own[:-1], places, rng.choice([-1.0, 1.0], places.shape), axis=1)
    around = own.copy()
    for words in texts:
        ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        for gap in range(1, REACH + 1):
            np.add.at(around, ids[gap:], own[ids[:-gap]])
            np.add.at(around, ids[:-gap], own[ids[gap:]])
    around = around[:-1] / np.maximum(np.linalg.norm(around[:-1], axis=1, keepdims=True), 1e-9)
    marks = np.zeros((len(vocabulary), len(_KINDS)))
    for word, i in vocabulary.items():
        marks[i, _KINDS.index(kind_of(word))] = 1
    return vocabulary, np.hstack([around, marks])


def fit_model(texts: list[str], labels: list[float], seed: int = 1) -> QualityModel:
    """Learns word vectors and the network from labelled texts; one in ``KEPT_BACK`` is kept for the temperature."""
    good = np.array(labels, float)
    vocabulary, vectors = word_vectors([_TOKEN.findall(t) for t in texts], seed)
    nothing = np.zeros(WIDTH + len(_KINDS) + 3)
    model = QualityModel(vocabulary, vectors, nothing, nothing + 1, [], 1.0, float(good.mean()) if len(good) else 0.5)
    train = np.arange(len(texts)) % KEPT_BACK != 0
    if len(np.unique(good[train] > 0.5)) < 2:
        return model
    x = np.array([model.pool(t) for t in texts])
    model.centre, model.spread = x[train].mean(axis=0), x[train].std(axis=0) + 1e-3
    x = model.scaled(x)
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(PASSES):
        order = rng.permutation(np.flatnonzero(train))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            hidden, out = _forward(layers, x[batch])
            error = (_sigmoid(out) - good[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):
                slope = slope + DECAY * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    model.layers = layers
    out = _forward(layers, x[~train])[1]
    losses = {t: -np.mean(np.log(np.where(good[~train] > 0.5, _sigmoid(out / t), _sigmoid(-out / t)) + 1e-12))
              for t in np.geomspace(0.25, 8, 41)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[float]]:
    """Texts and mean labels of about ``SAMPLE_ROWS`` labelled documents, or fewer if they hold more than about
    ``SAMPLE_CHARS`` characters, drawn and ordered by a hash of the id."""
    known = labels.where("quality is not null").select("doc_id", "quality")
    texts = docs.where("text is not null").select("doc_id", "text")
    # Only lengths are joined here, so that no text crosses the network.
    lengths = texts.select("doc_id", F.length("text").alias("chars"))
    rows, chars = lengths.join(known, "doc_id", "left_semi").agg(F.count("*"), F.sum("chars")).first()
    share = min(1.0, SAMPLE_ROWS / max(1, rows), SAMPLE_CHARS / max(1, chars or 0))
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    # The share bounds the rows; of an id's texts one counts.
    chosen = F.broadcast(known.where(drawn).groupBy("doc_id").agg(F.avg("quality").alias("quality")))
    sample = texts.where(drawn).join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return [r.text for r in sample], [r.quality for r in sample]


def score_column(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The model's score of ``text``, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(np.array([shared.value.pool(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model learned from the documents of ``docs`` that ``labels`` marks."""
    return fit_model(*labelled_sample(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with their columns as they are."""
    return docs.where(score_column(docs.sparkSession, F.col("text"), fit_quality(docs, labels)) >= least)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from two thirds of the labelled ones; the rest are held out."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    model = fit_quality(docs.where(~held_out), read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), score_column(spark, F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
