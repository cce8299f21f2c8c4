"""Document quality from random-indexing word vectors and a small calibrated network.

Every word ending has a fixed sparse random index vector. A word's vector is the sum of the
index vectors around all its occurrences in the whole collection, so words used in like
surroundings get like vectors; the same is done for word endings, which rare words share. A
document's features are the means of its words' vectors. A two-layer network, trained with
numpy on labelled documents, turns them into a probability, and a temperature fitted on
documents set aside makes that probability honest.

Words and endings are hashed into a table of fixed size, so what a task holds and what is
summed up does not depend on the vocabulary. The network is fitted on at most
``TRAINING_ROWS`` labelled documents; vectors and scores cover all texts whole.

Defined results: a null or empty text has features 0 and gets the score of those. A label or
id that is null is not learned from. Without any label, or with one value only, that value (or 1) is the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import words
from contrail.plans.tables import table_file

TERMS = 4096
DIMENSIONS = 32
ENDING_BYTES = 3
TRAINING_ROWS = 8000
HIDDEN = 24
#: Score from which a document counts as good.
GOOD = 0.7


class Network(NamedTuple):
    """Standardisation, two layers and the temperature."""

    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        scaled = (features - self.mean) / self.spread
        hidden = np.tanh(np.column_stack((scaled, np.ones(len(scaled)))) @ self.first)
        return np.column_stack((hidden, np.ones(len(hidden)))) @ self.second

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word and of its ending, as spelled, and the texts' bounds among them."""
    found = words.split_words(data, offsets)
    whole = words.hash_ranges(data, found.starts, found.ends)
    ending = words.hash_ranges(data, np.maximum(found.starts, found.ends - ENDING_BYTES), found.ends)
    return (whole % TERMS).astype(np.int64), (ending % TERMS).astype(np.int64), found.bounds


def _index_vectors(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Two components and their signs for the index vector of each ending."""
    random = np.random.default_rng(seed)
    return random.integers(0, DIMENSIONS, (2, TERMS)), random.choice([-1.0, 1.0], (2, TERMS))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the index vectors next to each word and ending over all texts of a task."""
    components, signs = _index_vectors()
    sums = np.zeros(2 * TERMS * DIMENSIONS)
    for batch in batches:
        for _, data, offsets in words.pieces(batch["text"]):
            whole, ending, bounds = _terms(data, offsets)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            left = np.flatnonzero(text[1:] == text[:-1])
            for target, neighbour in ((left, left + 1), (left + 1, left)):
                for component, sign in zip(components, signs):
                    beside, weight = component[ending[neighbour]], sign[ending[neighbour]]
                    for term in (whole[target], ending[target] + TERMS):
                        sums += np.bincount(term * DIMENSIONS + beside, weight, len(sums))
    cells = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(sums[cells].astype(np.int64))],
                                     ["cell", "value"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all table rows, words before endings; the table has the same size for any input."""
    cells = texts.select("text").mapInArrow(_surroundings, "cell int, value long") \
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    vectors = np.zeros(2 * TERMS * DIMENSIONS)
    vectors[cells["cell"].to_numpy(dtype=np.int64)] = cells["value"]
    vectors = vectors.reshape(2, TERMS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=2, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Means of the word vectors and of the ending vectors of each text."""
    features = np.zeros((len(texts), 2 * DIMENSIONS))
    for first, data, offsets in words.pieces(texts):
        *terms, bounds = _terms(data, offsets)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            means = [np.add.reduceat(v[t], bounds[full]) / np.diff(bounds)[full, None] for v, t in zip(vectors, terms)]
            features[first + full] = np.column_stack(means)
    return features


def fit_network(features: np.ndarray, labels: np.ndarray, steps: int = 400, seed: int = 1) -> Network:
    """Train by Adam on four fifths of the rows and fit the temperature on the rest."""
    random = np.random.default_rng(seed)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    first = random.standard_normal((features.shape[1] + 1, HIDDEN)) / np.sqrt(features.shape[1])
    second = np.zeros(HIDDEN + 1)
    if labels.min() == labels.max():
        second[-1] = 40.0 if labels[0] else -40.0
        return Network(mean, spread, first, second, 1.0)
    aside = random.permutation(len(labels)) < len(labels) // 5
    if len(labels) < 20:
        aside[:] = False
    x = np.column_stack(((features - mean) / spread, np.ones(len(labels))))[~aside]
    y = labels[~aside]
    layers, slopes, squares = [first, second], [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        hidden = np.column_stack((np.tanh(x @ layers[0]), np.ones(len(x))))
        error = (sigmoid(hidden @ layers[1]) - y) / len(y)
        back = np.outer(error, layers[1][:-1]) * (1 - hidden[:, :-1] ** 2)
        for k, slope in enumerate((x.T @ back + 1e-4 * layers[0], hidden.T @ error + 1e-4 * layers[1])):
            slopes[k] = 0.9 * slopes[k] + 0.1 * slope
            squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
            layers[k] = layers[k] - 0.01 * (slopes[k] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(mean, spread, *layers, 1.0)
    if not aside.any():
        return network
    logits, truth = network.logits(features[aside]), labels[aside]

    def loss(temperature: float) -> float:
        score = np.clip(sigmoid(logits / temperature), 1e-12, 1 - 1e-12)
        return -np.mean(truth * np.log(score) + (1 - truth) * np.log(1 - score))

    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 61), key=loss)))


def quality_scorer(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality") -> Callable[[Column], Column]:
    """Learn from all texts and the given ``labels``; return a function from a text column to its score."""
    texts = documents.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    vectors = word_vectors(texts)
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    chance = TRAINING_ROWS / max(1, labels.count())
    chosen = labels.filter(F.abs(F.xxhash64("id") % 1_000_000) < chance * 950_000).limit(TRAINING_ROWS)

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        rows = pooled(column, vectors)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))

    rows = texts.join(F.broadcast(chosen), "id").select("id", features("text").alias("features"), "label").toPandas()
    if len(rows):
        rows = rows.sort_values(["id", "label"], kind="stable")
        network = fit_network(np.stack(rows["features"].to_list()), rows["label"].to_numpy())
    else:
        network = fit_network(np.zeros((1, 2 * DIMENSIONS)), np.ones(1))

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(network.scores(pooled(column, vectors)))

    return score


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels; the fourth quarter is held out."""
    documents = spark.read.parquet(table_file(tables_dir, "documents"))
    labels = spark.read.parquet(table_file(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = quality_scorer(documents, labels.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
