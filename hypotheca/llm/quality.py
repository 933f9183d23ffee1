"""Document quality from random-indexing word vectors and a small neural network.

Random indexing: every word has a fixed sparse random index vector, and its word
vector is the sum of the index vectors of its neighbours over the whole corpus.
Tasks sum what they read and the sums are added per word, so the corpus is read
once. Words are hashed to ``WORDS`` places, which bounds the table whatever the
vocabulary. A document is the mean of its words' vectors, and a two-layer network
with a temperature-calibrated output gives the probability that it is good.

The network is fitted in numpy on at most ``TRAINING_ROWS`` labelled documents;
word vectors cover all documents. Labels, language, source and identifier are
never inputs of a score.

Words are runs of letters, runs of digits and runs of signs, with their case, so
shouting, markup residue and tables show in the mean as much as vocabulary does.

Defined results for odd input: a null text is empty; a text without words has
the zero vector and is scored like any other; labels that are null are ignored
and without labels of both kinds every score is the share of good labels (1 if
there are none); an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.tables import read_table

TRAINING_ROWS = 20_000
HELD_OUT_OF = 5  # documents whose identifier's CRC-32 is divisible by this are never learned from
ACCEPTED = 0.3
WORDS = 1 << 14
SIZE = 64
NONZERO = 2  # entries of an index vector that are not zero
WINDOW = 2  # neighbours on either side
HIDDEN = 32
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class _Places(dict):
    """Place of every word seen by this worker, forgotten when there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        place = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORDS
        return place


_places = _Places()


def word_places(text: str | None) -> np.ndarray:
    words = TOKEN.findall(text or "")
    return np.fromiter(map(_places.__getitem__, words), np.int64, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries, per word place."""
    rng = np.random.default_rng(11)
    return rng.integers(0, SIZE, (WORDS, NONZERO)), rng.choice([-1.0, 1.0], (WORDS, NONZERO))


def _sum_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """This task's part of every word's vector."""
    at, sign = index_vectors()
    total = np.zeros(WORDS * SIZE)
    for batch in batches:
        for text in batch["text"]:
            words = word_places(text)
            for step in range(1, WINDOW + 1):
                for word, near in ((words[:-step], words[step:]), (words[step:], words[:-step])):
                    for entry in range(NONZERO):
                        np.add.at(total, word * SIZE + at[near, entry], sign[near, entry])
    total = total.reshape(WORDS, SIZE)
    used = np.flatnonzero(total.any(axis=1))
    if len(used):
        yield pd.DataFrame({"word": used, "vector": list(total[used])})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((WORDS, SIZE))
    for batch in batches:
        if len(batch):
            np.add.at(total, batch["word"].to_numpy(), np.stack(batch["vector"]))
    used = np.flatnonzero(total.any(axis=1))
    if len(used):
        yield pd.DataFrame({"word": used, "vector": list(total[used])})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit-length vector per word place, from all documents."""
    schema = "word bigint, vector array<double>"
    sums = docs.select("text").mapInPandas(_sum_neighbours, schema).repartition("word").mapInPandas(_add_up, schema)
    vectors = np.zeros((WORDS, SIZE), np.float32)
    for row in sums.toLocalIterator():  # at most WORDS rows
        vectors[row["word"]] = row["vector"]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector per text."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for i, text in enumerate(texts):
        places = word_places(text)
        if len(places):
            used, times = np.unique(places, return_counts=True) if len(places) > 200 else (places, np.ones(len(places)))
            out[i] = times.astype(np.float32) @ vectors[used] / len(places)
    return out


@dataclass
class Network:
    """Two layers; ``scale`` and ``centre`` standardise the inputs."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x).astype(float) / self.temperature, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, batch: int = 128) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    if len(set(y.tolist())) < 2:
        share = float(y.mean()) if len(y) else 1.0
        constant = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return Network(np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), constant])
    held, used = order[: len(x) // 5], order[len(x) // 5:]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, [
        rng.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())])
    z = (x - net.centre) / net.scale
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(used), -(-len(used) // batch)):
            w1, b1, w2, b2 = net.weights
            hidden = np.tanh(z[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden ** 2)
            gradients = [z[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                move = first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
                net.weights[i] = net.weights[i] - 0.003 * move
    if len(held):
        logits, sign = net.logits(x[held]), 2 * y[held] - 1
        tried = np.geomspace(0.25, 8, 41)
        net.temperature = float(min(tried, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return net


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame):
    """Fit on ``docs`` and ``labels`` (``doc_id``, ``quality``); a function from a text column to its score."""
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs))
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
              .select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"quality": batch["quality"], "x": list(pooled(batch["text"], vectors.value))})

    # The sample has at most TRAINING_ROWS rows, so every task can hold it.
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    known = known.mapInPandas(features, "quality int, x array<float>").toPandas()
    x = np.stack(known["x"]) if len(known) else np.zeros((0, SIZE), np.float32)
    order = np.lexsort((*x.T, known["quality"]))  # the same network whatever the order of arrival
    net = fit(x[order], known["quality"].to_numpy(float)[order])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(net.scores(pooled(texts, vectors.value)), dtype=float)

    return score


def keep_good(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents scored at ``accepted`` or more, all columns as they came."""
    return docs.where(quality_score(docs, labels)(docs["text"]) >= accepted)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", score(docs["text"]).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
