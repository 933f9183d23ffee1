"""Quality rules on text statistics, with an isolation forest for what fixed limits miss.

Two fixed rules reject texts that are too short or repeat themselves. An isolation
forest judges the rest: trees split the statistics at random places, and a document
that a few splits set apart from the others is unusual. Each tree grows from a few random
documents, as the method asks, drawn from all labelled ones. The limit on the score is
set on all labelled documents: it is the one that tells poor from good documents best
while it rejects no more than ``GOOD_REJECTED`` of the good ones. Every document is
measured once, by its whole text, and the statistics are stored for the steps after.

Words are runs of characters other than ASCII white space.

Defined results for odd input: a null text is empty and has no words; labels that are
null are ignored, and a document labelled both good and poor counts as poor; without
labels of both kinds only the fixed rules reject; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
GOOD_REJECTED = 0.01
TREES = 200
TREE_ROWS = 256
SCORE_STEPS = 10_000  # scores count in steps, so that those of any number of documents fit a short table
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
LETTERS = re.compile(r"[^\W\d_]+")
CAPITALS = re.compile("[A-ZÀ-ÖØ-Þ]")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any run of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    places: dict[bytes, int] = {}
    ids = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-2] * len(places) + ids[1:-1], return_inverse=True)[1]
    _, run, times = np.unique(pairs * len(places) + ids[2:], return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[run] > 1)
    inside = np.zeros(len(words), bool)
    for step in range(3):
        inside[twice + step] = True
    return int(inside.sum())


def statistics(text: str | None) -> list[float]:
    """The five counts, then the shares and averages that the forest looks at."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, chars = len(words), len(text) - sum(map(data.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    symbols, again, repeated = sum(map(data.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    letters = sum(map(len, LETTERS.findall(text)))
    capitals = len(CAPITALS.findall(text))
    ends = sum(map(data.count, b".!?"))
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    return [n, chars, symbols, again, repeated, np.log1p(n), chars * per_word, symbols * per_char, again / max(len(lines), 1),
            repeated * per_word, letters * per_char, capitals * per_char, ends * per_word, len(set(words)) / max(n, 1) ** 0.8,
            n / max(len(lines), 1)]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts], float).reshape(len(texts), -1)


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree sets a row apart from ``rows`` - 1 others."""
    n = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class Forest:
    """Trees as arrays: node ``i`` splits ``feature`` at ``value`` into nodes ``2i + 1`` and ``2i + 2``;
    a leaf has feature -1 and in ``value`` its path length."""

    feature: np.ndarray
    value: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Near 1 for rows that are set apart early, 0.5 and below for usual ones."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(x), int)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                split = feature[node]
                node = np.where(split < 0, node, 2 * node + 1 + (x[rows, split] >= value[node]))
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def grow(x: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS) -> Forest:
    """Each tree from its own random rows, split at random until rows are alone or the tree is as deep as is usual."""
    rng = np.random.default_rng(3)
    size = min(tree_rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    feature, value = np.full((trees, 2 ** (depth + 1) - 1), -1), np.zeros((trees, 2 ** (depth + 1) - 1))
    for t in range(trees):
        todo = [(0, 0, x[rng.choice(len(x), size, replace=False)])]
        while todo:
            node, level, rows = todo.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                value[t, node] = level + _usual_depth(np.array(len(rows)))
                continue
            f = rng.choice(varied)
            at = rng.uniform(low[f], high[f])
            right = rows[:, f] >= at
            if right.all():  # the place drawn is the smallest value itself
                at = high[f]
                right = rows[:, f] >= at
            feature[t, node], value[t, node] = f, at
            todo += [(2 * node + 1, level + 1, rows[~right]), (2 * node + 2, level + 1, rows[right])]
    return Forest(feature, value, max(float(_usual_depth(np.array(size))), 1.0))


def calibrated_limit(scores: np.ndarray, good: np.ndarray, good_rejected: float = GOOD_REJECTED,
                     documents: np.ndarray | None = None) -> float:
    """The score from which documents are rejected: of the limits that reject at most
    ``good_rejected`` of the good ones, that which tells both kinds apart best.
    ``documents`` says how many each entry stands for (default: one)."""
    if good.all() or not good.any():
        return np.inf
    order = np.argsort(-scores, kind="stable")
    scores, good, times = scores[order], good[order], np.ones(len(scores)) if documents is None else documents[order]
    lost, caught = np.cumsum(good * times) / (good * times).sum(), np.cumsum(~good * times) / (~good * times).sum()
    whole = np.r_[scores[1:] < scores[:-1], True] & (lost <= good_rejected)
    if not whole.any():
        return np.inf
    best = np.flatnonzero(whole)[np.argmax((caught - lost)[whole])]
    return float(scores[best]) if caught[best] > lost[best] else np.inf


def measured(docs: DataFrame) -> DataFrame:
    """Per document: its counts, and in ``x`` what the forest looks at."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = _table(batch["text"])
            out = pd.DataFrame(table[:, :len(COUNTS)].astype("int64"), columns=COUNTS)
            yield out.assign(doc_id=batch["doc_id"], x=list(table[:, len(COUNTS):]))

    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, f"doc_id string, {counts}, x array<double>")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def _steps(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * SCORE_STEPS)


def fit(table: DataFrame, labels: DataFrame) -> tuple[Forest | None, float]:
    """Forest and limit, in steps of its score, from all labelled documents.

    ``table`` has the documents as ``measured``, ``labels`` their ``doc_id`` and ``quality``."""
    quality = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = materialize(table.select("doc_id", "x").join(quality, "doc_id"), "labelled_documents")
    rows = known.count()
    if not rows:
        return None, np.inf
    # Random rows for all trees; their number does not grow with that of the documents.
    share = min(1.0, TREES * TREE_ROWS / rows)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 31)) <= int(share * 2 ** 31)).select("x").toPandas()
    if drawn.empty:
        return None, np.inf
    x = np.stack(drawn["x"])
    forest = grow(x[np.lexsort(x.T)])  # the same forest whatever the order of arrival

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"step": _steps(forest.scores(np.stack(batch["x"]))), "good": batch["quality"] > 0})

    steps = (known.select("quality", "x").mapInPandas(score, "step double, good boolean").groupBy("step", "good")
             .agg(F.count(F.lit(1)).alias("documents")).toPandas())
    return forest, calibrated_limit(steps["step"].to_numpy(), steps["good"].to_numpy(bool), documents=steps["documents"].to_numpy())


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed`` by the fixed rules, ``unusual`` (the forest's score) and ``kept``."""
    table = materialize(measured(docs), "text_statistics")
    forest, limit = fit(table, labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = forest.scores(np.stack(batch["x"])) if forest and len(batch) else np.zeros(len(batch))
            failed = (batch["n_words"] < LEAST_WORDS) | (100 * batch["n_repeat_words"] > MOST_REPEATED * batch["n_words"])
            yield batch[["doc_id", *COUNTS]].assign(base_failed=failed, unusual=score, kept=~failed & (_steps(score) < limit))

    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return (table.withColumn("doc_id", F.col("doc_id").cast("string"))
            .mapInPandas(run, f"doc_id string, {counts}, base_failed boolean, kept boolean, unusual double")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def text_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored document."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
