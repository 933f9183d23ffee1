"""Hard negatives for contrastive training, found with spanning-tree bounds.

For every anchor, its positives are the best-scoring other rows of its label. The
hard negatives of a positive are the best-scoring rows of other labels whose score
lies within a window below the positive's. Scores are integer inner products of
vectors scaled by ``SCALE`` and rounded down, so results do not depend on the order
of additions; ties go to the smaller identifier.

All anchors are compared with all rows, in blocks: a task gets one block of anchors
and one block of rows, both of bounded size, and returns its best few per anchor,
which Spark merges. Within a task the anchors form a minimum spanning tree. The score
of a row at an anchor differs from that at its parent by at most the length of the
tree's edge times the row's norm, so the parent's scores bound the child's, and only
rows whose bounds overlap the wanted window are scored again.

Defined results for odd input: rows without identifier, label or vector, or with a
null or non-finite component, take no part, nor do vectors whose scaled squared norm
reaches 2^62, as their scores would not fit a long; a repeated identifier counts once,
with the smallest label and vector; a shorter vector ends in zeros; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize

SCALE = 256
ANCHOR_EVERY = 50
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)  # a negative's score in percent of the positive's
ANCHORS_PER_BLOCK = 2048
ROWS_PER_BLOCK = 8192


def scaled_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the scaled integer ``vector`` of the rows that take part."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(1 << 54)))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", "label", vector.alias("vector")).where(norm < float(1 << 62))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _products(rows: np.ndarray, vector: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products; in floating point, which is faster, where that is exact too."""
    if longest < 1 << 52:
        return (rows.astype(np.float64) @ vector.astype(np.float64)).astype(np.int64)
    return rows @ vector


def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Minimum spanning tree from the first point: children, and length of the edge to the parent."""
    n, floats = len(points), points.astype(np.float64)
    parent, length, near = np.zeros(n, int), np.full(n, np.inf), np.full(n, np.inf)
    left, at = np.ones(n, bool), 0
    children: list[list[int]] = [[] for _ in range(n)]
    for _ in range(n - 1):
        left[at] = False
        distance = np.sqrt(((floats - floats[at]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(left, near, np.inf)))
        length[at] = near[at]
        children[parent[at]].append(at)
    return children, length


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor, the positions of the rows that ``wanted`` picks by their
    bounds (anchor, low, high), with their scores.

    An anchor's bounds are let go with its last child, and the child with the most
    anchors below it comes last, so few bounds are held at any time.
    """
    children, length = spanning_tree(anchors)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    longest = float(norms.max()) * float(np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)).max())
    order, below = [0], np.ones(len(anchors), int)
    for a in order:
        order.extend(children[a])
    for a in reversed(order):
        children[a].sort(key=lambda c: below[c])
        below[a] += sum(below[c] for c in children[a])
    todo = [(0, np.full(len(rows), -np.inf), np.full(len(rows), np.inf))]
    while todo:
        a, low, high = todo.pop()
        if np.isfinite(length[a]):
            reach = length[a] * norms * (1 + 1e-9) + 1 + longest * 1e-12
            low, high = low - reach, high + reach
        picked = np.flatnonzero(wanted(a, low, high))
        scores = _products(rows[picked], anchors[a], longest)
        low[picked] = high[picked] = scores
        yield a, picked, scores
        todo.extend((c, low, high) for c in reversed(children[a]))


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` greatest scores, ties by smaller id, in order."""
    if len(scores) > count:
        few = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return few[np.lexsort((ids[few], -scores[few]))][:count]
    return np.lexsort((ids, -scores))


def _width(*tables: pd.DataFrame) -> int:
    return max(max(map(len, t["vector"])) for t in tables)


def _positives(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            width = _width(anchors, rows)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == anchor_labels[a]) & (ids != anchor_ids[a])
                floor = np.partition(low[same], -count)[-count] if same.sum() > count else -np.inf
                return same & (high >= floor)

            for a, picked, scores in bounded_scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
                best = _best(scores, ids[picked], count)
                found += [(anchor_ids[a], i, s) for i, s in zip(ids[picked][best], scores[best])]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")
    return run


def _negatives(count: int, window: tuple[int, int]) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            width = _width(anchors, rows)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
            # Windows in whole scores; Python's integers do not overflow.
            spans = [[(p["positive_id"], p["positive_score"], -(-p["positive_score"] * window[0] // 100),
                       p["positive_score"] * window[1] // 100) for p in positives] for positives in anchors["positives"]]

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                least, most = min(s[2] for s in spans[a]), max(s[3] for s in spans[a])
                return (labels != anchor_labels[a]) & (high >= least) & (low <= most)

            for a, picked, scores in bounded_scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width), wanted):
                for positive_id, positive_score, least, most in spans[a]:
                    inside = np.flatnonzero((scores >= least) & (scores <= most))
                    best = inside[_best(scores[inside], ids[picked][inside], count)]
                    found += [(anchor_ids[a], positive_id, positive_score, i, s) for i, s in zip(ids[picked][best], scores[best])]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                            dtype="int64")
    return run


def _top(found: DataFrame, keys: list[str], score: str, ties: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ties)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, is_anchor: Column | None = None, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW, anchors_per_block: int = ANCHORS_PER_BLOCK,
         rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, from
    ``rows`` (``vec_id``, ``embedding``, ``label``); anchors are the rows for which
    ``is_anchor`` holds (default: every 50th identifier)."""
    is_anchor = F.col("vec_id") % ANCHOR_EVERY == 0 if is_anchor is None else is_anchor
    vectors = materialize(scaled_vectors(rows), "scaled_vectors")
    total, chosen = vectors.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = -(-total // rows_per_block) or 1, -(-chosen // anchors_per_block) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # Each block of rows meets each block of anchors in one task.
    against = vectors.withColumn("row_block", block(row_blocks)).withColumn("anchor_block", every(anchor_blocks))

    def search(anchors: DataFrame, run, schema: str) -> DataFrame:
        anchors = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        keys = ["anchor_block", "row_block"]
        return anchors.groupBy(*keys).cogroup(against.groupBy(*keys)).applyInPandas(run, schema)

    anchors = vectors.where(is_anchor)
    near = _top(search(anchors, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"),
                ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = search(materialize(anchors.join(near, "vec_id"), "anchors"), _negatives(negatives, window),
                  "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _top(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
