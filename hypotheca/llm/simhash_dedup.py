"""Near-duplicate groups by SimHash, compared around the anchors of a covering code.

A document's fingerprint has 64 bits: bit i is set when it is set in over half
of the XXH64 hashes of the document's word shingles. Fingerprints link at
``max_bits`` or fewer differing bits, and a group is everything reachable over
links.

Distinct fingerprints are compared only where they can be close. Anchors are the
codewords of a covering code: two 23-bit blocks of the fingerprint, each covered
within 3 bits by the binary Golay code; the other 18 bits are free. Two linked
fingerprints have a point halfway between them, at ``max_bits / 2`` bits from
either, and that point lies within the covering radius of an anchor. So each
fingerprint is replicated to every anchor within the covering radius plus half
of the threshold, and every link shows at one anchor at least (about 11 anchors
per fingerprint out of 16.7 million).

At an anchor, small groups are compared pair by pair in numpy; large ones are
matched through the points halfway, which takes time in proportion to the
group. Either way a group hands on a spanning set of links, not all its pairs.

Defined results for odd input: a null text or one without words has fingerprint
zero, linked like any other; rows with a null identifier take the group of
their fingerprint but link no others; an identifier repeated with different texts
names a document each; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.llm.graph import connected_components
from hypotheca.operators.relational import with_group_totals
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK = 23  # bits of the Golay code, which covers every word within RADIUS bits
RADIUS = 3
GOLAY = 0b110001110101  # its generator polynomial
PAIRWISE = 64  # larger groups at an anchor are matched through halfway points
CHUNK = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash. Bytes split and lower-case by ASCII rules only."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(words_per_shingle, len(words)))]
    n, counts = len(shifted[-1]), np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*shifted))
    for start in range(0, n, CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s, _ in zip(shingles, range(CHUNK))),
                             np.dtype(">u8"), min(CHUNK, n - start))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` of every document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                "fp": [fingerprint(t, words_per_shingle) for t in batch["text"]]})
    # Identifiers travel as text, as pandas would turn large ones beside a null into floating point.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInPandas(run, "doc_id string, text_hash bigint, fp bigint").withColumn("doc_id", F.col("doc_id").cast("bigint"))


@cache
def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainders modulo the generator of the low 12 and of the high 11 bits."""
    def remainder(word: int) -> int:
        for bit in range(BLOCK - 1, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word
    return (np.array([remainder(w) for w in range(1 << 12)]), np.array([remainder(w << 12) for w in range(1 << 11)]))


def _syndrome(word: np.ndarray) -> np.ndarray:
    low, high = _syndromes()
    return low[word & 0xFFF] ^ high[word >> 12]


@cache
def _errors(beyond: int) -> np.ndarray:
    """Per syndrome, the error patterns with that syndrome of up to RADIUS bits
    (``beyond`` 0), or of exactly RADIUS + ``beyond`` bits; -1 fills the rows."""
    weights = range(RADIUS + 1) if beyond == 0 else [RADIUS + beyond]
    patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK), w)])
    syndrome = _syndrome(patterns)
    order = np.argsort(syndrome, kind="stable")
    syndrome, patterns = syndrome[order], patterns[order]
    place = np.arange(len(syndrome)) - np.searchsorted(syndrome, syndrome)
    table = np.full((1 << 11, place.max() + 1), -1)
    table[syndrome, place] = patterns
    return table


def near_anchors(fp: np.ndarray, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``fp`` and anchor, for every anchor within the covering radius
    plus ``beyond`` bits (all blocks together)."""
    blocks = [(fp >> shift) & ((1 << BLOCK) - 1) for shift in (0, BLOCK)]
    index, anchors = [], []
    for more_low in range(beyond + 1):
        for more_high in range(beyond + 1 - more_low):
            low, high = (_errors(more)[_syndrome(block)] for more, block in zip((more_low, more_high), blocks))
            i, a, b = np.nonzero((low >= 0)[:, :, None] & (high >= 0)[:, None, :])
            index.append(i)
            anchors.append((blocks[0][i] ^ low[i, a]) | (blocks[1][i] ^ high[i, b]) << BLOCK)
    return np.concatenate(index), np.concatenate(anchors)


def _pairs(anchor: np.ndarray, fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked rows with the same anchor; rows are sorted by anchor."""
    for step in range(1, PAIRWISE):
        left = np.flatnonzero(anchor[step:] == anchor[:-step])
        if not len(left):
            return
        left = left[np.bitwise_count((fp[left] ^ fp[left + step]).view(np.uint64)) <= max_bits]
        yield left, left + step


def _halfway_pairs(fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span one large group: rows that share a point within half of
    ``max_bits`` are chained. Points are dealt into passes that fit in memory."""
    flips = np.array([sum(1 << b for b in bits) for w in range(max_bits // 2 + 1)
                      for bits in combinations(range(64), w)], np.uint64).view(np.int64)
    passes = -(-len(fp) * len(flips) // (1 << 22))
    for part in range(passes):
        points, rows = [], []
        for flip in flips:
            point = fp ^ flip
            mine = np.flatnonzero(point.view(np.uint64) % np.uint64(passes) == part)
            points.append(point[mine])
            rows.append(mine)
        points, rows = np.concatenate(points), np.concatenate(rows)
        order = np.argsort(points, kind="stable")
        points, rows = points[order], rows[order]
        same = np.flatnonzero(points[1:] == points[:-1])
        yield rows[same], rows[same + 1]


def _spanning(node: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Links from each node to the smallest node that it reaches over ``pairs``."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for left, right in pairs:
        for a, b in zip(node[left].tolist(), node[right].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    links = [(x, root(x)) for x in list(parent)]
    return pd.DataFrame([x for x in links if x[0] != x[1]], columns=["a", "b"], dtype="int64")


def _compare(group: pd.DataFrame, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among complete anchors; ``group`` is sorted by anchor."""
    anchor, fp, node = (group[c].to_numpy() for c in ("anchor", "fp", "node"))
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    small = np.repeat(sizes <= PAIRWISE, sizes)
    yield _spanning(node[small], _pairs(anchor[small], fp[small], max_bits))
    for start, size in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        rows = slice(start, start + size)
        yield _spanning(node[rows], _halfway_pairs(fp[rows], max_bits))


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect every group of near fingerprints.

    ``distinct`` has one row per fingerprint: ``fp`` and its ``node``.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the distance to the point halfway")

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp, node = batch["fp"].to_numpy(), batch["node"].to_numpy()
            index, anchor = near_anchors(fp, max_bits // 2)
            yield pd.DataFrame({"anchor": anchor, "fp": fp[index], "node": node[index]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []  # of the last anchor, which may go on in the next batch
        for batch in batches:
            if batch.empty:
                continue
            last = batch["anchor"].iloc[-1]
            cut = int(np.searchsorted(batch["anchor"].to_numpy(), last))
            if cut or rest and rest[-1]["anchor"].iloc[-1] != last:
                yield from _compare(pd.concat([*rest, batch.iloc[:cut]]), max_bits)
                rest = []
            rest.append(batch.iloc[cut:])
        if rest:
            yield from _compare(pd.concat(rest), max_bits)

    near = distinct.select("fp", "node").mapInPandas(replicate, "anchor bigint, fp bigint, node bigint")
    return (near.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fp`` and ``component_id`` (the smallest identifier reachable) of every document."""
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    roots = connected_components(links(distinct.where("node IS NOT NULL"), max_bits))
    groups = materialize(distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id")),
                         "fingerprint_groups")
    return prints.join(groups, "fp").select("doc_id", "text_hash", "fp", "component_id")


def deduplicate(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each group left, all columns as they came: that of the
    smallest identifier (none counts as largest) and, of its texts, the one with the smallest hash."""
    groups = near_duplicate_groups(docs, words_per_shingle, max_bits)
    # Without any identifier, a group is that of one fingerprint.
    groups = groups.withColumns({"_group": F.coalesce("component_id", "fp"), "_nameless": F.col("component_id").isNull()})
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    ranked = with_group_totals(groups, ["_group", "_nameless"], [F.min(rank).alias("_first")])
    dropped = materialize(ranked.where(rank != F.col("_first")).select("doc_id", "text_hash").distinct(), "near_duplicates")
    same = F.col("d.doc_id").eqNullSafe(F.col("x.doc_id")) & (F.xxhash64("d.text") == F.col("x.text_hash"))
    left = docs.alias("d").join(dropped.alias("x"), same, "left_anti")
    # Rows that agree in identifier and text are one document.
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of every stored document, fingerprints as hexadecimal text."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
