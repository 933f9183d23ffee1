"""Removing lines that repeat across documents, with levelled sorted runs.

A line's key is the line stripped of white space at both ends with A-Z in lower
case. A key of at least ten characters stays only in the first document that
holds it; every other document loses its lines with that key. Shorter lines
always stay.

What earlier documents hold is kept as sorted runs of (key hash, first
document), bucketed by hash. Documents come in batches by ascending identifier:
each batch's keys are merge-anti-joined with the runs, bucket by bucket without
moving the runs again, and what is new becomes a run of level 0. When a level
has ``FAN_OUT`` runs they are merged into one run of the next level, so a key is
rewritten a logarithmic number of times and few runs are read per batch.

Keys are compared by two independent 64-bit hashes. Defined results for odd
input: a null text is one empty line; rows with a null identifier lose no lines
and own none; rows that repeat an identifier are the same document, but each text
loses its own lines; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

STRIPPED = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_KEY = 10
BATCHES = 4
FAN_OUT = 3
KEY = ["hash_a", "hash_b"]


def line_key(line: Column) -> Column:
    """The line as it is compared; ``lower`` is the quick way where all is ASCII."""
    bare = F.btrim(line, F.lit(STRIPPED))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


@dataclass
class SortedRuns:
    """Runs of (key hash, owner), each a table bucketed and sorted by hash."""

    spark: SparkSession
    buckets: int
    folder: str
    levels: list[list[str]] = field(default_factory=list)

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def add(self, keys: DataFrame) -> None:
        """Add the keys (unique, with their ``owner``) that no run holds yet."""
        for run in (r for level in self.levels for r in level):
            keys = keys.join(self.spark.table(run).hint("merge"), KEY, "left_anti")
        self._place(self._write(keys), 0)

    def _place(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= FAN_OUT:
            merged = reduce(DataFrame.unionByName, map(self.spark.table, self.levels[level]))
            self.levels[level] = []
            self._place(self._write(merged), level + 1)

    def owners(self) -> DataFrame:
        """Every key with its first document, read as plain files so that a
        join can split the keys that very many documents hold."""
        return self.spark.read.schema("hash_a bigint, hash_b bigint, owner bigint").parquet(
            *[f"{self.folder}/{run}" for level in self.levels for run in level])


def _batch_bounds(keyed: DataFrame) -> list[int]:
    """Identifiers that cut the documents into ``BATCHES`` parts of like size."""
    shares = [i / BATCHES for i in range(1, BATCHES)]
    bounds = keyed.agg(F.percentile_approx("doc_id", shares).alias("b")).first()["b"]
    return sorted(set(bounds or []))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions (from 0, ascending) of the lines that each document's text, told by its hash, loses."""
    spark = docs.sparkSession
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
    keyed = (lines.select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= SHORTEST_KEY)
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")))
    keyed = materialize(keyed, "line_keys")
    runs = SortedRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), new_work_dir(spark, "line_runs"))
    bounds = _batch_bounds(keyed)
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = keyed if low is None else keyed.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        runs.add(batch.groupBy(*KEY).agg(F.min("doc_id").alias("owner")))
    dropped = keyed.join(runs.owners(), KEY).where(F.col("doc_id") != F.col("owner"))
    return dropped.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending positions ``dropped``, as the slices between them."""
    def between(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), between))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Every document with its remaining text: ``doc_id``, ``n_lines`` (before),
    ``n_dropped`` and ``kept_text``."""
    docs = docs.select("doc_id", "text")
    joined = docs.withColumn("text_hash", F.xxhash64("text")).join(repeated_lines(docs), ["doc_id", "text_hash"], "left").withColumn("lines", lines_of(F.col("text")))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(without_positions(F.col("lines"), F.col("dropped")), "\n"))
    return joined.select("doc_id", F.size("lines").cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
                         kept.alias("kept_text"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line deduplication of every stored document, with a digest of what is kept."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
