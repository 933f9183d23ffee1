"""Benchmark decontamination: short test items found inside long documents.

A document is contaminated by a test item when it holds at least
``CONTAINMENT`` of the item's distinct five-word shingles. Comparing whole
documents would hide a short item in a long text, so the search is for
containment, with a MinHash signature of the item only: its shingles with the
smallest hashes. Items are partitioned by size (powers of two); in a partition
of items with at most n shingles the signature has as many hashes as may be
missing at the threshold, plus one. A document that contains the item thus holds
at least one hash of the signature, however long the document is, so the search
misses nothing. Every pair found is then verified by counting the item's
shingles in the document.

Words are runs of letters and digits in lower case, so punctuation and case do
not hide an item. Defined results for odd input: a text of fewer than five words
is one shingle, its whole word sequence; texts without words (null or empty)
match nothing; repeated test items are searched once; documents are identified
by identifier and text, so null or repeated identifiers do not mix documents;
an empty table gives an empty result; other columns are ignored or, in
``decontaminate``, kept as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", -1), lambda w: w != "")


def _starts(words: Column) -> Column:
    """Positions (from 0) at which shingles begin; none without words."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), last))


def shingles_of(words: Column) -> Column:
    """Distinct shingles as text."""
    return F.array_distinct(F.transform(_starts(words), lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " ")))


def _signature_size(shingles: Column) -> Column:
    """Hashes in the signatures of the item's size partition: the most shingles
    that a contained item of that partition can lack, plus one."""
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size(shingles))) + 1) - 1
    return (F.floor(largest * (1 - CONTAINMENT) + 1e-9) + 1).cast("int")


def _hash_at(words: Column, i: Column) -> Column:
    """Hash of the shingle that begins at position ``i``."""
    return F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])


def _items(benchmark: DataFrame) -> DataFrame:
    items = (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
             .withColumn("shingles", shingles_of(F.col("words"))))
    hashes = F.array_sort(F.array_distinct(F.transform(_starts(F.col("words")), lambda i: _hash_at(F.col("words"), i))))
    return items.select(F.xxhash64("item_id", "words").alias("item_key"), "item_id", "shingles",
                        F.slice(hashes, 1, _signature_size(F.col("shingles"))).alias("signature"))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text_hash", F.xxhash64("text"))


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every document and test item
    at or over the threshold, with ``_text_hash`` of the document."""
    docs = _identified(docs.select("doc_id", "text"))
    # Stored first, so that Spark knows the tables' sizes and broadcasts only small ones.
    items = materialize(_items(benchmark), "benchmark_items")
    signatures = materialize(items.select("item_key", F.explode("signature").alias("hash")), "benchmark_signatures")
    words = docs.select("doc_id", "_text_hash", words_of(F.col("text")).alias("words"))
    hashes = (words.select("doc_id", "_text_hash", "words", F.explode(_starts(F.col("words"))).alias("i"))
              .select("doc_id", "_text_hash", _hash_at(F.col("words"), F.col("i")).alias("hash")))
    found = materialize(hashes.join(signatures, "hash").select("doc_id", "_text_hash", "item_key").distinct(),
                        "contamination_candidates")
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["_text_hash"].eqNullSafe(found["_text_hash"]))
    pairs = docs.join(found, same).select(
        docs["doc_id"], docs["_text_hash"], words_of(docs["text"]).alias("words"), "item_key").join(items, "item_key")
    shared = F.size(F.array_intersect("shingles", shingles_of(F.col("words"))))
    return (pairs.select("doc_id", "item_id", (shared / F.size("shingles")).alias("containment"), "_text_hash")
            .where(F.col("containment") >= CONTAINMENT))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, all columns as they came."""
    found = contaminated_pairs(docs, benchmark)
    found = materialize(found.select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).distinct(),
                        "contaminated_documents")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(found["_hash"])
    return docs.join(found, same, "left_anti")


def benchmark_contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that contains a stored benchmark item, with the item."""
    pairs = contaminated_pairs(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return pairs.select("doc_id", "item_id", "containment")
