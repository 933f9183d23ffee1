"""From raw documents to training sequences.

``STAGES`` are applied in order, each to all that the stage before it kept:
documents of poor quality go, then exact duplicates, near duplicates but one of
each group, and documents that contain benchmark items; what is left is packed
into token sequences. Every stage but the last returns the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.llm import corpus_statistics, decontaminate, exact_dedup, packing, quality, simhash_dedup
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.deduplicate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash_dedup.deduplicate(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


# Stages after which the documents are counted, and what the report calls them.
REPORTED = {"quality classifier": "quality", "near dedup": "deduplicated", "decontamination": "decontaminated"}


def statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents and tokens that each stage leaves of every source and language, to spot a
    source that a stage empties. Texts are tokenised once; their token counts pass through the stages."""
    docs = materialize(packing.with_token_counts(read_table(spark, sf_dir, "documents"), tokenizer_path()), "counted_documents")
    left = {"input": docs}
    *filters, (_, pack) = STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        if name in REPORTED:
            left[REPORTED[name]] = docs
    # Numbered for the way through packing, as identifiers may repeat or be missing.
    docs = materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "numbered_documents")
    pieces = pack(spark, docs, sf_dir).groupBy("doc_id").agg((F.sum("length") - 1).alias("tokens"))
    left["packed"] = docs.select("doc_id", "source", "lang").join(pieces, "doc_id")
    return corpus_statistics.kept_shares(left)
