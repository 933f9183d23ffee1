"""Exact deduplication by a distributed sort of the documents' contents.

Two texts are equal when they are identical after every white-space character
is deleted. The rows are dealt over tasks by sampled splitters of the
normalised content (range partitioning), sorted there, and neighbours are
compared in full. Of equal texts the row with the longest original text stays,
then the one with the smallest identifier.

The sort key starts with the first characters and a hash of the content, so
the sampled splitters stay small whatever the texts' length, and documents
that merely share a long opening still spread over tasks. A content that holds
a large share of all rows would land in one task; such contents are found in a
sample, their copies are dealt into many sub-groups, and the sub-groups'
winners meet again by the content's SHA-256. This only changes where rows are
compared, never which rows are compared.

Defined results for odd input: a null text equals an empty one; rows with a
null identifier take part and lose ties; rows repeated with the same
identifier are rows like any other, one of them stays; an empty table gives an
empty result; extra columns of any name are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_SHARE = 0.05  # of the rows, looked through for contents with very many copies
FREQUENT_IN_SAMPLE = 8  # copies in the sample from which a content's rows are split
SPLIT_CONTENTS = 1000  # a content outside the most frequent 1000 holds under a thousandth of the rows
SPLITS = 128


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _frequent(rows: DataFrame) -> list[int]:
    """Content hashes that are frequent in a sample, at most ``SPLIT_CONTENTS``."""
    found = (rows.sample(SAMPLE_SHARE, seed=7).select(F.xxhash64(normalised(F.col("_text"))).alias("hash"))
             .groupBy("hash").count().where(F.col("count") >= FREQUENT_IN_SAMPLE)
             .orderBy(F.desc("count"), "hash").limit(SPLIT_CONTENTS))
    return [r["hash"] for r in found.collect()]


def content_groups(rows: DataFrame) -> DataFrame:
    """Group ``rows`` (``_id``, ``_text``, ``_row``) by content.

    Returns every row with its group's ``keep_id``, ``group_size``, whether it
    is the row that stays (``kept``), and ``text_sha256`` of its normalised
    text.
    """
    frequent = _frequent(rows)
    content = normalised(F.col("_text"))
    keyed = rows.withColumn("_hash", F.xxhash64(content)).withColumn("_head", F.substring(content, 1, 16))
    keys = ["_head", "_hash"]
    if frequent:
        part = F.pmod(F.xxhash64("_id"), F.lit(SPLITS))
        keyed = keyed.withColumn("_split", F.when(F.col("_hash").isin(frequent), part).otherwise(F.lit(-1)))
        keys.append("_split")
    dealt = (keyed.repartitionByRange(*keys).withColumn("_content", content)
             .withColumn("_chars", F.coalesce(F.length("_text"), F.lit(0))))
    equal = (Window.partitionBy(*keys, "_content")
             .orderBy(F.desc("_chars"), F.col("_id").asc_nulls_last()))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grouped = dealt.select(
        "_row", "_id", *keys[2:], "_chars",
        F.row_number().over(equal).alias("_rank"), F.first("_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"), F.sha2("_content", 256).alias("text_sha256"))
    return _joined_splits(grouped) if frequent else grouped.withColumn("kept", F.col("_rank") == 1)


def _joined_splits(grouped: DataFrame) -> DataFrame:
    """Give the sub-groups of split contents one common winner and size."""
    grouped = materialize(grouped, "content_groups")
    winner = F.struct("_chars", F.col("_id").isNotNull(), -F.col("_id"))
    merged = (grouped.where((F.col("_split") >= 0) & (F.col("_rank") == 1)).groupBy("text_sha256")
              .agg(F.max_by(F.struct("keep_id", "_split"), winner).alias("_best"), F.sum("group_size").alias("_size")))
    # At most SPLIT_CONTENTS rows, so every task can hold them.
    joined = grouped.join(F.broadcast(merged), "text_sha256", "left")
    return joined.select(
        "_row", "_id", F.when(F.col("_split") >= 0, F.col("_best.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(F.col("_split") >= 0, F.col("_size")).otherwise(F.col("group_size")).alias("group_size"),
        ((F.col("_rank") == 1) & ((F.col("_split") < 0) | (F.col("_split") == F.col("_best._split")))).alias("kept"),
        "text_sha256")


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the document that stays for it, its group's size,
    whether it stays itself, and the SHA-256 of its normalised text."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.lit(None).cast("int").alias("_row"))
    return content_groups(rows).select(F.col("_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact duplicates, all columns as they came."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    return content_groups(rows).where("kept").select("_row.*")


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate report over every stored document."""
    return duplicate_report(read_table(spark, data_dir, "documents"))
