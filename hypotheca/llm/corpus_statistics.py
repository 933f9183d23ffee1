"""What each stage of corpus preparation leaves of every source and language.

Every table is reduced to one row per source and language before anything moves,
so a source that holds much of the corpus costs no more than a small one.

Defined results for odd input: a null source or language is a value of its own; a
null text has no tokens; a share of nothing is null; an empty corpus gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_shares(stages: dict[str, DataFrame]) -> DataFrame:
    """Documents and tokens per stage, source and language, with their shares of the first stage's.

    ``stages`` holds the documents left after each stage by its name, in order, with their
    ``source``, ``lang`` and number of ``tokens``. A pair that a stage empties shows 0."""
    totals = [docs.groupBy("source", "lang").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))
              .withColumn("stage", F.lit(stage)) for stage, docs in stages.items()]
    nothing = F.lit(0).cast("bigint")
    begun = totals[0].select("source", "lang", F.explode(F.array(*map(F.lit, stages))).alias("stage"), nothing.alias("documents"),
                             nothing.alias("tokens"), F.col("documents").alias("all_documents"), F.col("tokens").alias("all_tokens"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [begun, *totals])
    sums = rows.groupBy("stage", "source", "lang").agg(*[F.sum(c).alias(c) for c in ("documents", "tokens", "all_documents", "all_tokens")])
    return sums.select("stage", "source", "lang", "documents", "tokens",
                       F.try_divide("documents", "all_documents").alias("kept_documents"),
                       F.try_divide("tokens", "all_tokens").alias("kept_tokens"))
