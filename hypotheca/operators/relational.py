"""Row picking, snapshots, as-of lookups and group totals.

Row picking is a ranked window per key that the optimizer reduces to a
per-partition top-1 before the shuffle; group totals are aggregates joined
back. No function here uses an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL sorts lowest), ties
    broken by the whole row so the result is deterministic.

    Written as ``row_number() = 1``, which the optimizer turns into a
    per-partition top-1 before the shuffle (a map-side reduction) and a
    final top-1 after it; the sort stays in generated code.
    """
    rest = [c for c in df.columns if c not in keys]
    order_desc = [o.desc_nulls_last() for o in order] + [F.col(c).desc_nulls_last() for c in rest]
    return _ranked_first(df, keys, order_desc)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending; NULL sorts first, so
    callers place NULLs explicitly), ties broken by the whole row."""
    rest = [c for c in df.columns if c not in keys]
    order_asc = [o.asc_nulls_first() for o in order] + [F.col(c).asc_nulls_first() for c in rest]
    return _ranked_first(df, keys, order_asc)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "etl_updated") -> DataFrame:
    """The row with the latest ``ts`` per key; identical copies count once."""
    return greatest_per_key(df, keys, [F.col(ts)])


def table_latest(df: DataFrame, ts: str = "etl_updated") -> DataFrame:
    """Rows of the table-wide latest load: every row whose ``ts`` equals the
    greatest ``ts`` of the table (not the latest per key)."""
    latest = df.agg(F.max(ts).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(ts) == F.col("_latest"), "inner").drop("_latest")


def with_group_totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], rows: Column | None = None) -> DataFrame:
    """Attach per-group aggregates to every row of the group, or only to the ``rows``
    wanted; the aggregates span the whole group either way.

    An aggregate then an equi-join back, rather than a window: the aggregate
    combines map-side, and a hot group's rows can be spread over tasks in the
    join, where a window would hold the whole group in one. Adaptive execution
    only splits a join between two shuffles, so a mark made from the keys is a join
    key too: the totals, partitioned by the keys alone, get a shuffle of their own.
    The mark is nearly always false, so it takes next to no room in the shuffles.
    """
    mark = F.xxhash64(*keys) == 0
    if rows is None:
        totals = df.groupBy(*keys).agg(*aggs)
    else:
        totals = df.groupBy(*keys).agg(*aggs, F.bool_or(rows).alias("_wanted")).where("_wanted").drop("_wanted")
        df = df.where(rows)
    totals = totals.withColumn("_keys_mark", mark)
    return df.withColumn("_keys_mark", mark).join(totals, [*keys, "_keys_mark"], "left").drop("_keys_mark")


def as_of(points: DataFrame, events: DataFrame, key: str, at: str, event_at: str, values: Sequence[str]) -> DataFrame:
    """``points`` with the latest event of their ``key`` on or before ``at``, as the
    struct ``event`` of ``event_at`` and ``values`` (NULL if there is none); of
    events on one day, the greatest by ``values`` in their order.

    Points and events are sorted together per key and the last event is carried
    forward in one pass: no inequality join, and no copy of an event per point.
    """
    dated = events.where(F.col(event_at).isNotNull()).select(
        key, F.col(event_at).alias(at), F.struct(event_at, *values).alias("event"), F.lit(False).alias("_point"))
    so_far = (Window.partitionBy(key).orderBy(at, "_point", "event")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = points.withColumn("_point", F.lit(True)).unionByName(dated, allowMissingColumns=True)
    return both.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("_point").drop("_point")
