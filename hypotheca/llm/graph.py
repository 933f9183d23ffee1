"""Connected components of a link table, by alternating star contractions.

Each round links the neighbours of every node to the smallest node around it,
first the larger neighbours, then the smaller ones. The links end as stars
around each component's smallest node after a logarithmic number of rounds.
Nodes and links stay in Spark tables throughout; each half round is written to
the shared folder, which cuts the lineage and lets joins split hub nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypotheca.sources.sinks import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` (a, b) with a > b, contracted around every node's smallest neighbour."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    centre = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
    centre = materialize(centre, "component_centres")
    joined = around.join(centre, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    moved = moved.select(F.col("b").alias("a"), F.col("centre").alias("b"))
    if not larger:
        moved = moved.unionByName(centre.select("a", F.col("centre").alias("b")))
    return materialize(moved.where(F.col("a") != F.col("b")).distinct(), "component_links")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node
    that is linked and not itself a root. ``links`` has columns ``a``, ``b``."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where(F.col("a") != F.col("b")).distinct(), "component_links")
    state = None
    while state != (state := _state(links)):
        links = _star(_star(links, larger=True), larger=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
