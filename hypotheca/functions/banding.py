"""Threshold ladders and code translation as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column, edges: Sequence[float], labels: Sequence, null_label=None) -> Column:
    """First label whose strict upper edge lies above the value; the last
    label past the final edge; NULL input gives ``null_label``."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = F.when(col.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(col < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def range_labels(edges: Sequence[float]) -> list[str]:
    """Labels ``<a``, ``a-b``, ..., ``>=z`` for a list of edges."""
    def fmt(x):
        return str(int(x)) if float(x).is_integer() else str(x)
    out = [f"<{fmt(edges[0])}"]
    out += [f"{fmt(a)}-{fmt(b)}" for a, b in zip(edges[:-1], edges[1:])]
    out.append(f">={fmt(edges[-1])}")
    return out


def recode(col: Column, mapping: Mapping, dtype: str = "int") -> Column:
    """Translate codes through a fixed table; unlisted values give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col).cast(dtype)
