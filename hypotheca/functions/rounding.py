"""Rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int = 0) -> Column:
    """Round half away from zero as if the arithmetic had been exact.

    The double is first fixed to ten decimals, which absorbs the binary
    error of products such as 0.0013 * 0.2 * 28250 (7.344999...), and then
    rounded: 7.345 gives 7.35.
    """
    return F.round(col.cast("decimal(38,10)"), digits).cast("double")
