"""Delivery month and pool read from ESMA source file names.

Two naming schemes exist. Book B files start ``ANNEX2_`` and carry the pool at
characters 38-40 and ``YYYY_MM`` at 42-48; book A files start with ``YYYYMM``
and carry the pool at characters 18-20. Characters count from 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_book(col) -> Column:
    n = _name(col)
    return (F.when(n.startswith("ANNEX2_"), F.lit("B"))
            .when(n.rlike("^[0-9]{6}"), F.lit("A")))


def file_kind(col) -> Column:
    n = _name(col)
    return (F.when(n.contains("RREL"), F.lit("loans"))
            .when(n.contains("RREC"), F.lit("collateral")))


def file_pool(col) -> Column:
    n = _name(col)
    return (F.when(n.startswith("ANNEX2_"), F.substring(n, 38, 3))
            .when(n.rlike("^[0-9]{6}"), F.substring(n, 18, 3)))


def file_cut_off(col) -> Column:
    """Last day of the delivery month written in the file name."""
    n = _name(col)
    return (F.when(n.startswith("ANNEX2_"), F.last_day(F.try_to_date(F.substring(n, 42, 7), "yyyy_MM")))
            .when(n.rlike("^[0-9]{6}"), F.last_day(F.try_to_date(F.substring(n, 1, 6), "yyyyMM"))))


def with_file_period(df, col: str = "etl_source_file"):
    """Add ``book``, ``pool`` and ``cut_off`` parsed from the source file name."""
    return df.withColumns({"book": file_book(col), "pool": file_pool(col), "cut_off": file_cut_off(col)})
