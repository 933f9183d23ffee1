"""Parsing of delivered text fields into typed columns.

Loan tapes arrive as text with no-data codes (``ND``, ``ND,1`` ... ``ND,6`` in
the ECB layout; ``ND1`` ... ``ND5`` in the ESMA layout). Everything here stays
inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No-data codes of the ECB loan-level layout.
ECB_NO_DATA = ["ND", "ND,1", "ND,2", "ND,3", "ND,4", "ND,5", "ND,6"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_ecb_no_data(col) -> Column:
    return _c(col).isin(ECB_NO_DATA)


def has_letter(col) -> Column:
    """Whether a text has a letter from A to Z. Texts that are the same in either case have
    none, and comparing those takes less time than a pattern."""
    c = _c(col)
    return (F.lower(c) != F.upper(c)) & c.rlike("[A-Za-z]")


def ecb_text(col) -> Column:
    """A text field with ECB no-data codes turned into NULL."""
    c = _c(col)
    return F.when(is_ecb_no_data(c), F.lit(None).cast("string")).otherwise(c)


def ecb_number(col, dtype: str = "double", no_data_value=None) -> Column:
    """A numeric field: no-data codes and any text with a letter give NULL
    (or ``no_data_value``), the rest is cast without raising."""
    c = _c(col)
    # Every no-data code contains a letter, so the letter test covers both.
    fallback = F.lit(no_data_value).cast(dtype) if no_data_value is not None else F.lit(None).cast(dtype)
    return F.when(has_letter(c), fallback).otherwise(c.try_cast(dtype))


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date of a four-digit year, two-digit month and day, or NULL if there is none.
    A cast from ISO text takes a fraction of the time of a date pattern."""
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def day_month_year(col) -> Column:
    """``DD-MM-YYYY`` with '.', '-' or '/' as separator, to a date; else NULL."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^[0-9]{2}[./-][0-9]{2}[./-][0-9]{4}\z"), _date(c.substr(7, 4), c.substr(4, 2), c.substr(1, 2)))


def year_month_start(col) -> Column:
    """``YYYY-MM`` to the first day of that month; else NULL."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}\z"), _date(c.substr(1, 4), c.substr(6, 2), F.lit("01")))


def ecb_date(col, style: str) -> Column:
    c = _c(col)
    parsed = day_month_year(c) if style == "dmy" else year_month_start(c)
    return F.when(~has_letter(c), parsed)


def esma_text(col) -> Column:
    """ESMA text with any value starting ``ND`` turned into NULL."""
    c = _c(col)
    return F.when(c.startswith("ND"), F.lit(None).cast("string")).otherwise(c)


def esma_number(col, dtype: str = "double") -> Column:
    """ESMA numeric text: ``ND...`` codes and unreadable text give NULL."""
    c = _c(col)
    return F.when(~c.startswith("ND"), F.trim(c).try_cast(dtype))


def iso_date(col) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date, else NULL."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), _date(c.substr(1, 4), c.substr(6, 2), c.substr(9, 2)))


def any_esma_date(col) -> Column:
    """An ESMA date in either book's style: ISO or ``DD-MM-YYYY``."""
    return F.coalesce(iso_date(col), day_month_year(col))


def parse_amount(col, scale: int = 2) -> Column:
    """Decimal-comma amount text (``326.700,00``, ``360100,00``, ``-12,5``) to a decimal.

    Thousands dots are dropped, the decimal comma becomes a point, the sign
    is kept; blank or unreadable text gives NULL.
    """
    c = F.trim(_c(col))
    cleaned = F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(c.rlike(r"^[+-]?[0-9.]*[0-9](,[0-9]+)?$"), cleaned.try_cast(f"decimal(18,{scale})"))
