"""Default run parameters derived from the data itself.

A monthly run defaults to the latest delivered cut-off; ranges default to the
delivered history. Each default is one scalar aggregate, not a row collection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_value(df: DataFrame, col: str):
    return df.agg(F.max(col)).first()[0]


def earliest_value(df: DataFrame, col: str):
    return df.agg(F.min(col)).first()[0]


def month_end(d: dt.date, months: int = 0) -> dt.date:
    """Last day of the month ``months`` after the month of ``d``."""
    y, m = divmod(d.year * 12 + (d.month - 1) + months, 12)
    nxt_y, nxt_m = divmod(y * 12 + m + 1, 12)
    return dt.date(nxt_y, nxt_m + 1, 1) - dt.timedelta(days=1)
