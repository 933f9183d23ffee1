"""Row-set comparison of a Spark result with a reference SQL result."""

import datetime as dt
import decimal
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, cols, digits=6):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    out = []
    for r in got:
        vals = []
        for i in idx:
            v = r[i]
            if isinstance(v, (dt.date,)) and not isinstance(v, dt.datetime):
                vals.append(v)
            else:
                vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return sorted(out, key=_key)


def assert_same_rows(df, con, sql, digits=6, rel_tol=1e-9):
    cols, left = rows_of_spark(df, digits)
    right = rows_of_sql(con, sql, cols, digits)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=10 ** -digits * 2), (c, a, b)
            else:
                assert x == y, (c, a, b)
