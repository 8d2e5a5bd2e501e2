"""Normalizing Spark and DuckDB results into comparable Python values."""

import collections
import datetime as dt
import decimal


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    return v


def spark_rows(df):
    return [norm(r) for r in df.collect()]


def duck_rows(con, sql):
    return [norm(r) for r in con.execute(sql).fetchall()]


def same_bag(a, b):
    return collections.Counter(a) == collections.Counter(b)


def diff(a, b, n=5):
    ca, cb = collections.Counter(a), collections.Counter(b)
    return {"only_spark": list((ca - cb).elements())[:n],
            "only_sql": list((cb - ca).elements())[:n]}
