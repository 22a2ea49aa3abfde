"""Running the DuckDB statements and comparing their rows with Spark's."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["feed_records", "watchlist", "group_offsets", "landed_frames", "adhoc_records"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


class Approx(float):
    """A float compared within a relative 1e-9, as sums in another order may differ in the last bits."""


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def _exact_part(row: tuple) -> tuple:
    return tuple("~" if isinstance(x, Approx) else x for x in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, Approx) or isinstance(y, Approx):
            if x is None or y is None or not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, tables_dir: str, sql: str) -> tuple[list, list]:
    """Rows only Spark returned and rows only DuckDB returned; floats match within 1e-9 relative."""
    cols, drows = duck_rows(tables_dir, sql)
    got = [tuple(norm(x) for x in r) for r in spark_df.select(*cols).collect()]
    exp = [tuple(norm(x) for x in r) for r in drows]
    groups: dict[tuple, list] = collections.defaultdict(list)
    for row in exp:
        groups[_exact_part(row)].append(row)
    extra = []
    for row in got:
        bucket = groups.get(_exact_part(row), [])
        for i, cand in enumerate(bucket):
            if _close(row, cand):
                bucket.pop(i)
                break
        else:
            extra.append(row)
    missing = [r for bucket in groups.values() for r in bucket]
    return extra, missing
