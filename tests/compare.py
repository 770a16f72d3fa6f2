"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def _norm(v, json_cols=False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("v", v)


def spark_rows(df, json_cols=()):
    cols = df.columns
    return [tuple(_norm(json.loads(r[c]) if c in json_cols else r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, json_cols=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(json.loads(v) if n in json_cols and v is not None else v) for n, v in zip(names, row))
                   for row in cur.fetchall()]


def assert_same(df, con, sql, json_cols=()):
    names, expected = duck_rows(con, sql, json_cols)
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = spark_rows(df, json_cols)
    cg, ce = Counter(got), Counter(expected)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}"
