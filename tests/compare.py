"""Comparison helpers: rows as dicts, doubles rounded, keyed or ordered."""

import math
from collections import Counter
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc) if v.tzinfo else v.replace(tzinfo=timezone.utc)
    return v


def spark_rows(df):
    return [{k: norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def model_rows(rows, columns):
    return [{c: norm(r[c]) for c in columns} for r in rows]


def as_multiset(rows):
    return Counter(tuple(sorted(r.items())) for r in rows)


def assert_same_rows(actual, expected):
    a, e = as_multiset(actual), as_multiset(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"missing {len(list((e - a).elements()))}: {missing}\nextra {len(list((a - e).elements()))}: {extra}"


def assert_close_rows(actual, expected, key, tol=1e-9):
    a = {tuple(r[k] for k in key): r for r in actual}
    e = {tuple(r[k] for k in key): r for r in expected}
    assert set(a) == set(e), f"keys differ: {list(set(a) ^ set(e))[:5]}"
    for k, er in e.items():
        ar = a[k]
        for c, ev in er.items():
            av = ar[c]
            if isinstance(ev, float) and isinstance(av, float):
                assert abs(av - ev) <= tol, f"{k} {c}: {av} != {ev}"
            else:
                assert av == ev, f"{k} {c}: {av!r} != {ev!r}"
