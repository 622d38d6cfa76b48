"""Frame comparison for Spark results against reference SQL results."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-6,
                abs_: float = 1e-9, columns: list[str] | None = None):
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    g = sorted(rows_of(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in keys))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for gr, er in zip(g, e):
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel, abs_):
                bad.append((c, gr, er))
                break
        if len(bad) > 5:
            break
    assert not bad, "mismatches:\n" + "\n".join(f"{c}: got {a}\n   want {b}" for c, a, b in bad)
