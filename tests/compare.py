"""Order-insensitive comparison of a Spark result with a DuckDB or pandas result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(rel) -> list[tuple]:
    out = []
    for r in rel.fetchall():
        vals = []
        for v in r:
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same_rows(got: list[tuple], want: list[tuple], rel_tol: float = 1e-9, abs_tol: float = 1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w), f"width {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, float(b), rel_tol=rel_tol, abs_tol=abs_tol), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
