"""Comparing result tables as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype.kind == "f":
            out[c] = s.round(6)
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = _normalize(got), _normalize(want)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in keys:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=1e-6, equal_nan=True)
        else:
            ok = (x.astype(object).where(x.notna(), None).values == y.astype(object).where(y.notna(), None).values)
            ok = ok | (x.isna().values & y.isna().values)
        assert np.all(ok), f"column {c}: {int((~np.asarray(ok)).sum())} rows differ"
