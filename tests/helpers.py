"""Shared helpers for comparing result rows (floats within a relative tolerance)."""

import datetime
import json
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str) and v[:1] == "{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = f"{x:.6g}"
        out.append((x is None, str(x)))
    return tuple(out)


def rows(records):
    return Rows(sorted((tuple(norm(x) for x in r) for r in records), key=_sort_key))


def collect(df):
    return rows([tuple(r) for r in df.collect()])


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


class Rows(list):
    """A sorted row list whose equality tolerates float rounding."""

    def __eq__(self, other):
        return len(self) == len(other) and all(_close(a, b) for a, b in zip(self, other))

    __hash__ = None
