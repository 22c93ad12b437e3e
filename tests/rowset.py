"""Order-free comparison of DataFrame results."""

from __future__ import annotations


def rows(df, digits: int = 9):
    """Rows as a sorted list of tuples, floats rounded, for order-free comparison."""
    out = []
    for r in df.collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
