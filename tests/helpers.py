import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of(records):
    return [tuple(norm(x) for x in r) for r in records]


def same_rows(expected, got, ordered: bool) -> bool:
    e, g = rows_of(expected), rows_of(got)
    if not ordered:
        e, g = sorted(e, key=repr), sorted(g, key=repr)
    return e == g
