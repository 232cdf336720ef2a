"""Comparing tables in tests."""


def rows_of(df, *cols):
    """Sorted tuples of a DataFrame (order-free comparison)."""
    data = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))
