"""Helpers shared by the tests."""


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted(
        (tuple(r[c] for c in columns) for r in df.collect()),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
