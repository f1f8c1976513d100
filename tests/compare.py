"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime

import pandas as pd


def _cell(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts.hour or ts.minute or ts.second or ts.microsecond:
            return ts.isoformat()
        return ts.date().isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    a, b = normalized(got), normalized(duck_df)
    assert len(a) == len(b)
    mismatched = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatched, mismatched[:3]
