"""Order-insensitive comparison of Spark results with DuckDB results."""

from collections import Counter
from decimal import Decimal


def normalize(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return list(rel.columns), [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def assert_same_rows(df, con, sql):
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns, (df.columns, columns)
    actual = spark_rows(df)
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
    return actual
