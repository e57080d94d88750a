"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

SPARK_TO_DUCK = {
    "decimal(38,18)": "DECIMAL(38,18)",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "timestamp_ntz": "TIMESTAMP",
}


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return 0.0 if abs(value) < 1e-9 else float(f"{value:.8g}")
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=_key)


def assert_same(spark_df, duck_relation) -> None:
    assert spark_df.columns == list(duck_relation.columns)
    assert [SPARK_TO_DUCK.get(t, t) for _, t in spark_df.dtypes] == [str(t) for t in duck_relation.types]
    got = rows_of(spark_df.collect())
    want = rows_of(duck_relation.fetchall())
    assert len(got) == len(want)
    assert got == want
