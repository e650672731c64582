"""Compare a Spark result with a DuckDB query as multisets of rows."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SNAPSHOT = (
    "course_dim", "user_dim", "pseudonym_dim", "enrollment_dim", "course_score_fact", "assignment_dim",
    "submission_dim", "submission_fact", "assignment_override_dim", "assignment_override_user_rollup_fact",
    "requests", "clickstream_raw", "data_access_dict", "courses", "users", "activities",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SNAPSHOT:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, ignore_columns=()):
    cols, expected = rows_of_duck(con, sql)
    assert [c for c in spark_df.columns] == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore_columns]
    got = sorted((tuple(r[i] for i in keep) for r in rows_of_spark(spark_df)), key=_key)
    exp = sorted((tuple(r[i] for i in keep) for r in expected), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
