"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ["product_reviews", "feature_lines", "text_lines", "score_requests", "prediction_log"]


class DuckResult:
    """Column names and rows of a DuckDB query, nulls kept apart from NaN."""

    def __init__(self, columns, rows):
        self.columns, self.rows = columns, rows


def duckdb_frame(sql: str, folder: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, __import__("decimal").Decimal):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(x) for x in rec) for rec in df[list(columns)].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: DuckResult):
    assert spark_df.columns == list(duck_df.columns), (spark_df.columns, list(duck_df.columns))
    a = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()),
               key=lambda r: tuple((x is None, str(x)) for x in r))
    b = sorted((tuple(_norm(x) for x in r) for r in duck_df.rows),
               key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)


def moved_before_grouping(df) -> bool:
    """Whether rows leave the task that read them before anything groups them."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    last = lambda word: max(i for i, line in enumerate(plan) if word in line)
    return last("Exchange") > last("Aggregate")
