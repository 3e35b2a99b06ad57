"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("articles", "later_articles", "lexicon", "word_vectors", "embeddings", "documents")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple, np.ndarray)):
        return [_norm(v) for v in value]
    if isinstance(value, np.generic):
        return value.item()
    return value


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def mismatches(spark_df, sql: str, con, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and reference SQL (empty if equal)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    a, b = rows(got, list(got.columns)), rows(want, list(want.columns))
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"{x!r:.300} != {y!r:.300}")
            if len(problems) >= limit:
                break
    return problems
