"""Compare a Spark DataFrame with a DuckDB query as multisets of rows, in Spark's column types."""

from __future__ import annotations

import uuid

import duckdb

SOURCE_TABLES = [
    "wide_orders",
    "catalogue",
    "catalogue_orders",
    "norm_orders",
    "norm_craftsmen",
    "norm_customers",
    "ext_orders",
    "ext_customers",
]


def duck_with_sources(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _cast(name: str, dtype: str) -> str:
    q = f'"{name}"'
    if dtype in ("DOUBLE", "FLOAT"):
        return f"round(CAST({q} AS DOUBLE), 6) AS {q}"
    return f"CAST({q} AS {dtype}) AS {q}"


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, scratch: str, show: int = 3) -> dict:
    """Row-multiset difference between ``df`` and ``sql``; returns counts and a few samples."""
    path = f"{scratch}/cmp-{uuid.uuid4().hex}"
    df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW spark_rows AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW oracle_rows AS {sql}")
    types = con.execute("DESCRIBE spark_rows").fetchall()
    spark_cols = [r[0] for r in types]
    oracle_cols = [r[0] for r in con.execute("DESCRIBE oracle_rows").fetchall()]
    if sorted(spark_cols) != sorted(oracle_cols):
        return {"ok": False, "columns": (spark_cols, oracle_cols)}
    a = ", ".join(_cast(n, t) for n, t, *_ in types)
    left = f"SELECT {a} FROM spark_rows"
    right = f"SELECT {a} FROM oracle_rows"
    only_spark = con.execute(f"SELECT count(*) FROM ({left} EXCEPT ALL {right})").fetchall()[0][0]
    only_oracle = con.execute(f"SELECT count(*) FROM ({right} EXCEPT ALL {left})").fetchall()[0][0]
    n = con.execute("SELECT count(*) FROM spark_rows").fetchall()[0][0]
    out = {"ok": only_spark == 0 and only_oracle == 0, "rows": n, "only_spark": only_spark,
           "only_oracle": only_oracle}
    if not out["ok"] and show:
        out["spark_sample"] = con.execute(f"{left} EXCEPT ALL {right} LIMIT {show}").fetchall()
        out["oracle_sample"] = con.execute(f"{right} EXCEPT ALL {left} LIMIT {show}").fetchall()
    return out
