"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both results land in one DuckDB connection and are compared as multisets
(``EXCEPT ALL`` both ways) with doubles rounded to 6 decimals and every other
value compared as text.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np

TABLES = (
    "areas alert_rows feed_payloads request_log model_versions model_promotions "
    "scoring_rows feature_baselines"
).split()

_NUMERIC = ("DOUBLE", "FLOAT", "REAL", "DECIMAL", "BIGINT", "INTEGER", "SMALLINT", "TINYINT", "HUGEINT")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _expr(name: str, dtype: str) -> str:
    q = f'"{name}"'
    if any(dtype.upper().startswith(t) for t in _NUMERIC):
        x = f"CAST({q} AS DOUBLE)"
        return f"CASE WHEN isnan({x}) THEN NULL ELSE round({x}, 6) END AS {q}"
    if dtype.upper().startswith("TIMESTAMP WITH TIME ZONE"):
        return f"CAST(timezone('UTC', {q}) AS VARCHAR) AS {q}"
    if dtype.upper().startswith("TIMESTAMP") or dtype.upper() == "DATE":
        return f"CAST(CAST({q} AS TIMESTAMP) AS VARCHAR) AS {q}"
    return f"CAST({q} AS VARCHAR) AS {q}"


def assert_matches_sql(df, sql: str, tables_dir: str, columns=None) -> int:
    columns = list(columns or df.columns)
    con = duck(tables_dir)
    pdf = df.select(*columns).toPandas()
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(_plain)
    con.register("got_raw", pdf)
    con.execute(f"CREATE TABLE exp_raw AS SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})")
    exp_types = dict(zip(con.table("exp_raw").columns, map(str, con.table("exp_raw").types)))
    got_types = dict(zip(con.table("got_raw").columns, map(str, con.table("got_raw").types)))
    g = f"SELECT {', '.join(_expr(c, exp_types[c] if any(exp_types[c].upper().startswith(t) for t in _NUMERIC) else got_types[c]) for c in columns)} FROM got_raw"
    e = f"SELECT {', '.join(_expr(c, exp_types[c]) for c in columns)} FROM exp_raw"
    n_got = con.execute("SELECT count(*) FROM got_raw").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM exp_raw").fetchone()[0]
    extra = con.execute(f"({g}) EXCEPT ALL ({e}) LIMIT 5").fetchall()
    missing = con.execute(f"({e}) EXCEPT ALL ({g}) LIMIT 5").fetchall()
    assert n_got == n_exp and not extra and not missing, (
        f"rows {n_got} vs expected {n_exp}; unexpected {extra}; missing {missing}"
    )
    return n_got
