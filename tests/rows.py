"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import decimal
import math

import pandas as pd


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral() else str(value)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duckdb_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    return columns, normalized(result.fetchall())


def duckdb_over(folder: str, files: str = "*.parquet"):
    """A DuckDB connection with one view per Parquet table of ``folder``.

    Tables are files, or folders of files if ``files`` has two levels.
    """
    import duckdb
    from pathlib import Path
    con = duckdb.connect()
    for path in sorted(Path(folder).glob(files)):
        name = path.relative_to(folder).parts[0].removesuffix(".parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
