"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("text_lines", "weather_lines", "user_records", "string_pairs", "seq_records",
          "avro_payloads", "raw_files", "file_listing")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else (repr(x) if k != "f" else f"{x:.6g}")) for k, x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> None:
    """Assert two row lists are equal as bags; doubles compare with a relative tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for (kx, vx), (ky, vy) in zip(x, y):
            if kx == "f" or ky == "f":
                if vx is None or vy is None:
                    assert vx is None and vy is None, f"row {i}: {x} vs {y}"
                else:
                    assert math.isclose(float(vx), float(vy), rel_tol=rel, abs_tol=1e-12), f"row {i}: {x} vs {y}"
            else:
                assert vx == vy, f"row {i}: {x} vs {y}"


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    con = duck(tables_dir)
    same_bag(rows_of_spark(df), rows_of_sql(con, sql), rel)
