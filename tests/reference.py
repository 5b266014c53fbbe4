"""Helpers that compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "lookups_raw", "empresas_raw", "estabelecimentos_raw", "socios_raw", "arrecadacao_uf_raw",
    "arrecadacao_decendial_raw", "leitos_raw", "dq_rules", "dq_history", "atividade_secoes_raw", "embeddings",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    return ("s", v)


def _key(row):
    return repr([(t, "" if x is None else str(x)) for t, x in row])


def normalise(rows) -> list:
    return sorted([tuple(_norm(x) for x in r) for r in rows], key=_key)


def _close(a, b) -> bool:
    if a == b:
        return True
    (ta, xa), (tb, xb) = a, b
    if ta == "n" and tb == "n" and xa is not None and xb is not None:
        if math.isinf(xa) or math.isinf(xb):
            return xa == xb
        return math.isclose(xa, xb, rel_tol=1e-9, abs_tol=1e-9)
    if ta == "d" and tb == "d":
        return xa == xb
    if {ta, tb} <= {"n", "d"} and xa is not None and xb is not None:
        return math.isclose(float(xa), float(xb), rel_tol=1e-12, abs_tol=1e-9)
    return False


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} reference rows"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"{label}: row width differs at {i}: {ra} vs {rb}"
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            raise AssertionError(f"{label}: first difference at row {i}:\n spark {ra}\n  ref  {rb}")
