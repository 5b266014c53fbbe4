"""SQL rules: run a user query and test the first cell of its result with a condition on ``x``.

The condition is a SQL boolean expression over ``x``. Conditions written as Python lambdas
(``lambda x: x > 0``) are accepted: the ``lambda x:`` prefix is dropped and the comparison is read
as SQL, where ``==``, ``!=``, ``and``, ``or`` and ``not`` mean what they mean in Python.

The query is wrapped as ``SELECT * FROM (<query>)`` so anything but a query (DDL, INSERT, DELETE)
is a parse error rather than a change to a table. Only the first row is computed and fetched: the
test runs on the executors and the driver receives one row.

Any failure -- an analysis error, no result row, a NULL first cell, or a NULL verdict -- gives a
failed ``Erro SQL`` verdict with a description, and never stops the caller.
"""

from __future__ import annotations

import re
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakecheck.operators.rules import SqlRule, Verdict

SQL_OK = "Custom SQL"
SQL_ERROR = "Erro SQL"

_LAMBDA = re.compile(r"^\s*lambda\s+x\s*:\s*", re.IGNORECASE)


def condition_sql(condition: str) -> str:
    """The SQL boolean expression of a condition, without a leading ``lambda x:``."""
    return _LAMBDA.sub("", condition).strip()


def query_sql(query: str) -> str:
    """The query as a read-only sub-select; it may end in a comment."""
    body = query.strip().rstrip(";").strip()
    return f"SELECT * FROM ({body}\n) AS rule_query"


def metric_text(value) -> str:
    """The metric as audit text: integers and decimals as plain digits."""
    if isinstance(value, Decimal):
        return format(value, "f")
    if isinstance(value, bool):
        return str(value).lower()
    return str(value)


def error_text(exc: Exception) -> str:
    if isinstance(exc, PySparkException):
        cond = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else ""
        return f"{cond}: {message}" if cond and not message.startswith(f"[{cond}]") else message
    if isinstance(exc, Py4JJavaError):  # its own text is a stack trace
        return str(exc.java_exception).strip().splitlines()[0]
    return f"{type(exc).__name__}: {exc}".strip()


def evaluate_sql_rule(spark: SparkSession, rule: SqlRule) -> Verdict:
    label_ok = rule.name or SQL_OK
    try:
        result = spark.sql(query_sql(rule.query)).limit(1)
        n = len(result.columns)
        renamed = result.toDF("x", *[f"_c{i}" for i in range(1, n)])
        rows = renamed.select(
            F.col("x"), F.expr(condition_sql(rule.condition)).cast("boolean").alias("ok")
        ).collect()
        if not rows:
            return Verdict(SQL_ERROR, "NO_ROWS: the query returned no rows", False)
        x, ok = rows[0]
        if x is None:
            return Verdict(SQL_ERROR, "NULL_RESULT: the first cell of the result is NULL", False)
        if ok is None:
            return Verdict(SQL_ERROR, f"NULL_VERDICT: the condition gave NULL for x = {metric_text(x)}", False)
        return Verdict(label_ok, metric_text(x), bool(ok))
    except Exception as exc:  # any failure is a verdict, not a crash
        return Verdict(SQL_ERROR, error_text(exc) or type(exc).__name__, False)
