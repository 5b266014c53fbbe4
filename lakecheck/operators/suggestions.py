"""Rule suggestions: the strictest rules that a table passes as it stands.

Two jobs answer all columns of a table. The first counts rows and missing values and sketches each
column's distinct values; a column whose sketch stays clearly below the number of rows can't be a
key. The second counts exactly what is left, all columns together: values are keyed by their column,
so there is one shuffle however many columns there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecheck.functions.text import is_missing
from lakecheck.operators import scope
from lakecheck.operators.suite import RuleSpec

#: Relative standard deviation of the distinct-value sketches.
SKETCH_ERROR = 0.02
#: A column is ruled out as a key only if its sketch misses this many deviations.
DEVIATIONS = 8


def unique_columns(rows: DataFrame, candidates: Sequence[str]) -> set[str]:
    """The columns in which no value, NULL counting as one, is on more than one row."""
    if not candidates:
        return set()
    cells = F.array(*(F.struct(F.lit(k).alias("coluna"), F.col(name).cast("string").alias("valor")) for k, name in enumerate(candidates)))
    counted = rows.select(F.explode(cells).alias("c")).groupBy("c.coluna", "c.valor").agg(F.count(F.lit(1)).alias("linhas"))
    repeated = {r[0] for r in counted.where("linhas > 1").select("coluna").distinct().collect()}
    return {name for k, name in enumerate(candidates) if k not in repeated}


def suggest_rules(table: DataFrame, keys: Sequence[str] = ()) -> list[RuleSpec]:
    """Rules that the latest partition of ``table`` passes, or the whole table without ``keys``.

    One volume rule with the present number of rows; for each column its declared type, the present
    share of missing values as tolerance, and uniqueness where it holds. An empty scope gets no
    completeness and no uniqueness rules. Columns hold plain values, no arrays, maps or structs.
    """
    rows = (scope.latest(table, keys) if keys else scope.full(table)).rows
    fields = table.schema.fields
    counts = [F.count_if(is_missing(F.col(f.name), isinstance(f.dataType, StringType))).alias(f"missing_{k}") for k, f in enumerate(fields)]
    nulls = [F.count_if(F.col(f.name).isNull()).alias(f"null_{k}") for k, f in enumerate(fields)]
    sketches = [F.approx_count_distinct(f.name, SKETCH_ERROR).alias(f"distinct_{k}") for k, f in enumerate(fields)]
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *counts, *nulls, *sketches).first()
    n = totals["rows"]
    found = [RuleSpec("check_count", {"min_esperado": n})]
    found += [RuleSpec("check_datatype", {"col_name": f.name, "tipo_esperado": f.dataType.simpleString().lower()}) for f in fields]
    if not n:
        return found
    found += [RuleSpec("check_completeness", {"col_name": f.name, "threshold_erro_max": totals[f"missing_{k}"] / n}) for k, f in enumerate(fields)]
    least = n * (1 - DEVIATIONS * SKETCH_ERROR) - 1
    possible = [f.name for k, f in enumerate(fields) if totals[f"null_{k}"] <= 1 and totals[f"distinct_{k}"] >= least]
    unique = unique_columns(rows, possible)
    return found + [RuleSpec("check_unique", {"col_name": name}) for name in possible if name in unique]
