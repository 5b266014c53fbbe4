"""Rule types and their evaluation over one scope.

Five rule types exist:

* :class:`VolumeRule` -- minimum row count.
* :class:`CompletenessRule` -- share of missing values (NULL, or '' for text) against a tolerance.
* :class:`UniqueRule` -- number of key values that occur on more than one row.
* :class:`TypeRule` -- declared column type against an expected type name; reads no rows.
* :class:`SqlRule` -- a user query whose first cell is tested by a condition on ``x``
  (see :mod:`lakecheck.operators.sql_rules`).

All row-reading rules of one scope are answered by a single Spark job: the first uniqueness rule's
key drives one grouped aggregation whose per-key partial counts also give the row count and every
completeness count, so the scope is scanned once and shuffled once (map-side partial aggregation
keeps the shuffle small even when one key holds a large share of the rows). Further uniqueness
rules on other keys add one grouped job each. Only the resulting numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakecheck.functions.text import is_missing

EMPTY_SCOPE = "TABELA_VAZIA"
MISSING_COLUMN = "COLUNA AUSENTE"


@dataclass(frozen=True)
class Verdict:
    regra: str
    vlr_regra: str
    passou: bool


@dataclass(frozen=True)
class VolumeRule:
    minimum: int
    kind = "check_count"

    @property
    def label(self) -> str:
        return f"Volume (Min {self.minimum})"


@dataclass(frozen=True)
class CompletenessRule:
    column: str
    tolerance: float = 0.0
    kind = "check_completeness"

    @property
    def label(self) -> str:
        return f"Completude ({self.column})"


@dataclass(frozen=True)
class UniqueRule:
    column: str | tuple[str, ...]
    kind = "check_unique"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,) if isinstance(self.column, str) else tuple(self.column)

    @property
    def label(self) -> str:
        shown = self.column if isinstance(self.column, str) else str(list(self.column))
        return f"Unicidade ({shown})"


@dataclass(frozen=True)
class TypeRule:
    column: str
    expected: str
    exact: bool = False
    kind = "check_datatype"

    @property
    def label(self) -> str:
        return f"Tipo ({self.column})"


@dataclass(frozen=True)
class SqlRule:
    query: str
    condition: str
    name: str | None = None
    kind = "check_custom_sql"


@dataclass(frozen=True)
class ConsistencyRule:
    """Every value of ``column`` has to occur in a column of another table, or of one partition of it."""

    column: str
    reference_table: str
    reference_column: str
    reference_keys: tuple[str, ...] = ()
    reference_selector: object = None
    kind = "check_consistency"

    @property
    def label(self) -> str:
        return f"Consistência ({self.column})"


RowRule = VolumeRule | CompletenessRule | UniqueRule
Rule = VolumeRule | CompletenessRule | UniqueRule | TypeRule | SqlRule | ConsistencyRule

RULE_KINDS = ("check_count", "check_completeness", "check_unique", "check_datatype", "check_custom_sql", "check_consistency")


def percent_text(pct: float) -> str:
    """Percentage with exactly two decimals, correctly rounded from the double."""
    return f"{pct:.2f}% incompleto"


def completeness_verdict(rule: CompletenessRule, rows: int, missing: int) -> Verdict:
    if rows == 0:
        return Verdict(rule.label, EMPTY_SCOPE, True)
    pct = (missing / rows) * 100
    return Verdict(rule.label, percent_text(pct), pct <= rule.tolerance * 100)


def volume_verdict(rule: VolumeRule, rows: int) -> Verdict:
    return Verdict(rule.label, str(rows), rows >= rule.minimum)


def unique_verdict(rule: UniqueRule, repeated: int) -> Verdict:
    return Verdict(rule.label, f"{repeated} duplicados", repeated == 0)


def consistency_verdict(df: DataFrame, rule: ConsistencyRule, reference: DataFrame) -> Verdict:
    """Count the distinct values, as exact text, that ``reference`` lacks; NULL refers to nothing.

    Both sides are made distinct before they meet, so a value on very many rows is one row in the join.
    """
    used = df.select(F.col(rule.column).cast("string").alias("valor")).where("valor IS NOT NULL").distinct()
    known = reference.select(F.col(rule.reference_column).cast("string").alias("valor")).distinct()
    orphans = used.join(known, "valor", "left_anti").count()
    return Verdict(rule.label, f"{orphans} órfãos", orphans == 0)


def type_verdict(df: DataFrame, rule: TypeRule) -> Verdict:
    """Compare the declared type with the expected name; the column is found by exact name."""
    matches = [f for f in df.schema.fields if f.name == rule.column]
    if not matches:
        return Verdict(rule.label, MISSING_COLUMN, False)
    actual = matches[0].dataType.simpleString().lower()
    expected = rule.expected.lower()
    ok = actual == expected if rule.exact else expected in actual
    return Verdict(rule.label, f"Real: {actual} | Exp: {rule.expected}", ok)


def has_column(df: DataFrame, name: str) -> bool:
    return any(f.name == name for f in df.schema.fields)


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.select(F.col(name)).schema.fields[0].dataType, StringType)


def _missing_column_verdict(rule: RowRule) -> Verdict:
    return Verdict(rule.label, MISSING_COLUMN, False)


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> list[Verdict]:
    """Evaluate volume, completeness, uniqueness and type rules on ``df``; one verdict per rule.

    SQL rules are not evaluated here (they read their own tables); passing one raises.
    """
    for r in rules:
        if isinstance(r, SqlRule):
            raise TypeError("SQL rules are evaluated by lakecheck.operators.sql_rules")
    completeness = [
        r for r in rules if isinstance(r, CompletenessRule) and has_column(df, r.column)
    ]
    uniques = [
        r for r in rules if isinstance(r, UniqueRule) and all(has_column(df, c) for c in r.columns)
    ]
    needs_rows = any(isinstance(r, (VolumeRule, CompletenessRule, UniqueRule)) for r in rules)

    # Private aliases, so no user column name can clash with them.
    n_col = "__lakecheck_rows"

    def m_col(i: int) -> str:
        return f"__lakecheck_missing_{i}"

    missing_exprs = [
        F.count_if(is_missing(F.col(r.column), _is_text(df, r.column))).alias(m_col(i))
        for i, r in enumerate(completeness)
    ]
    rows = 0
    missing: list[int] = [0] * len(completeness)
    repeated: dict[int, int] = {}
    if uniques:
        # One grouped job answers the first key's uniqueness, the row count and every completeness
        # count: per-key partial counts are summed after the shuffle.
        first = uniques[0]
        per_key = df.groupBy(*first.columns).agg(F.count(F.lit(1)).alias(n_col), *missing_exprs)
        totals = per_key.agg(
            F.coalesce(F.sum(n_col), F.lit(0)).alias("rows"),
            F.count_if(F.col(n_col) > 1).alias("repeated"),
            *[F.coalesce(F.sum(m_col(i)), F.lit(0)).alias(m_col(i)) for i in range(len(completeness))],
        ).first()
        rows = int(totals["rows"])
        repeated[id(first)] = int(totals["repeated"])
        missing = [int(totals[m_col(i)]) for i in range(len(completeness))]
        for r in uniques[1:]:
            repeated[id(r)] = (
                df.groupBy(*r.columns).agg(F.count(F.lit(1)).alias(n_col)).where(F.col(n_col) > 1).count()
            )
    elif needs_rows:
        totals = df.agg(F.count(F.lit(1)).alias("rows"), *missing_exprs).first()
        rows = int(totals["rows"])
        missing = [int(totals[m_col(i)]) for i in range(len(completeness))]

    verdicts = []
    for r in rules:
        if isinstance(r, VolumeRule):
            verdicts.append(volume_verdict(r, rows))
        elif isinstance(r, CompletenessRule):
            if r in completeness:
                verdicts.append(completeness_verdict(r, rows, missing[completeness.index(r)]))
            else:
                verdicts.append(_missing_column_verdict(r))
        elif isinstance(r, UniqueRule):
            if id(r) in repeated:
                verdicts.append(unique_verdict(r, repeated[id(r)]))
            else:
                verdicts.append(_missing_column_verdict(r))
        elif isinstance(r, TypeRule):
            verdicts.append(type_verdict(df, r))
    return verdicts
