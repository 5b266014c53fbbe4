"""Suggested rules are the strictest that the table passes."""

from __future__ import annotations

import random

import pytest

from lakecheck.operators import suggestions


def cells(seed: int, count: int) -> list[tuple]:
    """Made-up rows: keys, a key with one and with two NULLs, a value that occurs twice, gaps, months."""
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        twice = k if k != count - 1 else 0
        rows.append((k, None if k == 3 else f"n{k}", None if k < 2 else k, f"t{twice}", rng.choice(["", None, "x"]), "9" if k % 2 else "10"))
    return rows


SCHEMA = "chave long, um_nulo string, dois_nulos long, quase string, lacunas string, mes string"


def test_an_empty_table_gets_no_rules_about_values(spark):
    found = suggestions.suggest_rules(spark.createDataFrame([], SCHEMA), ("mes",))
    assert {r.kind for r in found} == {"check_count", "check_datatype"} and found[0].params == {"min_esperado": 0}
