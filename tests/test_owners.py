"""End owners behind companies against a breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lakecheck.plans import owners

COLUMNS = ["anomes", "cd_cnpj_basico", "cd_identificador_socio", "nr_cpf_cnpj_socio", "nm_socio_razao_social"]


def searched(rows: list[tuple]) -> set[tuple]:
    """The owners of each company, found by following its partner companies one level at a time."""
    people, partners = defaultdict(set), defaultdict(set)
    for month, company, kind, document, name in rows:
        if kind in ("2", "3"):
            people[month, company].add((kind, document, name))
        elif kind == "1" and document and len(document) == 14 and document.isascii() and document.isdigit():
            partners[month, company].add((month, document[:8]))
    found = set()
    for start in {(r[0], r[1]) for r in rows}:
        level, seen, layer, owned = 1, {start}, {start}, set()
        while layer:
            for owner in {o for c in layer for o in people[c]} - owned:
                owned.add(owner)
                found.add((*start, *owner, level))
            layer = {p for c in layer for p in partners[c]} - seen
            seen |= layer
            level += 1
    return found


def company(k: int) -> str:
    return f"{k:08d}"


def made_up_partners() -> list[tuple]:
    """A circle, a chain of 12 companies, an owner of 300 companies, repeated rows and missing names."""
    rng = random.Random(1)
    rows = [("202512", company(k), "1", company((k + 1) % 5) + "000100", "circle") for k in range(5)]
    rows += [("202512", company(2), "2", "***000001**", None), ("202512", company(2), "3", None, "abroad"), ("202512", company(2), "3", None, None)]
    rows += [("202512", company(100 + k), "1", company(101 + k) + "000100", "chain") for k in range(12)]
    rows += [("202512", company(112), "2", "***000002**", 'a "quoted" \\ name'), ("202511", company(112), "2", "***000003**", "other month")]
    rows += [("202512", company(200 + k), "1", company(112) + "000100", "holding") for k in range(300)]
    rows += [("202512", company(600), "1", company(600) + "000100", "itself"), ("202512", company(601), "1", "12345", "short"), ("202512", company(602), "1", None, "none")]
    rows += [(rng.choice(["202511", "202512"]), company(rng.randint(700, 760)), "1", company(rng.randint(700, 760)) + "000100", "x") for _ in range(70)]
    rows += [("202512", company(k), "2", f"***{k % 7:06d}**", "someone") for k in range(700, 760, 9)]
    return rows + rows[:40]


def test_owners_equal_a_search(spark):
    rows = made_up_partners()
    found = [tuple(r) for r in owners.ultimate_owners(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))).collect()]
    assert len(found) == len(set(found)) and set(found) == searched(rows)


@pytest.mark.parametrize("rows", [[], [("202512", company(1), "1", company(2) + "000100", "x")]])
def test_companies_without_end_owners_have_no_row(spark, rows):
    assert owners.ultimate_owners(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))).count() == 0


def test_owners_of_the_partner_extract(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/socios_raw.parquet").select(COLUMNS).collect()]
    assert {tuple(r) for r in owners.company_owners(spark, small).collect()} == searched(rows)
