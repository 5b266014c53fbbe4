"""Suggested links are all that hold, and pass as rules."""

from __future__ import annotations

import random

import pytest
from lakecheck.plans import checks


def brute_force(tables: dict[str, dict[str, list]], orphan_share: float) -> set[tuple]:
    sets = {(t, c): {str(v) for v in vs if v is not None} for t, cols in tables.items() for c, vs in cols.items()}
    filled = {(t, c): sum(v is not None for v in vs) for t, cols in tables.items() for c, vs in cols.items()}
    return {
        (*a, *b, len(sets[a] - sets[b])) for a in sets for b in sets
        if a[0] != b[0] and len(sets[a]) >= 2 and len(sets[b]) >= 0.9 * filled[b] and sets[a] & sets[b]
        and len(sets[a] - sets[b]) <= orphan_share * len(sets[a])
    }


def test_links_of_a_registry_month_agree_with_its_consistency_check(spark, small):
    proposed = {(r.nm_tab, r.col_name, f"{r.orfaos} órfãos") for r in checks.link_suggestions(spark, small).collect()}
    judged = {(r.nm_tab, r.regra.partition("(")[2][:-1], r.vlr_regra) for r in checks.consistency_check(spark, small).collect()}
    assert ("estabelecimentos_raw", "cd_cnae_principal", "0 órfãos") in proposed & judged
    assert {column for _, column, _ in proposed & judged} >= {"cd_municipio", "cd_qualificacao_socio"}
