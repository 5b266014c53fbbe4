"""Rule-check jobs on the raw extracts against plain Python and DuckDB answers."""

from __future__ import annotations

import duckdb

from lakecheck.plans import checks
from lakecheck.sources import extracts
from tests.reference import duck


def test_datatype_check_matches_the_schemas(spark, small):
    got = {(r.nm_tab, r.regra): (r.vlr_regra, r.passou) for r in checks.datatype_check(spark, small).collect()}
    cases = [
        ("dq_rules", "id_regra", "int"), ("dq_rules", "colunas_particao", "array<string>"),
        ("dq_rules", "parametros", "string"), ("dq_history", "timestamp", "timestamp"),
        ("dq_history", "passou", "bool"), ("leitos_raw", "LEITOS_SUS", "int"),
        ("leitos_raw", "leitos_sus", "string"), ("empresas_raw", "vl_capital_social", "decimal(18,2)"),
    ]
    for table, column, expected in cases:
        types = {f.name: f.dataType.simpleString() for f in extracts.read_extract(spark, small, table).schema.fields}
        if column in types:
            want = (f"Real: {types[column]} | Exp: {expected}", expected.lower() in types[column].lower())
        else:
            want = ("COLUNA AUSENTE", False)
        assert got[(table, f"Tipo ({column})")] == want


def _first_cell(con: duckdb.DuckDBPyConnection, query: str):
    rows = con.execute(query).fetchall()
    return rows[0][0] if rows else None


def test_custom_sql_rules_match_duckdb(spark, small):
    con = duck(small)
    got = {r.id: r for r in checks.custom_sql_check(spark, small).collect()}
    conditions = {1: lambda x: x > 0, 2: lambda x: x <= 150, 3: lambda x: x == 0, 4: lambda x: x >= 2}
    for rule_id, query, _ in checks.CUSTOM_SQL_RULES:
        x = _first_cell(con, query)
        assert (got[rule_id].regra, got[rule_id].vlr_regra, got[rule_id].passou) == (
            "Custom SQL", str(x), conditions[rule_id](x)
        )


def test_failing_sql_rules_do_not_stop_later_rules(spark, small):
    got = {r.id: r for r in checks.sql_error_capture(spark, small).collect()}
    for rule_id in (1, 2, 3):
        assert got[rule_id].regra == "Erro SQL" and got[rule_id].passou is False and got[rule_id].vlr_regra
    count = _first_cell(duck(small), "SELECT COUNT(*) FROM empresas_raw")
    assert (got[4].regra, got[4].vlr_regra, got[4].passou) == ("Custom SQL", str(count), True)


def test_suite_validation_on_the_delivered_rules(spark, small):
    assert [tuple(r) for r in checks.suite_validation(spark, small).collect()] == [(330, "tipo_desconhecido")]
