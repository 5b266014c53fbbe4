"""Rule suites: running, resuming after a stop, validating, and reading YAML suites."""

from __future__ import annotations

import textwrap
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakecheck.operators import audit

RUN = datetime(2026, 2, 3, 4, 5, 6, tzinfo=timezone.utc)
EARLIER = datetime(2026, 2, 1, 0, 0, 0, tzinfo=timezone.utc)


@pytest.fixture()
def tables(spark, fresh_db):
    """Two small made-up tables in the current database."""
    spark.createDataFrame(
        [("202511", "1", "a"), ("202512", "1", "a"), ("202512", "2", ""), ("202512", "2", None)],
        "anomes string, k string, nome string",
    ).write.saveAsTable("fatos")
    spark.createDataFrame([("01", "x"), ("02", None)], "codigo string, descricao string").write.saveAsTable("codigos")
    return fresh_db


def _verdicts(df):
    return sorted((r.nm_tab, r.nm_prtc_tab, r.vlr_prtc_tab, r.regra, r.vlr_regra, r.passou) for r in df.collect())


def test_registry_refresh_rerun_is_idempotent(spark, fresh_db, small):
    from lakecheck.plans import checks

    first = _verdicts(checks.registry_month_refresh(spark, small, RUN))
    second = _verdicts(checks.registry_month_refresh(spark, small, RUN))
    assert first == second and len(first) == 14
    assert {t for t, *_ in first} == {"fato_empresas", "fato_estabelecimentos", "fato_socios"}
    assert audit.audit_table(spark).where(F.col("timestamp") == F.lit(RUN)).count() == 14


def test_code_lists_are_documented(spark, fresh_db, small):
    from lakecheck.plans import loads
    from lakecheck.sources import tables

    loads.load_dimensions(spark, small)
    for name in ("dim_cnae", "dim_municipio", "dim_qualificacao_socio"):
        assert tables.table_description(spark, name)
        assert all(r.descricao for r in tables.describe_columns(spark, name).collect())


def test_command_line_validate_reports_the_misspelt_rule(spark, fresh_db, small, capsys):
    from lakecheck.__main__ import main

    assert main(["validate", "--extracts", small]) == 1
    assert capsys.readouterr().out.split() == ["330", "tipo_desconhecido"]
