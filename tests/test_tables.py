"""Table replacement: failed loads keep the old table, partition reloads are idempotent."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakecheck.plans import layouts, loads, registry
from lakecheck.sources import extracts, tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_failed_strict_load_keeps_previous_table(spark, fresh_db, small):
    raw = extracts.read_extract(spark, small, extracts.COMPANIES)
    before = loads.load_layout(raw, layouts.COMPANIES).count()
    first = raw.agg(F.min("cd_cnpj_basico")).first()[0]
    broken = raw.withColumn(
        "cd_natureza_juridica",
        F.when(F.col("cd_cnpj_basico") == first, F.lit("Ano")).otherwise(F.col("cd_natureza_juridica")),
    )
    with pytest.raises(PySparkException):
        loads.load_layout(broken, layouts.COMPANIES)
    assert spark.table("fato_empresas").count() == before


def test_month_reload_is_idempotent_and_isolated(spark, fresh_db, small):
    raw = extracts.read_extract(spark, small, extracts.COMPANIES)
    loads.load_month(raw, layouts.COMPANIES, "202512")
    loads.load_month(raw, layouts.COMPANIES, "202511")
    dec = _rows(spark.table("fato_empresas").where("anomes = '202512'"))
    loads.load_month(raw, layouts.COMPANIES, "202511")
    table = spark.table("fato_empresas")
    assert _rows(table.where("anomes = '202512'")) == dec
    expected = loads.convert(raw, layouts.COMPANIES)
    assert _rows(table.select(*layouts.COMPANIES.columns)) == _rows(expected)


def test_partition_types_and_descriptions(spark, fresh_db, small):
    loads.load_state_revenue(spark, small)
    schema = dict(spark.table("fato_arrecadacao_uf").dtypes)
    assert schema["nu_ano"] == "int" and schema["nu_mes"] == "string"
    cols = {r.coluna: (r.descricao, r.particao) for r in tables.describe_columns(spark, "fato_arrecadacao_uf").collect()}
    assert cols["nu_mes"][1] is True and cols["nu_mes"][0]
    assert cols["vl_irpf"][0]
    assert tables.table_description(spark, "fato_arrecadacao_uf")


def test_replace_partitions_touches_only_given_partitions(spark, fresh_db):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "p string, v int")
    tables.replace_partitions(df, "t_parts", ["p"])
    tables.replace_partitions(spark.createDataFrame([("b", 3), ("b", 4)], "p string, v int"), "t_parts", ["p"])
    tables.replace_partitions(spark.createDataFrame([("b", 3), ("b", 4)], "p string, v int"), "t_parts", ["p"])
    assert sorted(map(tuple, spark.table("t_parts").select("p", "v").collect())) == [("a", 1), ("b", 3), ("b", 4)]


def test_preview_is_top_k(spark):
    df = spark.createDataFrame([(i % 7, str(i)) for i in range(50)], "a int, b string")
    got = [tuple(r) for r in tables.preview(df, 5, ["a", "b"]).collect()]
    assert got == sorted([(i % 7, str(i)) for i in range(50)], key=lambda t: (t[0], t[1]))[:5]


def test_append_month_appends_by_name_and_stamps_the_period(spark, fresh_db, small):
    raw = extracts.read_extract(spark, small, extracts.COMPANIES)
    december = raw.where("anomes = '202512'").drop("anomes")
    first = loads.append_month(december, layouts.COMPANIES, "202512").count()
    again = loads.append_month(december, layouts.COMPANIES, "202512").count()
    assert again == 2 * first
    assert spark.table("fato_empresas").select("anomes").distinct().collect()[0][0] == "202512"


def test_current_state_merge_is_order_independent_and_idempotent(spark, fresh_db, small):

    raw = extracts.read_extract(spark, small, extracts.COMPANIES)
    newer, older = raw.where("anomes = '202512'"), raw.where("anomes = '202511'")
    registry.merge_current_state(older)
    registry.merge_current_state(newer)
    forward = _rows(spark.table(registry.CURRENT_STATE_TABLE))
    spark.sql(f"DROP TABLE {registry.CURRENT_STATE_TABLE}")
    registry.merge_current_state(newer)
    registry.merge_current_state(older)
    registry.merge_current_state(older)
    assert _rows(spark.table(registry.CURRENT_STATE_TABLE)) == forward


def test_hospital_clean_load_sets_every_other_row_aside(spark, fresh_db, small):
    from lakecheck.plans import hospital

    raw = extracts.read_extract(spark, small, extracts.HOSPITAL_BEDS)
    kept = hospital.hospital_beds_clean_load(spark, small)
    aside = spark.table(hospital.SET_ASIDE_TABLE)
    headers = raw.where(hospital.is_header()).count()
    assert kept.count() + aside.count() == raw.count()
    assert aside.where("motivo = 'cabecalho'").count() == headers
    assert kept.count() == kept.select("COMP", "CNES").distinct().count()


def test_current_state_of_new_deliveries_equals_a_repeated_merge(spark, fresh_db, small):
    fresh = _rows(registry.company_current_state_upsert(spark, small))
    kept = _rows(registry.company_current_state_upsert(spark, small, table="estado"))
    again = _rows(registry.company_current_state_upsert(spark, small, table="estado"))
    assert fresh == kept == again


def test_a_late_older_month_leaves_the_newest_companies_current(spark, fresh_db, small, tmp_path):
    before = _rows(registry.company_current_state_upsert(spark, small, table="estado").where("vigente"))
    companies = spark.read.parquet(f"{small}/empresas_raw.parquet").where("anomes = '202511'")
    companies.write.parquet(str(tmp_path / "empresas_raw.parquet"))
    after = _rows(registry.company_current_state_upsert(spark, str(tmp_path), table="estado").where("vigente"))
    assert before and after == before
