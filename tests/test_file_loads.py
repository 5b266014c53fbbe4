"""Tables loaded from delivered files, and table replacement without a gap."""

from __future__ import annotations

import zipfile
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakecheck.__main__ import main
from lakecheck.operators import audit
from lakecheck.plans import file_loads, layouts, loads
from lakecheck.sources import extracts, tables, zipped


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _lines(rows, columns) -> bytes:
    line = lambda r: ";".join("" if r[c] is None else '"' + r[c].replace('"', '""') + '"' for c in columns)
    return ("\n".join(map(line, rows)) + "\n").encode("iso-8859-1")


def test_rows_of_one_large_archive_member_are_written_by_several_tasks(spark, fresh_db, tmp_path):
    layout = layouts.COMPANIES
    columns = file_loads.file_columns(layout)
    rows = [{c: None for c in columns} | {"cd_cnpj_basico": f"{i:08d}", "nm_razao_social": f"EMPRESA {i}"} for i in range(5000)]
    with zipfile.ZipFile(tmp_path / "empresas_202512.zip", "w") as archive:
        archive.writestr("a.csv", _lines(rows, columns))
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    for name in sizes:
        spark.conf.set(name, "10k")
    try:
        stored = file_loads.load_files(spark, f"{tmp_path}/*.zip", layout)
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert stored.count() == 5000 and len(stored.inputFiles()) > 1


def test_a_monthly_fact_from_files_and_archives_equals_the_one_from_extracts(spark, fresh_db, small, tmp_path):
    layout = layouts.COMPANIES
    raw = extracts.read_extract(spark, small, extracts.COMPANIES)
    expected = _rows(loads.convert(raw, layout))
    columns = file_loads.file_columns(layout)
    (tmp_path / "zips here").mkdir()
    for month in ("202511", "202512"):
        content = _lines(raw.where(F.col("anomes") == month).collect(), columns)
        (tmp_path / month).mkdir()
        # A line cut short and one with a field too many, made up for the test.
        (tmp_path / month / "a.csv").write_bytes(content + b'"1";"cut"\n' + b";".join([b"9"] * 8) + b"\n")
        with zipfile.ZipFile(tmp_path / "zips here" / f"empresas_{month}.zip", "w") as archive:
            archive.writestr("a.csv", content)
    assert _rows(file_loads.load_files(spark, f"{tmp_path}/2*/*.csv", layout)) == expected
    malformed = spark.table(file_loads.MALFORMED_TABLE)
    assert sorted(r.linha for r in malformed.collect()) == ['"1";"cut"'] * 2 + [";".join("9" * 8)] * 2
    assert malformed.where("tabela = 'fato_empresas' AND arquivo LIKE '%a.csv'").count() == 4
    assert _rows(file_loads.load_files(spark, f"{tmp_path}/zips here/*.zip", layout)) == expected
    assert spark.table(file_loads.MALFORMED_TABLE).count() == 0


def test_a_code_list_from_a_file_equals_the_one_from_extracts(spark, fresh_db, small, tmp_path):
    layout = layouts.dimension_layout("PAISCSV")
    raw = extracts.read_extract(spark, small, extracts.LOOKUPS).where("tipo_arquivo = 'PAISCSV'")
    (tmp_path / "paises.csv").write_bytes(_lines(raw.collect(), file_loads.file_columns(layout)))
    assert _rows(file_loads.load_files(spark, str(tmp_path / "paises.csv"), layout)) == _rows(loads.convert(raw, layout))


def test_a_reload_keeps_the_catalog_entry_and_lists_what_it_leaves(spark, fresh_db, monkeypatch):
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "p string, v int")
    second = spark.createDataFrame([("b", 4), ("c", 5), (None, 6)], "p string, v int")
    tables.replace_table(first, "t", ["p"], "first", {"v": "value"})
    tables.replace_table(first.select("v"), "plain")
    assert tables.unused_versions(spark, "t").count() == 0

    run, statements = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
    assert _rows(tables.replace_table(second, "t", ["p"], "second", {"v": "value"}).select("p", "v")) == _rows(second)
    assert _rows(tables.replace_table(second.select("v"), "plain")) == [(4,), (5,), (6,)]
    assert not any(s.startswith(("DROP", "CREATE")) and ("`t`" in s or "`plain`" in s) for s in statements)
    assert tables.table_description(spark, "t") == "second"
    (left,) = tables.unused_versions(spark, "t").collect()
    assert left.arquivos >= 3 and spark.read.parquet(left.pasta).count() == 3

    other = second.withColumn("v", F.col("v").cast("string"))
    assert dict(tables.replace_table(other, "t", ["p"]).dtypes)["v"] == "string"


def test_the_command_line_loads_files_and_shows_the_log(spark, fresh_db, tmp_path):
    (tmp_path / "paises.csv").write_bytes(b'"105";"BRASIL"\n')
    assert main(["load", "--files", f"dim_pais={tmp_path}/paises.csv"]) == 0
    assert [tuple(r) for r in spark.table("dim_pais").collect()] == [("105", "BRASIL")]
    audit.create_audit_table(spark)
    for day, rule in ((1, "Volume (Min 1)"), (2, "Completude (cod_pais)"), (3, "Volume (Min 1)")):
        verdict = SimpleNamespace(regra=rule, vlr_regra=str(day), passou=True)
        audit.append(audit.verdict_rows(spark, "dim_pais", "N/A", "FULL_LOAD", datetime(2026, 1, day, tzinfo=timezone.utc), [verdict]))
    assert [r.vlr_regra for r in audit.newest_of_family(spark, "Volume").collect()] == ["3", "1"]
    assert main(["log", "--family", "Completude"]) == 0
    with pytest.raises(SystemExit):
        main(["check"])


def test_each_member_of_an_archive_has_a_task_of_its_own(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.mkdir("folder")
        for k in range(12):
            archive.writestr(f"folder/{k}.csv", f'"{k}";"é"\n\n"{k}";\n'.encode("iso-8859-1"))
    lines = zipped.zipped_lines(spark, str(tmp_path))
    assert sorted(r.linha for r in lines.collect()) == sorted(x for k in range(12) for x in (f'"{k}";"é"', f'"{k}";'))
    busy = lines.select(F.spark_partition_id().alias("task"), "membro").distinct().groupBy("task").count()
    assert busy.count() >= 10


def test_a_delivery_loads_several_tables_and_keeps_odd_lines(spark, fresh_db, small, tmp_path):
    paths, expected = {}, []
    for layout in (layouts.dimension_layout("PAISCSV"), layouts.TEN_DAY_REVENUE):
        raw = extracts.read_extract(spark, small, layout.extract)
        rows = (raw.where(layout.row_filter()) if layout.row_filter else raw).collect()
        paths[layout.table] = str(tmp_path / f"{layout.table}.csv")
        (tmp_path / f"{layout.table}.csv").write_bytes(_lines(rows, file_loads.file_columns(layout)) + b"X;Y;Z\n")
        loaded = loads.convert(raw, layout).collect()
        expected += [(layout.table, False, [None if v is None else str(v) for v in r]) for r in loaded]
        expected.append((layout.table, True, ["X;Y;Z"]))
    found = file_loads.load_delivery(spark, paths)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    with pytest.raises(ValueError):
        file_loads.load_delivery(spark, {"outra": "x"})
