"""Delimited and zipped extracts read back into exact text rows (files written by the test)."""

from __future__ import annotations

import os
import zipfile

from lakecheck.sources import delimited, zipped

COLUMNS = ["cd_cnpj_basico", "nm_razao_social", "vl_capital_social", "ds_ente_federativo"]

# Made-up company rows with the awkward cases: accents, a quoted delimiter, doubled quotes,
# a trailing backslash, a no-break space, an empty string and NULLs.
ROWS = [
    ("00000001", "AÇÃO; COMÉRCIO", "1500,50", None),
    ("00000002", 'BAR "DO ZÉ" ME', "0,00", ""),
    ("00000003", "FIM\\", None, "UNIÃO"),
    ("00000004", " ESPAÇO DUPLO  ", "10", "X"),
]


def _line(row) -> str:
    fields = []
    for v in row:
        fields.append("" if v is None else '"' + v.replace('"', '""') + '"')
    return ";".join(fields)


def _write(path: str, rows) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(("\n".join(_line(r) for r in rows) + "\n").encode("iso-8859-1"))


def test_delimited_round_trip_with_month_from_folder(spark, tmp_path):
    _write(str(tmp_path / "202511" / "a.csv"), ROWS[:2])
    _write(str(tmp_path / "202512" / "b.csv"), ROWS[2:])
    df = delimited.read_delimited(spark, f"{tmp_path}/*/*.csv", COLUMNS, period_column="anomes")
    got = sorted(tuple(r) for r in df.collect())
    expected = sorted([r + ("202511",) for r in ROWS[:2]] + [r + ("202512",) for r in ROWS[2:]])
    assert got == expected


def test_zipped_round_trip_in_parallel_across_archives(spark, tmp_path):
    parts = tmp_path / "parts"
    archives = tmp_path / "zips"
    archives.mkdir()
    for i, (month, rows) in enumerate([("202511", ROWS[:2]), ("202512", ROWS[2:]), ("202512", ROWS[:1])]):
        member = parts / f"m{i}.csv"
        _write(str(member), rows)
        with zipfile.ZipFile(archives / f"extrato_{month}_{i}.zip", "w") as zf:
            zf.write(member, arcname=f"m{i}.csv")
    df = zipped.read_zipped(
        spark, str(archives), COLUMNS, period_column="anomes", period_pattern=r"_([0-9]{6})_[0-9]+\.zip$"
    )
    got = sorted(tuple(r) for r in df.collect())
    expected = sorted(
        [r + ("202511",) for r in ROWS[:2]] + [r + ("202512",) for r in ROWS[2:]] + [ROWS[0] + ("202512",)]
    )
    assert got == expected


def test_header_line_is_skipped_when_the_source_has_one(spark, tmp_path):
    path = tmp_path / "202512" / "with_header.csv"
    os.makedirs(path.parent)
    header = ";".join(f'"{c}"' for c in COLUMNS)
    with open(path, "wb") as fh:
        fh.write((header + "\n" + _line(ROWS[0]) + "\n").encode("iso-8859-1"))
    df = delimited.read_delimited(spark, str(path), COLUMNS, header=True)
    assert [tuple(r) for r in df.collect()] == [ROWS[0]]
