"""Corporate groups against a brute-force union-find, name normalisation, approximate statistics."""

from __future__ import annotations

import random
from itertools import combinations
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.plans import approx, groups, names
from lakecheck.sources import extracts


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_components_match_union_find_on_a_long_chain(spark):
    # Made-up links: a chain of 40 roots, a star, a self link and an isolated pair.
    links = [(f"{i:08d}", f"{i + 1:08d}") for i in range(40)]
    links += [("90000000", f"9000{i:04d}") for i in range(1, 30)]
    links += [("77777777", "77777777"), ("55555555", "44444444")]
    edges = spark.createDataFrame(links, "a string, b string")
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    got = {r["node"]: r["label"] for r in groups.connected_components(both).collect()}
    expected = _union_find(links)
    assert got == {n: g for n, (g, _) in expected.items()}


def test_components_on_partner_links(spark, small):
    partners = extracts.read_extract(spark, small, extracts.PARTNERS)
    got = {(r[0], r[1], r[2]) for r in groups.group_components(partners).collect()}
    links = [(r[0], r[1]) for r in groups.ownership_links(partners).collect()]
    expected = {(n, g, s) for n, (g, s) in _union_find(links).items()}
    assert got == expected


def test_name_normalisation_groups_spelling_variants(spark):
    # Made-up company names.
    rows = [
        ("00000001", "Açaí  Comércio LTDA"),
        ("00000002", "ACAI COMERCIO LTDA"),
        ("00000003", " acaí comércio ltda."),
        ("00000004", "Outra Empresa"),
        ("00000004", "OUTRA EMPRESA"),
        ("00000005", None),
    ]
    df = spark.createDataFrame(rows, "cd_cnpj_basico string, nm_razao_social string")
    got = {(r.cd_cnpj_basico, r.raizes) for r in names.near_duplicates(df).collect()}
    assert got == {("00000001", 3), ("00000002", 3), ("00000003", 3)}


def test_approx_distinct_within_five_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    tables = {n: extracts.read_extract(spark, sf, n) for n in extracts.REGISTRY_EXTRACTS}
    est = {(r[0], r[1]): r[2] for r in approx.distinct_roots(tables).collect()}
    for n, df in tables.items():
        for month, exact in df.groupBy("anomes").agg(F.count_distinct("cd_cnpj_basico")).collect():
            assert abs(est[(n, month)] - exact) <= 0.05 * exact


def test_capital_quantiles_rank_error(spark, data_dir):
    companies = extracts.read_extract(spark, f"{data_dir}/sf0.01", extracts.COMPANIES)
    result = {r["anomes"]: r for r in approx.capital_quantiles(companies).collect()}
    for month, row in result.items():
        values = sorted(
            r[0]
            for r in companies.where(F.col("anomes") == month)
            .select(parse.decimal_comma(F.col("vl_capital_social")))
            .collect()
            if r[0] is not None
        )
        n = len(values)
        assert row["linhas"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_top_municipalities_exact_counts(spark, small):
    est = extracts.read_extract(spark, small, extracts.ESTABLISHMENTS)
    top = approx.top_municipalities(est).collect()
    exact = dict(
        est.where((F.col("anomes") == "202512") & F.col("cd_municipio").isNotNull())
        .groupBy("cd_municipio").count().collect()
    )
    assert len(top) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert r[1] == exact[r[0]] and exact[r[0]] >= tenth


def test_sampled_email_share_is_a_one_percent_bernoulli_sample(spark, data_dir):
    est = extracts.read_extract(spark, f"{data_dir}/sf0.1", extracts.ESTABLISHMENTS)
    month_rows = est.where(F.col("anomes") == "202512").count()
    row = approx.sampled_email_share(est).first()
    assert abs(row["amostra"] - 0.01 * month_rows) <= 0.2 * 0.01 * month_rows
    assert 0.0 <= row["pct_estimado"] <= 100.0


def test_every_pair_of_names_one_letter_apart_is_in_one_group(spark):
    draw = random.Random(11)
    texts = {"".join(draw.choices("AB1 ", k=draw.randint(8, 10))).strip() for _ in range(150)}
    texts = sorted({" ".join(t.split()) for t in texts} | {"PADARIA CENTRAL", "PADARIA CENTRALL", "PADARAI CENTRAL", "LOJA NUMERO 12", "LOJA NUMERO 13", "ABC", "ABD"})
    shorter = {t: {t} | {t[:k] + t[k + 1 :] for k, c in enumerate(t) if c.isalpha()} for t in texts}
    group = {t: t for t in texts}
    for _ in texts:
        for a, b in combinations([t for t in texts if len(t) >= 8], 2):
            if shorter[a] & shorter[b]:
                group[a] = group[b] = min(group[a], group[b])
    expected = {t: g for t, g in group.items() if list(group.values()).count(g) > 1}
    frame = spark.createDataFrame([(f"{k:08d}", t) for k, t in enumerate(texts)], "cd_cnpj_basico string, nm_razao_social string")
    assert {r.nome_normalizado: r.grupo for r in names.near_duplicates(frame).collect()} == expected
    assert expected["PADARIA CENTRALL"] == "PADARAI CENTRAL" and not expected.keys() & {"LOJA NUMERO 12", "ABC"}


def test_letters_with_strokes_are_folded(spark):
    frame = spark.createDataFrame([("1", "KØBENHAVN"), ("2", "Kobenhavn."), ("3", "K BENHAVN X")], "cd_cnpj_basico string, nm_razao_social string")
    assert {r.cd_cnpj_basico for r in names.near_duplicates(frame).collect()} == {"1", "2"}
