"""Layouts: how each raw extract becomes a typed, documented table.

A layout names the target table, its partition keys, its description, and for every output column
the raw field it comes from, the conversion applied and a description. One generic loader
(:mod:`lakecheck.plans.loads`) applies any layout as a single projection, so each load is one scan,
one narrow stage and one write.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecheck.functions import parse
from lakecheck.sources import extracts


def as_text(c: Column) -> Column:
    return c.cast("string")


def lower_text(c: Column) -> Column:
    return F.lower(c)


@dataclass(frozen=True)
class Field:
    name: str
    description: str
    convert: Callable[[Column], Column] = as_text
    source: str | None = None  # raw column, when it differs from ``name``

    def expr(self) -> Column:
        return self.convert(F.col(self.source or self.name)).alias(self.name)


@dataclass(frozen=True)
class Layout:
    table: str
    extract: str
    description: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    row_filter: Callable[[], Column] | None = field(default=None, compare=False)
    # Shuffle rows by partition key before writing. Worth it for tables with many small partitions
    # (each task would otherwise write a file per partition); not for a few huge monthly partitions,
    # where every task writes its own share without moving the table across the network.
    cluster_on_write: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def comments(self) -> dict[str, str]:
        return {f.name: f.description for f in self.fields}


# Code lists: kind of lookup file -> (table, code column, description column, what it lists).
DIMENSIONS = {
    "CNAECSV": ("dim_cnae", "cd_cnae", "ds_cnae", "economic activity codes (CNAE)"),
    "MOTICSV": (
        "dim_motivo_situacao_cadastral",
        "cod_motivo_situacao",
        "desc_motivo_situacao",
        "reasons for a registration status",
    ),
    "MUNICCSV": ("dim_municipio", "cod_municipio", "nome_municipio", "municipalities of the tax registry"),
    "NATJUCSV": (
        "dim_natureza_juridica",
        "cod_natureza_juridica",
        "nome_natureza_juridica",
        "legal natures of companies",
    ),
    "PAISCSV": ("dim_pais", "cod_pais", "nome_pais", "countries"),
    "QUALSCSV": (
        "dim_qualificacao_socio",
        "cod_qualificacao_socio",
        "nome_qualificacao_socio",
        "roles of partners and legal representatives",
    ),
}


def dimension_layout(kind: str) -> Layout:
    table, code, desc, what = DIMENSIONS[kind]
    return Layout(
        table=table,
        extract=extracts.LOOKUPS,
        description=f"Code list of {what}, replaced on every load.",
        fields=(
            Field(code, "Code as published, leading zeros kept", source="codigo"),
            Field(desc, "Description as published", source="descricao"),
        ),
        row_filter=lambda kind=kind: F.col("tipo_arquivo") == kind,
    )


MONTH = Field("anomes", "Snapshot month (yyyyMM) the row was delivered for")

COMPANIES = Layout(
    table="fato_empresas",
    extract=extracts.COMPANIES,
    description="Monthly snapshots of registered companies, one partition per month.",
    fields=(
        Field("cd_cnpj_basico", "Company root: first 8 digits of the tax id"),
        Field("nm_razao_social", "Registered company name"),
        Field("cd_natureza_juridica", "Legal nature code", parse.strict_int),
        Field("cd_qualificacao_responsavel", "Role code of the person responsible", parse.decimal_comma_int),
        Field("vl_capital_social", "Declared share capital", parse.decimal_comma),
        Field("cd_porte_empresa", "Size class: 00, 01, 03 or 05"),
        Field("ds_ente_federativo", "Federative body, only for public bodies"),
        MONTH,
    ),
    partition_by=("anomes",),
)

_ESTABLISHMENT_TEXT = (
    ("cd_cnpj_basico", "Company root: first 8 digits of the tax id"),
    ("cd_cnpj_ordem", "Establishment number within the company, 0001 for the head office"),
    ("cd_cnpj_dv", "Check digits of the tax id"),
    ("cd_matriz_filial", "1 head office, 2 branch"),
    ("nm_fantasia", "Trade name"),
    ("cd_situacao_cadastral", "Registration status: 01, 02, 03, 04 or 08"),
    ("dt_situacao_cadastral", "Date of the registration status, yyyyMMdd text"),
    ("cd_motivo_situacao_cadastral", "Reason code of the registration status"),
    ("nm_cidade_exterior", "City abroad, for establishments outside the country"),
    ("cd_pais", "Country code, for establishments abroad"),
    ("dt_inicio_atividade", "Start of activity, yyyyMMdd text"),
    ("cd_cnae_principal", "Main activity code"),
    ("cd_cnae_secundaria", "Secondary activity codes, comma separated"),
    ("ds_tipo_logradouro", "Street type"),
    ("nm_logradouro", "Street name"),
    ("nr_logradouro", "Street number, may be S/N"),
    ("ds_complemento", "Address complement"),
    ("nm_bairro", "District"),
    ("nr_cep", "Postcode"),
    ("sg_uf", "State"),
    ("cd_municipio", "Municipality code of the registry"),
    ("nr_ddd1", "Area code of phone 1"),
    ("nr_telefone1", "Phone 1"),
    ("nr_ddd2", "Area code of phone 2"),
    ("nr_telefone2", "Phone 2"),
    ("nr_ddd_fax", "Area code of the fax"),
    ("nr_fax", "Fax"),
)

ESTABLISHMENTS = Layout(
    table="fato_estabelecimentos",
    extract=extracts.ESTABLISHMENTS,
    description="Monthly snapshots of establishments (head offices and branches), one partition per month.",
    fields=tuple(Field(n, d) for n, d in _ESTABLISHMENT_TEXT)
    + (
        Field("ds_email", "E-mail address, lower-cased", lower_text),
        Field("ds_situacao_especial", "Special status"),
        Field("dt_situacao_especial", "Date of the special status, yyyyMMdd text"),
        MONTH,
    ),
    partition_by=("anomes",),
)

PARTNERS = Layout(
    table="fato_socios",
    extract=extracts.PARTNERS,
    description="Monthly snapshots of company partners, one partition per month.",
    fields=(
        Field("cd_cnpj_basico", "Company root the partner belongs to"),
        Field("cd_identificador_socio", "Partner kind: 1 company, 2 person, 3 foreign", parse.strict_int),
        Field("nm_socio_razao_social", "Partner name"),
        Field("nr_cpf_cnpj_socio", "Partner document: company id or masked person id"),
        Field("cd_qualificacao_socio", "Partner role code", parse.strict_int),
        Field("dt_entrada_sociedade", "Date the partner joined, yyyyMMdd text"),
        Field("cd_pais_socio_estrangeiro", "Country of a foreign partner"),
        Field("nr_cpf_representante_legal", "Masked id of the legal representative"),
        Field("nm_representante_legal", "Name of the legal representative"),
        Field("cd_qualificacao_representante_legal", "Role code of the legal representative", parse.strict_int),
        Field("cd_faixa_etaria", "Age band 0 to 9", parse.strict_int),
        MONTH,
    ),
    partition_by=("anomes",),
)

# The 42 revenue columns of the monthly state revenue extract, in file order.
STATE_REVENUE_MONEY = (
    "vl_imposto_importacao", "vl_imposto_exportacao", "vl_ipi_fumo", "vl_ipi_bebidas",
    "vl_ipi_automoveis", "vl_ipi_vinculado_importacao", "vl_ipi_outros", "vl_irpf",
    "vl_irpj_entidades_financeiras", "vl_irpj_demais_empresas", "vl_irrf_rendimentos_trabalho",
    "vl_irrf_rendimentos_capital", "vl_irrf_remessas_exterior", "vl_irrf_outros_rendimentos",
    "vl_iof", "vl_itr", "vl_ipmf", "vl_cpmf", "vl_cofins_total", "vl_cofins_financeiras",
    "vl_cofins_demais", "vl_pis_pasep_total", "vl_pis_pasep_financeiras", "vl_pis_pasep_demais",
    "vl_csll_total", "vl_csll_financeiras", "vl_csll_demais", "vl_cide_combustiveis_nao_dedutivel",
    "vl_cide_combustiveis", "vl_cpsss_antigo", "vl_cpsss_atual", "vl_fundaf", "vl_refis",
    "vl_paes", "vl_retencao_fonte_lei_10833", "vl_pagamento_unificado",
    "vl_outras_receitas_administradas", "vl_demais_receitas", "vl_receita_previdenciaria_total",
    "vl_receita_previdenciaria_propria", "vl_receita_previdenciaria_demais",
    "vl_receitas_outros_orgaos",
)

STATE_REVENUE = Layout(
    table="fato_arrecadacao_uf",
    extract=extracts.STATE_REVENUE,
    description="Federal tax revenue by state and month, money parsed from Brazilian notation.",
    fields=(
        Field("nu_ano", "Year", parse.strict_int),
        Field("nu_mes", "Month 1..12 as delivered, without padding"),
        Field("sg_uf", "State"),
    )
    + tuple(
        Field(c, f"Revenue '{c[3:]}' in BRL; NULL where the text was not a number", parse.lenient_money)
        for c in STATE_REVENUE_MONEY
    ),
    partition_by=("nu_ano", "nu_mes"),
    cluster_on_write=True,
)

# The six amounts of the ten-day revenue extract, in file order.
TEN_DAY_MONEY = (
    "vl_arrecadacao_bruta", "vl_retificacao", "vl_compensacao",
    "vl_restituicao", "vl_outros", "vl_arrecadacao_liquida",
)

TEN_DAY_REVENUE = Layout(
    table="fato_arrecadacao_ir_ipi",
    extract=extracts.TEN_DAY_REVENUE,
    description="Income (IR) and excise (IPI) tax revenue by ten-day period.",
    fields=(
        Field("ds_tributo", "Tax: IR or IPI", parse.trim_spaces),
        Field("nu_ano", "Year", parse.strict_int),
        Field("nu_mes", "Month 1..12 as delivered"),
        Field("nu_decendio", "Ten-day period 1, 2 or 3"),
        Field("vl_arrecadacao_bruta", "Gross revenue", parse.lenient_money),
        Field("vl_retificacao", "Rectifications", parse.lenient_money),
        Field("vl_compensacao", "Compensations", parse.lenient_money),
        Field("vl_restituicao", "Refunds", parse.lenient_money),
        Field("vl_outros", "Other adjustments", parse.lenient_money),
        Field("vl_arrecadacao_liquida", "Net revenue: gross - rectification - compensation - refund + other",
              parse.lenient_money),
    ),
    partition_by=("nu_ano", "nu_mes"),
    cluster_on_write=True,
)

# Text fields of the hospital bed extract, in file order.
HOSPITAL_TEXT = (
    ("COMP", "Reference month, yyyyMM"),
    ("REGIAO", "Region"),
    ("UF", "State"),
    ("MUNICIPIO", "Municipality"),
    ("MOTIVO_DESABILITACAO", "Reason the facility was disabled"),
    ("CNES", "Facility id (7 digits)"),
    ("NOME_ESTABELECIMENTO", "Facility name"),
    ("RAZAO_SOCIAL", "Registered name of the operator"),
    ("TP_GESTAO", "Management type"),
    ("CO_TIPO_UNIDADE", "Unit type code"),
    ("DS_TIPO_UNIDADE", "Unit type"),
    ("NATUREZA_JURIDICA", "Legal nature code"),
    ("DESC_NATUREZA_JURIDICA", "Legal nature"),
    ("NO_LOGRADOURO", "Street"),
    ("NU_ENDERECO", "Street number"),
    ("NO_COMPLEMENTO", "Address complement"),
    ("NO_BAIRRO", "District"),
    ("CO_CEP", "Postcode"),
    ("NU_TELEFONE", "Phone"),
    ("NO_EMAIL", "E-mail"),
)

# Bed count fields of the hospital bed extract, in file order.
HOSPITAL_COUNTS = (
    "LEITOS_EXISTENTE", "LEITOS_SUS", "UTI_TOTAL_EXIST", "UTI_TOTAL_SUS",
    "UTI_ADULTO_EXIST", "UTI_ADULTO_SUS", "UTI_PEDIATRICO_EXIST", "UTI_PEDIATRICO_SUS",
    "UTI_NEONATAL_EXIST", "UTI_NEONATAL_SUS", "UTI_QUEIMADO_EXIST", "UTI_QUEIMADO_SUS",
    "UTI_CORONARIANA_EXIST", "UTI_CORONARIANA_SUS",
)

HOSPITAL_FIELDS = tuple(n for n, _ in HOSPITAL_TEXT) + HOSPITAL_COUNTS


def _count_description(name: str) -> str:
    kind = "beds available to the public system" if name.endswith("SUS") else "existing beds"
    scope = name.rsplit("_", 1)[0].replace("_", " ").lower()
    return f"Count of {kind} ({scope}); NULL where the text was not an integer"


HOSPITAL_BEDS = Layout(
    table="fato_leitos_hospitalares",
    extract=extracts.HOSPITAL_BEDS,
    description="Hospital beds by facility and month.",
    fields=tuple(Field(n, d) for n, d in HOSPITAL_TEXT)
    + tuple(Field(c, _count_description(c), parse.lenient_int) for c in HOSPITAL_COUNTS),
    partition_by=("COMP",),
    cluster_on_write=True,
)

FACTS = (COMPANIES, ESTABLISHMENTS, PARTNERS, STATE_REVENUE, TEN_DAY_REVENUE, HOSPITAL_BEDS)
REGISTRY_FACTS = (COMPANIES, ESTABLISHMENTS, PARTNERS)


def all_layouts() -> list[Layout]:
    return [dimension_layout(k) for k in DIMENSIONS] + list(FACTS)


def layout_for(table: str) -> Layout:
    for layout in all_layouts():
        if layout.table == table:
            return layout
    raise KeyError(table)
