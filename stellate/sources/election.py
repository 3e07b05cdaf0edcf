"""Staging of the electoral extracts and the city census lines.

The extracts are delimited text bound by position, so every column is text.
Staging turns blank values into NULL and cuts text to the 256-byte column
width; nothing else changes.  Census lines are JSON objects whose keys are
matched to columns in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.checks import json_object, strict_cast
from stellate.functions.text import blank_to_null, truncate_utf8

# Columns of the candidacy extract, in file order.
CANDIDACY_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "cd_tipo_eleicao", "nm_tipo_eleicao",
    "nr_turno", "cd_eleicao", "ds_eleicao", "dt_eleicao", "tp_abrangencia", "sg_uf", "sg_ue", "nm_ue", "cd_cargo",
    "ds_cargo", "sq_candidato", "nr_candidato", "nm_candidato", "nm_urna_candidato", "nm_social_candidato",
    "nr_cpf_candidato", "nm_email", "cd_situacao_candidatura", "ds_situacao_candidatura",
    "cd_detalhe_situacao_cand", "ds_detalhe_situacao_cand", "tp_agremiacao", "nr_partido", "sg_partido",
    "nm_partido", "sq_coligacao", "nm_coligacao", "ds_composicao_coligacao", "cd_nacionalidade",
    "ds_nacionalidade", "sg_uf_nascimento", "cd_municipio_nascimento", "nm_municipio_nascimento",
    "dt_nascimento", "nr_idade_data_posse", "nr_titulo_eleitoral_candidato", "cd_genero", "ds_genero",
    "cd_grau_instrucao", "ds_grau_instrucao", "cd_estado_civil", "ds_estado_civil", "cd_cor_raca", "ds_cor_raca",
    "cd_ocupacao", "ds_ocupacao", "vr_despesa_max_campanha", "cd_sit_tot_turno", "ds_sit_tot_turno",
    "st_reeleicao", "st_declarar_bens", "nr_protocolo_candidatura", "nr_processo",
    "cd_situacao_candidato_pleito", "ds_situacao_candidato_pleito", "cd_situacao_candidato_urna",
    "ds_situacao_candidato_urna", "st_candidato_inserido_urna",
]

# Columns of the per-section vote extract, in file order.
VOTE_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "cd_tipo_eleicao", "nm_tipo_eleicao", "nr_turno", "cd_eleicao",
    "ds_eleicao", "dt_eleicao", "tp_abrangencia", "sg_uf", "sg_ue", "nm_ue", "cd_municipio", "nm_municipio",
    "nr_zona", "nr_secao", "cd_cargo", "ds_cargo", "nr_votavel", "nm_votavel", "qt_votos",
]

# Columns of the voter-roll extract, in file order.
ELECTORATE_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "nr_turno", "cd_eleicao", "ds_eleicao", "dt_eleicao", "sg_uf",
    "cd_municipio", "nm_municipio", "nr_zona", "nr_secao", "qt_eleitor",
]

# Census keys bound to staging columns (matched in any case).
CENSUS_TEXT = ["city", "state"]
CENSUS_COUNTS = ["ibge_res_pop", "ibge_res_pop_bras", "ibge_res_pop_estr", "ibge_du", "ibge_du_urban", "ibge_du_rural"]
CENSUS_COLUMNS = CENSUS_TEXT + ["capital"] + CENSUS_COUNTS


def _bind_by_position(raw: DataFrame, columns: list[str]) -> DataFrame:
    if raw.columns == columns:
        return raw
    if len(raw.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, found {len(raw.columns)}")
    return raw.toDF(*columns)


def stage_text_columns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Bind ``raw`` to ``columns`` by position; NULL blanks and cut text to 256 bytes."""
    bound = _bind_by_position(raw, columns)
    return bound.select(*[truncate_utf8(blank_to_null(F.col(c).cast("string"))).alias(c) for c in columns])


def stage_candidacies(raw: DataFrame) -> DataFrame:
    """The candidacy extract as 63 staged text columns."""
    return stage_text_columns(raw, CANDIDACY_COLUMNS)


def stage_vote_tallies(raw: DataFrame) -> DataFrame:
    """The per-section vote extract as 22 staged text columns."""
    return stage_text_columns(raw, VOTE_COLUMNS)


def stage_section_electorate(raw: DataFrame) -> DataFrame:
    """The voter-roll extract, registered voters per section, as 13 staged text columns."""
    return stage_text_columns(raw, ELECTORATE_COLUMNS)


def _census_flag(text: Column, written_as_text: Column) -> Column:
    """JSON true/false, or 1/0 as a number or text, to a boolean; anything else fails."""
    lowered = F.lower(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("boolean"))
        .when(written_as_text & lowered.isin("true", "false"),
              F.raise_error(F.concat(F.lit("capital flag is text: "), text)).cast("boolean"))
        .when(lowered.isin("true", "1"), F.lit(True))
        .when(lowered.isin("false", "0"), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit("invalid capital flag: "), text)).cast("boolean"))
    )


def stage_city_census(census_lines: DataFrame) -> DataFrame:
    """Census JSON lines bound to typed columns, keys matched in any case.

    Other keys are ignored; blank text is NULL; counts accept a JSON integer or
    a string holding one; an invalid line or value fails the job.
    """
    def any_case(values: Column) -> Column:
        return F.transform_keys(values, lambda key, _: F.lower(key))

    texts = census_lines.select("line", json_object(F.col("line"), T.MapType(T.StringType(), T.StringType())).alias("m"))
    # Text values look like others in the map; a flag must be a JSON boolean or number, or a number as text.
    typed = any_case(F.try_parse_json("line").cast("map<string,variant>"))
    kind = F.schema_of_variant(F.try_element_at(typed, F.lit("capital")))
    lowered = texts.select(any_case(F.col("m")).alias("m"), (kind == "STRING").alias("text_flag"))
    cols = [blank_to_null(F.try_element_at(F.col("m"), F.lit(c))).alias(c) for c in CENSUS_TEXT]
    cols.append(_census_flag(blank_to_null(F.try_element_at(F.col("m"), F.lit("capital"))), F.col("text_flag")).alias("capital"))
    cols += [strict_cast(blank_to_null(F.try_element_at(F.col("m"), F.lit(c))), "int", c).alias(c) for c in CENSUS_COUNTS]
    return lowered.select(*cols)
