"""DuckDB SQL stating what the election queries return, used to test them.

The SQL runs over the raw tables registered as views under their own names
(``candidacies``, ``vote_tallies``, ``city_census``).  Staging is written as
CTEs in which blank values (empty or only spaces, tabs, CR, LF) become NULL;
the columns these queries read are short codes and names, so the 256-byte
cut never applies to them.
"""

from __future__ import annotations

from stellate.functions.recode import (
    COVERAGE_TYPE,
    EDUCATIONAL_LEVEL,
    GENDER,
    MARITAL_STATUS,
    OFFICE,
    SKIN_COLOR,
)
from stellate.sources.election import CANDIDACY_COLUMNS, VOTE_COLUMNS

_BLANKS = "chr(32) || chr(9) || chr(13) || chr(10)"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _staged(table: str, columns: list[str]) -> str:
    cols = ", ".join(f"CASE WHEN trim({c}, {_BLANKS}) = '' THEN NULL ELSE {c} END AS {c}" for c in columns)
    return f"SELECT {cols} FROM {table}"


def _case(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {col} {whens} END"


STAGED = f"sv AS ({_staged('vote_tallies', VOTE_COLUMNS)}), sc AS ({_staged('candidacies', CANDIDACY_COLUMNS)})"

FACT_VOTES_BODY = """
SELECT CAST(strptime(v.dt_eleicao, '%d/%m/%Y') AS DATE) AS date,
       md5(v.nr_zona || '-' || v.nr_secao || '-' || v.cd_municipio) AS location_id,
       md5(v.tp_abrangencia || '-' || v.ds_cargo || '-' || v.nr_turno) AS election_id,
       c.nr_cpf_candidato AS candidate_id,
       CASE WHEN c.nr_cpf_candidato IS NULL AND (v.nr_votavel IS NULL OR v.nr_votavel NOT IN ('95', '96'))
            THEN CAST(v.nr_votavel AS INTEGER) END AS party_id,
       CASE WHEN c.nr_cpf_candidato IS NOT NULL THEN 'candidate'
            WHEN v.nr_votavel = '95' THEN 'blank_vote'
            WHEN v.nr_votavel = '96' THEN 'null_vote'
            ELSE 'party' END AS vote_type,
       CAST(v.qt_votos AS INTEGER) AS vote_amount
FROM sv v
LEFT JOIN (SELECT DISTINCT nr_candidato, cd_eleicao, cd_cargo, sg_uf, sg_ue, nr_cpf_candidato, ano_eleicao FROM sc) c
  ON v.nr_votavel = c.nr_candidato AND v.cd_eleicao = c.cd_eleicao AND v.cd_cargo = c.cd_cargo
 AND v.sg_uf = c.sg_uf AND v.sg_ue = c.sg_ue
"""

DIM_CANDIDATE_BODY = f"""
SELECT cpf_number, name, email, birth_date, voter_registration_number, marital_status, skin_color, gender,
       educational_level
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cpf_number
      ORDER BY extracted_at DESC NULLS FIRST, name ASC NULLS LAST, email ASC NULLS LAST, birth_date ASC NULLS LAST,
               voter_registration_number ASC NULLS LAST, marital_status ASC NULLS LAST, skin_color ASC NULLS LAST,
               gender ASC NULLS LAST, educational_level ASC NULLS LAST) AS rn
  FROM (
    SELECT strptime(dt_geracao || ' ' || hh_geracao, '%d/%m/%Y %H:%M:%S') AS extracted_at,
           nr_cpf_candidato AS cpf_number,
           coalesce(nullif(nm_social_candidato, '#NULO#'), nm_candidato) AS name,
           nm_email AS email,
           CAST(strptime(dt_nascimento, '%d/%m/%Y') AS DATE) AS birth_date,
           nr_titulo_eleitoral_candidato AS voter_registration_number,
           {_case('ds_estado_civil', MARITAL_STATUS)} AS marital_status,
           {_case('ds_cor_raca', SKIN_COLOR)} AS skin_color,
           {_case('ds_genero', GENDER)} AS gender,
           {_case('ds_grau_instrucao', EDUCATIONAL_LEVEL)} AS educational_level
    FROM sc WHERE nr_cpf_candidato <> '000000000-4'))
WHERE rn = 1
"""

DIM_ELECTION_BODY = f"""
SELECT DISTINCT md5(tp_abrangencia || '-' || ds_cargo || '-' || CAST(CAST(nr_turno AS INTEGER) AS VARCHAR)) AS id,
       {_case('tp_abrangencia', COVERAGE_TYPE)} AS coverage_type,
       {_case('ds_cargo', OFFICE)} AS office,
       CAST(nr_turno AS INTEGER) AS round
FROM sv
"""


def _party(order: str) -> str:
    return f"""
SELECT CAST(nr_partido AS INTEGER) AS id, party_name, abbreviation FROM (
  SELECT nr_partido, nm_partido AS party_name, sg_partido AS abbreviation,
         row_number() OVER (PARTITION BY CAST(nr_partido AS INTEGER)
                            ORDER BY {order}, nm_partido ASC NULLS LAST, sg_partido ASC NULLS LAST) AS rn
  FROM sc) WHERE rn = 1
"""


DIM_DATE_SQL = f"""WITH {STAGED}
SELECT DISTINCT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week
FROM (SELECT CAST(strptime(dt_eleicao, '%d/%m/%Y') AS DATE) AS d FROM sv)"""

DIM_LOCATION_SQL = f"""WITH {STAGED}
SELECT DISTINCT md5(nr_zona || '-' || nr_secao || '-' || cd_municipio) AS id,
       CAST(nr_zona AS INTEGER) AS electoral_zone, CAST(nr_secao AS INTEGER) AS electoral_section,
       nm_municipio AS city, sg_uf AS state
FROM sv"""

DIM_ELECTION_SQL = f"WITH {STAGED} {DIM_ELECTION_BODY}"
DIM_CANDIDATE_SQL = f"WITH {STAGED} {DIM_CANDIDATE_BODY}"
DIM_PARTY_SQL = f"WITH {STAGED} {_party('dt_eleicao DESC NULLS FIRST')}"
_CHRONOLOGICAL = "strptime(dt_eleicao, '%d/%m/%Y') DESC NULLS LAST"
DIM_PARTY_CHRONOLOGICAL_SQL = f"WITH {STAGED} {_party(_CHRONOLOGICAL)}"
FACT_VOTES_SQL = f"WITH {STAGED} {FACT_VOTES_BODY}"

DISTINCT_CANDIDACIES_SQL = f"""WITH {STAGED}
SELECT DISTINCT nr_candidato, cd_eleicao, cd_cargo, sg_uf, sg_ue, nr_cpf_candidato, ano_eleicao FROM sc"""

VOTES_BY_GENDER_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), cand AS ({DIM_CANDIDATE_BODY})
SELECT d.gender, CAST(count(f.vote_amount) AS BIGINT) AS vote_count, CAST(sum(f.vote_amount) AS BIGINT) AS vote_sum
FROM fact f LEFT JOIN cand d ON f.candidate_id = d.cpf_number
WHERE f.vote_type = 'candidate' AND d.gender IS NOT NULL
GROUP BY d.gender"""

VOTES_BY_PARTY_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), party AS ({_party('dt_eleicao DESC NULLS FIRST')})
SELECT f.party_id, p.party_name, p.abbreviation, CAST(count(*) AS BIGINT) AS tallies,
       CAST(sum(f.vote_amount) AS BIGINT) AS vote_sum
FROM fact f LEFT JOIN party p ON f.party_id = p.id
WHERE f.vote_type = 'party'
GROUP BY f.party_id, p.party_name, p.abbreviation"""

VOTE_TYPE_TOTALS_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), el AS ({DIM_ELECTION_BODY})
SELECT f.election_id, f.vote_type, e.coverage_type, e.office, e.round, CAST(count(*) AS BIGINT) AS tallies,
       CAST(sum(f.vote_amount) AS BIGINT) AS vote_sum
FROM fact f LEFT JOIN el e ON f.election_id = e.id
GROUP BY f.election_id, f.vote_type, e.coverage_type, e.office, e.round"""

ORPHAN_FACT_CANDIDATES_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), cand AS ({DIM_CANDIDATE_BODY})
SELECT candidate_id, CAST(count(*) AS BIGINT) AS tallies, CAST(sum(vote_amount) AS BIGINT) AS vote_sum
FROM fact WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT cpf_number FROM cand)
GROUP BY candidate_id"""

ORPHAN_FACT_ELECTIONS_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), el AS ({DIM_ELECTION_BODY})
SELECT election_id, CAST(count(*) AS BIGINT) AS tallies, CAST(sum(vote_amount) AS BIGINT) AS vote_sum
FROM fact WHERE election_id NOT IN (SELECT id FROM el)
GROUP BY election_id"""

SECTION_WINNERS_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}),
sums AS (SELECT date, location_id, election_id, candidate_id, CAST(sum(vote_amount) AS BIGINT) AS votes
         FROM fact WHERE vote_type = 'candidate' GROUP BY ALL)
SELECT date, location_id, election_id, candidate_id, votes, total FROM (
  SELECT *, CAST(sum(votes) OVER (PARTITION BY date, location_id, election_id) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY date, location_id, election_id
                            ORDER BY votes DESC NULLS LAST, candidate_id ASC) AS rn
  FROM sums) WHERE rn = 1"""

CANDIDATE_HISTORY_SQL = f"""WITH {STAGED}
SELECT nr_cpf_candidato, CAST(count(DISTINCT (cd_eleicao, cd_cargo, sg_ue)) AS BIGINT) AS candidacies,
       CAST(count(DISTINCT cd_eleicao) AS BIGINT) AS elections, CAST(count(DISTINCT ds_cargo) AS BIGINT) AS offices,
       min(CAST(ano_eleicao AS INTEGER)) AS first_year, max(CAST(ano_eleicao AS INTEGER)) AS last_year
FROM sc WHERE nr_cpf_candidato <> '000000000-4'
GROUP BY nr_cpf_candidato"""

MUNICIPALITY_VOTE_TOTALS_SQL = f"""WITH {STAGED}
SELECT cd_municipio, cd_eleicao, cd_cargo, min(nm_municipio) AS nm_municipio,
       CAST(count(DISTINCT (nr_zona, nr_secao)) AS BIGINT) AS sections, CAST(count(*) AS BIGINT) AS tallies,
       CAST(sum(CAST(qt_votos AS INTEGER)) AS BIGINT) AS votes,
       CAST(sum(CASE WHEN nr_votavel = '95' THEN CAST(qt_votos AS INTEGER) END) AS BIGINT) AS blank_votes,
       CAST(sum(CASE WHEN nr_votavel = '96' THEN CAST(qt_votos AS INTEGER) END) AS BIGINT) AS null_votes
FROM sv GROUP BY cd_municipio, cd_eleicao, cd_cargo"""

ORACLE_SQL: dict[str, str] = {
    "dim_date": DIM_DATE_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_election": DIM_ELECTION_SQL,
    "dim_candidate": DIM_CANDIDATE_SQL,
    "dim_party": DIM_PARTY_SQL,
    "dim_party_chronological": DIM_PARTY_CHRONOLOGICAL_SQL,
    "fact_votes": FACT_VOTES_SQL,
    "distinct_candidacies": DISTINCT_CANDIDACIES_SQL,
    "votes_by_gender": VOTES_BY_GENDER_SQL,
    "votes_by_party": VOTES_BY_PARTY_SQL,
    "vote_type_totals": VOTE_TYPE_TOTALS_SQL,
    "orphan_fact_candidates": ORPHAN_FACT_CANDIDATES_SQL,
    "orphan_fact_elections": ORPHAN_FACT_ELECTIONS_SQL,
    "section_winners": SECTION_WINNERS_SQL,
    "candidate_history": CANDIDATE_HISTORY_SQL,
    "municipality_vote_totals": MUNICIPALITY_VOTE_TOTALS_SQL,
}


def _blank_counts(columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count, "
            f"CAST(count(*) FILTER (WHERE {c} <> '' AND trim({c}, {_BLANKS}) = '') AS BIGINT) AS blank_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}, {_BLANKS}) = '') AS BIGINT) AS null_after "
            f"FROM candidacies"
        )
    return " UNION ALL ".join(parts)


BLANK_TO_NULL_CANDIDACIES_SQL = _blank_counts(CANDIDACY_COLUMNS)

VOTES_BY_CANDIDATE_ATTRIBUTE_SQL = f"""WITH {STAGED}, fact AS ({FACT_VOTES_BODY}), cand AS ({DIM_CANDIDATE_BODY}),
j AS (SELECT f.vote_amount, d.gender, d.skin_color, d.educational_level, d.marital_status
      FROM fact f LEFT JOIN cand d ON f.candidate_id = d.cpf_number WHERE f.vote_type = 'candidate')
SELECT attribute, value, CAST(count(vote_amount) AS BIGINT) AS vote_count, CAST(sum(vote_amount) AS BIGINT) AS vote_sum
FROM (SELECT 'gender' AS attribute, gender AS value, vote_amount FROM j
      UNION ALL SELECT 'skin_color', skin_color, vote_amount FROM j
      UNION ALL SELECT 'educational_level', educational_level, vote_amount FROM j
      UNION ALL SELECT 'marital_status', marital_status, vote_amount FROM j)
WHERE value IS NOT NULL
GROUP BY attribute, value"""

ORACLE_SQL["blank_to_null_candidacies"] = BLANK_TO_NULL_CANDIDACIES_SQL
ORACLE_SQL["votes_by_candidate_attribute"] = VOTES_BY_CANDIDATE_ATTRIBUTE_SQL


def _census_value(key: str) -> str:
    """The value of ``key`` in a census line, matching the key in any case."""
    return (f"(SELECT json_extract_string(line, '$.\"' || k || '\"') FROM unnest(json_keys(line)) AS t(k) "
            f"WHERE lower(k) = '{key}' LIMIT 1)")


def _census_text(key: str) -> str:
    v = _census_value(key)
    return f"CASE WHEN trim({v}, {_BLANKS}) = '' THEN NULL ELSE {v} END"


_COUNTS = ["ibge_res_pop", "ibge_res_pop_bras", "ibge_res_pop_estr", "ibge_du", "ibge_du_urban", "ibge_du_rural"]

STAGED_CENSUS = f"""
pop AS (SELECT {_census_text('city')} AS city, {_census_text('state')} AS state,
               CASE WHEN lower({_census_text('capital')}) IN ('true', '1') THEN true
                    WHEN lower({_census_text('capital')}) IN ('false', '0') THEN false END AS capital,
               {", ".join(f"CAST({_census_text(c)} AS INTEGER) AS {c}" for c in _COUNTS)}
        FROM city_census)
"""

DIM_CITY_BODY = """
SELECT DISTINCT md5(city || '-' || state) AS id, city, state, capital,
       ibge_res_pop AS residential_population, ibge_res_pop_bras AS brazilian_residential_population,
       ibge_res_pop_estr AS foreign_residential_population, ibge_du AS household_amount,
       ibge_du_urban AS urban_household_amount, ibge_du_rural AS rural_household_amount
FROM pop
"""

LINK_BODY = """
SELECT l.id AS location_id, l.city AS location_city, l.state, c.id AS city_id, c.city AS census_city,
       c.residential_population
FROM (SELECT DISTINCT md5(nr_zona || '-' || nr_secao || '-' || cd_municipio) AS id, nm_municipio AS city,
             sg_uf AS state FROM sv) l
LEFT JOIN dim_city c ON upper(l.state) = upper(c.state)
                    AND lower(strip_accents(l.city)) = lower(strip_accents(c.city))
"""

STAGE_CITY_CENSUS_SQL = f"WITH {STAGED_CENSUS} SELECT * FROM pop"
DIM_CITY_SQL = f"WITH {STAGED_CENSUS} {DIM_CITY_BODY}"
LOCATION_CITY_LINK_SQL = f"WITH {STAGED}, {STAGED_CENSUS}, dim_city AS ({DIM_CITY_BODY}) {LINK_BODY}"

VOTES_PER_RESIDENT_SQL = f"""WITH {STAGED}, {STAGED_CENSUS}, dim_city AS ({DIM_CITY_BODY}), link AS ({LINK_BODY}),
fact AS ({FACT_VOTES_BODY})
SELECT city_id, date, census_city, state, residential_population, vote_sum,
       CASE WHEN residential_population IS NOT NULL AND residential_population <> 0
            THEN vote_sum / residential_population END AS votes_per_resident
FROM (SELECT k.city_id, f.date, min(k.census_city) AS census_city, min(k.state) AS state,
             min(k.residential_population) AS residential_population, CAST(sum(f.vote_amount) AS BIGINT) AS vote_sum
      FROM fact f JOIN link k ON f.location_id = k.location_id
      WHERE k.city_id IS NOT NULL
      GROUP BY k.city_id, f.date)"""

ORACLE_SQL.update({
    "stage_city_census": STAGE_CITY_CENSUS_SQL,
    "dim_city": DIM_CITY_SQL,
    "location_city_link": LOCATION_CITY_LINK_SQL,
    "votes_per_resident": VOTES_PER_RESIDENT_SQL,
})
