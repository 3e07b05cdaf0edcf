"""Hand-built election extracts covering the edge cases of the vote fact and dimensions.

All names, numbers and ids below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.operators.quality import QualityGateError
from stellate.plans import audits, city, election, jobs
from stellate.sources.election import CANDIDACY_COLUMNS, VOTE_COLUMNS, stage_candidacies, stage_vote_tallies
from stellate.sources.music import parse_events
from stellate.sources.tables import TableStore


def _frame(spark, columns, rows):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


VOTE = {
    "dt_geracao": "10/01/2025", "hh_geracao": "06:02:55", "ano_eleicao": "2024", "nr_turno": "1",
    "cd_eleicao": "619", "dt_eleicao": "06/10/2024", "tp_abrangencia": "M", "sg_uf": "BA", "sg_ue": "24181",
    "cd_municipio": "24181", "nm_municipio": "TAQUARA", "nr_zona": "1", "nr_secao": "47", "cd_cargo": "13",
    "ds_cargo": "VEREADOR", "nr_votavel": "95", "qt_votos": "5",
}
CANDIDACY = {
    "dt_geracao": "01/10/2024", "hh_geracao": "10:00:00", "ano_eleicao": "2024", "nr_turno": "1",
    "cd_eleicao": "619", "dt_eleicao": "06/10/2024", "sg_uf": "BA", "sg_ue": "24181", "cd_cargo": "13",
    "ds_cargo": "VEREADOR", "nr_candidato": "13123", "nm_candidato": "ANA", "nm_social_candidato": "#NULO#",
    "nr_cpf_candidato": "11111111111", "nr_partido": "13", "sg_partido": "AB", "nm_partido": "Partido A",
    "dt_nascimento": "01/02/1980", "ds_genero": "FEMININO",
}


def votes(spark, *overrides):
    return stage_vote_tallies(_frame(spark, VOTE_COLUMNS, [{**VOTE, **o} for o in overrides]))


def candidacies(spark, *overrides):
    return stage_candidacies(_frame(spark, CANDIDACY_COLUMNS, [{**CANDIDACY, **o} for o in overrides]))


def test_vote_rules(spark):
    v = votes(spark, {"nr_votavel": "95"}, {"nr_votavel": "96"}, {"nr_votavel": "13"}, {"nr_votavel": "99999"},
              {"nr_votavel": None}, {"nr_votavel": "13123"})
    fact = election.build_fact_votes(v, candidacies(spark, {}))
    got = sorted(((r.vote_type, r.party_id, r.candidate_id) for r in fact.collect()), key=str)
    assert got == sorted([("blank_vote", None, None), ("null_vote", None, None), ("party", 13, None),
                          ("party", 99999, None), ("party", None, None), ("candidate", None, "11111111111")], key=str)


def test_substitution_repeats_the_tally(spark):
    cands = candidacies(spark, {}, {"nr_cpf_candidato": "22222222222"})
    fact = election.build_fact_votes(votes(spark, {"nr_votavel": "13123"}), cands)
    assert sorted(r.candidate_id for r in fact.collect()) == ["11111111111", "22222222222"]


def test_round_written_with_zero_is_an_orphan_election(spark):
    v = votes(spark, {"nr_turno": "01"})
    fact, dim = election.build_fact_votes(v, candidacies(spark, {})), election.build_dim_election(v)
    assert election.orphan_fact_elections_report(fact, dim).count() == 1
    assert dim.first().round == 1


def test_party_name_by_text_or_by_date(spark):
    cands = candidacies(spark, {"dt_eleicao": "15/11/2020", "nm_partido": "Old"},
                        {"dt_eleicao": "02/10/2022", "nm_partido": "New"})
    assert election.build_dim_party(cands).first().party_name == "Old"
    assert election.build_dim_party(cands, chronological=True).first().party_name == "New"


def test_candidate_latest_extract_and_null_time_wins(spark):
    cands = candidacies(spark, {"hh_geracao": "09:00:00", "nm_candidato": "EARLY"},
                        {"hh_geracao": "11:00:00", "nm_candidato": "LATE"})
    assert election.build_dim_candidate(cands).first().name == "LATE"
    cands = candidacies(spark, {"hh_geracao": None, "nm_candidato": "UNKNOWN TIME"},
                        {"hh_geracao": "11:00:00", "nm_candidato": "LATE"})
    row = election.build_dim_candidate(cands).first()
    assert (row.name, row.gender) == ("UNKNOWN TIME", "female")


def test_placeholder_and_unlisted_labels(spark):
    cands = candidacies(spark, {"nr_cpf_candidato": "000000000-4"}, {"ds_genero": "NÃO DIVULGÁVEL"})
    rows = election.build_dim_candidate(cands).collect()
    assert [(r.cpf_number, r.gender) for r in rows] == [("11111111111", None)]


def test_unlisted_office_fails_the_dimension(spark):
    with pytest.raises(Exception, match="office"):
        election.build_dim_election(votes(spark, {"ds_cargo": "XERIFE"})).collect()


def test_parts_of_the_fact_stay_small_with_few_shuffle_partitions(spark, workdir):
    candidacies(spark, {}).write.parquet(f"{workdir}/candidacies")
    sections = spark.range(0, 20000, 1, 8).select(F.col("id").cast("string").alias("nr_secao"))
    many = sections.join(F.broadcast(votes(spark, {}).drop("nr_secao")))
    changed = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
               "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        fact = jobs.spread_fact(many, spark.read.parquet(f"{workdir}/candidacies"))
        sizes = fact.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20000
    assert max(sizes) < 5000


def test_invalid_election_day_fails(spark):
    with pytest.raises(Exception, match="invalid day-first"):
        election.build_dim_date(votes(spark, {"dt_eleicao": "31/02/2022"})).collect()


def test_city_link_ignores_case_and_accents_and_keeps_states_apart(spark):
    loc = election.build_dim_location(votes(spark, {"nm_municipio": "SAO PAULO", "sg_uf": "SP"}))
    census = spark.createDataFrame(
        [("São Paulo", "SP", True, 100), ("São Paulo", "MG", False, 7)],
        "city string, state string, capital boolean, ibge_res_pop int",
    )
    staged = census.selectExpr("city", "state", "capital", "ibge_res_pop", *[
        f"CAST(NULL AS INT) AS {c}" for c in ["ibge_res_pop_bras", "ibge_res_pop_estr", "ibge_du", "ibge_du_urban",
                                              "ibge_du_rural"]])
    link = city.build_location_city_link(loc, city.build_dim_city(staged)).collect()
    assert [(r.census_city, r.residential_population) for r in link] == [("São Paulo", 100)]


JOB_TABLES = ["date", "candidate", "election", "location", "party", "votes"]


def raw(spark, candidacy_rows, vote_rows):
    return (_frame(spark, CANDIDACY_COLUMNS, [{**CANDIDACY, **o} for o in candidacy_rows]),
            _frame(spark, VOTE_COLUMNS, [{**VOTE, **o} for o in vote_rows]))


def stored(store):
    return {name: sorted(map(repr, store.read(name).collect())) for name in JOB_TABLES}


def test_releases_in_any_order_equal_one_load(spark, workdir):
    first = ([{}, {"nr_partido": "22", "sg_partido": "CD", "nm_partido": "Partido C", "nr_cpf_candidato": "222"}],
             [{"nr_votavel": "13123"}, {"nr_votavel": "22"}])
    later = {"cd_eleicao": "700", "dt_eleicao": "07/10/2026", "ano_eleicao": "2026"}
    second = ([{**later, "nm_candidato": "ANA B", "hh_geracao": "11:00:00", "nm_partido": "Partido A2"}],
              [{**later, "nr_votavel": "13123", "nr_secao": "48"}, {**later, "nr_votavel": "96"}])
    whole, store = TableStore(spark, f"{workdir}/whole"), TableStore(spark, f"{workdir}/releases")
    jobs.run_election(spark, *raw(spark, first[0] + second[0], first[1] + second[1]), whole)
    jobs.run_election_release(spark, *raw(spark, *second), store, "700")
    jobs.run_election_release(spark, *raw(spark, first[0], first[1] * 2), store, "619")  # replaced by the next delivery
    jobs.run_election_release(spark, *raw(spark, *first), store, "619")
    assert stored(store) == stored(whole)
    with pytest.raises(Exception, match="office"):
        jobs.run_election_release(spark, *raw(spark, first[0], [{"ds_cargo": "XERIFE"}]), store, "619")
    with pytest.raises(QualityGateError, match="votes.load_successful"):
        empty = TableStore(spark, f"{workdir}/empty")
        jobs.run_election_release(spark, *raw(spark, first[0], []), empty, "619")
    assert stored(store) == stored(whole) and not empty.exists("party")


def test_failed_gate_is_recorded(spark, workdir):
    store = TableStore(spark, workdir)
    with pytest.raises(QualityGateError, match="votes.load_successful"):
        jobs.run_election(spark, *raw(spark, [{}], []), store)
    results = {(r.table_name, r.check_name): (r.observed, r.passed) for r in store.read("quality_results").collect()}
    assert results["votes", "load_successful"] == (0, False) and results["party", "unique_key"] == (0, True)
    assert len(results) == 11


def test_city_job(spark, workdir):
    lines = ['{"city": "Vila", "state": "SP", "ibge_res_pop": 5}', '{"city": "Vila", "state": "MG", "ibge_res_pop": 6}']
    census = spark.createDataFrame([("a.json", line) for line in lines], "path string, line string")
    store = TableStore(spark, workdir)
    assert [tuple(r) for r in jobs.run_city(spark, census, store).collect()] == [("staging_population", 2), ("city", 2)]
    with pytest.raises(QualityGateError, match="city.load_successful"):
        jobs.run_city(spark, census.limit(0), store)


def test_audits_find_made_up_faults(spark):
    table = spark.createDataFrame([(1, "a"), (1, None), (None, None)], "id int, name string")
    assert tuple(audits.primary_key_audit("t", table, "id").first()) == ("t", "id", 1, 1, False)
    assert [tuple(r)[1:] for r in audits.not_null_audit("t", table, ["id", "name"]).collect()] == [("id", 1, False), ("name", 2, False)]
    log = '{"userId": "x", "ts": 1.5, "status": 200, "length": " "}'
    events = parse_events(spark.createDataFrame([("p", 1, log)], "path string, line_no int, line string"))
    found = {r.key_name: (r.present, r.bad) for r in audits.column_type_audit(events).collect()}
    assert found["userId"] == (1, 1) and found["ts"] == (1, 1) and found["status"] == (1, 0) and found["length"] == (0, 0)
