"""Erasing users, comparing warehouses, and loads that set bad rows aside; all rows are made up for the tests."""

from __future__ import annotations

import os

from test_election_cases import CANDIDACY, VOTE, _frame
from test_jobs import  write

from stellate.plans import jobs, migration, rejects, vote_results
from stellate.sources.election import CANDIDACY_COLUMNS, VOTE_COLUMNS
from stellate.sources.tables import TableStore


def stored_text(root: str) -> bytes:
    """All stored files below a folder; Parquet keeps short texts readable in its statistics."""
    found = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names]
    return b"".join(open(path, "rb").read() for path in found)


def test_columns_are_compared_by_the_values_of_each_key(spark):
    kind = "id int, part string, name string, size double"
    old = spark.createDataFrame([(1, "a", "x", 1.0), (1, "a", "x", 1.0), (2, "a", None, 2.0), (3, "a", "z", 3.0), (None, "a", "n", 0.0)], kind)
    new = spark.createDataFrame([(1, "a", "x", 1.0), (1, "a", "y", 1.0), (2, "a", "", 2.0), (4, "a", "z", 3.0), (5, None, "n", 0.0)], kind)
    got = {r.column_name: tuple(r)[1:] for r in migration.compared_columns(old, new, ["id", "part"]).collect()}
    assert got == {"name": (3, 3, 2, 0), "size": (3, 3, 2, 2)}
    empty = migration.compared_columns(old.limit(0), new.limit(0), ["id", "part"]).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0)} and len(empty) == 2


def test_bad_rows_are_set_aside_with_their_reasons(spark, workdir):
    bad_votes = [{"dt_eleicao": "31/02/2024", "nr_zona": "x"}, {"ds_cargo": "REI"}, {"qt_votos": "5.5"}, {"sg_uf": " "}]
    bad_people = [
        {"nr_cpf_candidato": "2", "nm_candidato": None, "nr_candidato": "13999"},
        {"nr_cpf_candidato": "3", "hh_geracao": "25:00:00", "nr_partido": None},
    ]
    good_people = [{}, {"nr_cpf_candidato": "4", "nm_candidato": None, "nm_social_candidato": "Bia"}, {"nr_cpf_candidato": "5", "hh_geracao": None}]
    votes = _frame(spark, VOTE_COLUMNS, [{**VOTE, **row} for row in [{}, {"nr_votavel": "13999"}, {"qt_votos": None}, *bad_votes]])
    people = _frame(spark, CANDIDACY_COLUMNS, [{**CANDIDACY, **row} for row in [*good_people, *bad_people]])
    store = TableStore(spark, workdir)
    counts = {(r.table_name, r.column_name): (r.broken, r.rejected, r.loaded)
              for r in rejects.run_election_with_rejects(spark, people, votes, store).collect()}
    broken = {"dt_eleicao", "nr_zona", "ds_cargo", "qt_votos", "sg_uf", "nm_candidato", "dt_geracao", "nr_partido"}
    assert len(counts) == 17 and {name for (_, name), (n, _, _) in counts.items() if n} == broken
    assert {c[1:] for (table, _), c in counts.items() if table == "vote_tallies"} == {(4, 3)}
    assert {c[1:] for (table, _), c in counts.items() if table == "candidacies"} == {(2, 3)}
    set_aside = {tuple(r.broken_columns) for r in store.read("rejected_votes").collect()}
    assert set_aside == {("dt_eleicao", "nr_zona"), ("ds_cargo",), ("qt_votos",), ("sg_uf",)}
    assert {r.cpf_number for r in store.read("candidate").collect()} == {"11111111111", "4", "5"}
    # A rejected candidacy still tells whose votes they are.
    assert {r.candidate_id for r in store.read("votes").collect()} == {None, "2"} and store.read("votes").count() == 3


def test_section_deviation_is_the_chi_squared_sum(spark):
    tallies = {("1", "13"): 30, ("1", "15"): 10, ("2", "13"): 10, ("2", None): 5, ("3", "15"): 0, ("3", "95"): None}
    key = [*vote_results.CONTEST, "cd_municipio", "nr_zona", "nr_secao", "nr_votavel"]
    rows = [("619", None, "u", "m", "1", section, ballot, votes) for (section, ballot), votes in tallies.items()]
    rows.append(("619", None, "u", "alone", None, "9", "13", 4))
    kind = ", ".join(f"{name} string" for name in key) + ", votes long"
    got = vote_results.unusual_sections_report(spark.createDataFrame(rows, kind)).collect()
    ballots, total = {"13": 40, "15": 10, None: 5}, 55
    expected = {("alone", "9"): (4, 1, 0.0), ("m", "3"): (0, 3, None)}
    for section, votes in (("1", 40), ("2", 15)):
        parts = [((tallies.get((section, b)) or 0) - votes * t / total) ** 2 / (votes * t / total) for b, t in ballots.items()]
        expected["m", section] = (votes, 3, round(sum(parts), 6))
    assert {(r.cd_municipio, r.nr_secao): (r.votes, r.ballot_numbers, r.deviation) for r in got} == expected
