"""Load election extracts although some rows break the rules of the target tables.

Every staged row is checked against the rules of its columns.  Rows that keep them all
fill the tables; the others are stored whole beside them with the names of the columns
that broke a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import number_or_null
from stellate.functions.recode import COVERAGE_TYPE, OFFICE, sentinel_fallback
from stellate.functions.time import day_first_or_null, day_first_time_or_null
from stellate.plans import jobs
from stellate.sources.archive import read_raw
from stellate.sources.election import stage_candidacies, stage_vote_tallies
from stellate.sources.tables import TableStore

BROKEN = "broken_columns"


def _integer(name: str) -> Column:
    return number_or_null(F.col(name), "int").isNotNull()


def _given(name: str) -> Column:
    return F.col(name).isNotNull()


def vote_rules() -> dict[str, Column]:
    """What each column of a staged tally must hold, as conditions; NULL counts as broken."""
    return {
        "dt_eleicao": day_first_or_null(F.col("dt_eleicao")).isNotNull(),
        "nr_turno": _integer("nr_turno"),
        "nr_zona": _integer("nr_zona"),
        "nr_secao": _integer("nr_secao"),
        "tp_abrangencia": F.col("tp_abrangencia").isin(*COVERAGE_TYPE),
        "ds_cargo": F.col("ds_cargo").isin(*OFFICE),
        "cd_municipio": _given("cd_municipio"),
        "nm_municipio": _given("nm_municipio"),
        "sg_uf": _given("sg_uf"),
        "nr_votavel": ~_given("nr_votavel") | _integer("nr_votavel"),
        "qt_votos": ~_given("qt_votos") | _integer("qt_votos"),
    }


def candidacy_rules() -> dict[str, Column]:
    """What each column of a staged candidacy must hold; the extract time is named by its date."""
    time = day_first_time_or_null(F.col("dt_geracao"), F.col("hh_geracao"))
    return {
        "nr_partido": _integer("nr_partido"),
        "nm_partido": _given("nm_partido"),
        "sg_partido": _given("sg_partido"),
        "nm_candidato": sentinel_fallback(F.col("nm_social_candidato"), F.col("nm_candidato")).isNotNull(),
        "dt_nascimento": ~_given("dt_nascimento") | day_first_or_null(F.col("dt_nascimento")).isNotNull(),
        "dt_geracao": ~_given("dt_geracao") | ~_given("hh_geracao") | time.isNotNull(),
    }


def with_broken_columns(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add the names of the columns whose rule a row breaks."""
    broken = [F.when(~F.coalesce(kept, F.lit(False)), F.lit(name)) for name, kept in rules.items()]
    return rows.withColumn(BROKEN, F.array_compact(F.array(*broken)))


def broken_counts(checked: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, broken, rejected, loaded) for each rule, from one pass over the checked rows."""
    good = F.size(BROKEN) == 0
    totals = checked.agg(
        F.count_if(~good).alias("rejected"), F.count_if(good).alias("loaded"),
        *(F.count_if(F.array_contains(BROKEN, name)).alias(name) for name in rules),
    )
    columns = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("broken")) for name in rules))
    return totals.select(F.lit(table_name).alias("table_name"), F.inline(columns), "rejected", "loaded")


def run_election_with_rejects(
    spark: SparkSession, candidacies_raw: DataFrame, votes_raw: DataFrame, store: TableStore
) -> DataFrame:
    """Fill the election tables from the rows that keep all rules; return what broke them.

    Rejected rows are stored in ``rejected_votes`` and ``rejected_candidacies``.  Rejected
    votes enter no other table.  Rejected candidacies are missing only from the candidate
    and party dimensions: votes are still matched with them.
    """
    sources = {
        "vote_tallies": (stage_vote_tallies(votes_raw), vote_rules(), "rejected_votes"),
        "candidacies": (stage_candidacies(candidacies_raw), candidacy_rules(), "rejected_candidacies"),
    }
    with store.working_folder() as work, store.together():
        checked = {}
        for name, (staged, rules, rejected) in sources.items():
            with_broken_columns(staged, rules).write.parquet(f"{work}/{name}")
            checked[name] = spark.read.parquet(f"{work}/{name}")
            store.replace(rejected, checked[name].where(F.size(BROKEN) > 0))
        counts = [broken_counts(checked[name], name, rules) for name, (_, rules, _) in sources.items()]
        store.replace("rejection_counts", counts[0].unionByName(counts[1]))
        good = {name: rows.where(F.size(BROKEN) == 0).drop(BROKEN) for name, rows in checked.items()}
        store.replace("staging_candidates", checked["candidacies"].drop(BROKEN))
        store.replace("staging_votes", good["vote_tallies"])
        jobs.fill_election_tables(store, good["candidacies"])
    jobs.check_election_tables(spark, store)
    return store.read("rejection_counts")


def election_load_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive's extracts into a fresh warehouse and count the rows that break each rule."""
    store = jobs.new_store(spark, "election-rejects")
    return run_election_with_rejects(spark, read_raw(spark, root, "candidacies"), read_raw(spark, root, "vote_tallies"), store)
