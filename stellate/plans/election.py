"""Election star schema: five dimensions and the vote fact, plus reports.

Inputs are the staged candidacy and vote extracts (all text).  Keys are MD5
hashes of the raw text, so the fact can be built without reading any
dimension and the six builds are independent Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import require, strict_cast
from stellate.functions.keys import hash_key
from stellate.functions.recode import (
    COVERAGE_TYPE,
    EDUCATIONAL_LEVEL,
    GENDER,
    MARITAL_STATUS,
    OFFICE,
    SKIN_COLOR,
    recode,
    sentinel_fallback,
)
from stellate.functions.time import parse_day_first_date, parse_day_first_datetime, weekday_sunday_zero
from stellate.operators.dedup import keep_first
from stellate.sources.archive import read_raw
from stellate.sources.election import stage_candidacies, stage_vote_tallies

# Placeholder personal id used for candidacies without a real one.
PLACEHOLDER_CPF = "000000000-4"

# Ballot numbers that mean a blank vote and a null vote.
BLANK_BALLOT = "95"
NULL_BALLOT = "96"

# Columns a tally is matched on against a candidacy (vote side, candidacy side).
CANDIDACY_MATCH = [
    ("nr_votavel", "nr_candidato"),
    ("cd_eleicao", "cd_eleicao"),
    ("cd_cargo", "cd_cargo"),
    ("sg_uf", "sg_uf"),
    ("sg_ue", "sg_ue"),
]

# Columns a candidacy is reduced to before the fact joins it.
CANDIDACY_KEY_COLUMNS = ["nr_candidato", "cd_eleicao", "cd_cargo", "sg_uf", "sg_ue", "nr_cpf_candidato", "ano_eleicao"]

CANDIDATE_COLUMNS = [
    "cpf_number", "name", "email", "birth_date", "voter_registration_number",
    "marital_status", "skin_color", "gender", "educational_level",
]


# -- dimensions ---------------------------------------------------------------

def build_dim_date(votes: DataFrame) -> DataFrame:
    """Distinct election days of the votes with year, month, day and Sunday-zero weekday."""
    days = votes.select("dt_eleicao").distinct()
    dates = days.select(require(parse_day_first_date(F.col("dt_eleicao"), "dt_eleicao"), "dt_eleicao").alias("date"))
    return dates.distinct().select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_sunday_zero(F.col("date")).alias("day_of_week"),
    )


def known_candidacies(candidacies: DataFrame) -> DataFrame:
    """Staged candidacies with a real personal id (not NULL, not the placeholder)."""
    return candidacies.where(F.col("nr_cpf_candidato") != F.lit(PLACEHOLDER_CPF))


def latest_candidates(candidacies: DataFrame) -> DataFrame:
    """Per personal id the row of its latest extract (NULL extract time counts as latest), with that time."""
    rows = known_candidacies(candidacies).select(
        parse_day_first_datetime(F.col("dt_geracao"), F.col("hh_geracao"), "extract time").alias("extracted_at"),
        F.col("nr_cpf_candidato").alias("cpf_number"),
        sentinel_fallback(F.col("nm_social_candidato"), F.col("nm_candidato")).alias("name"),
        F.col("nm_email").alias("email"),
        parse_day_first_date(F.col("dt_nascimento"), "dt_nascimento").alias("birth_date"),
        F.col("nr_titulo_eleitoral_candidato").alias("voter_registration_number"),
        recode(F.col("ds_estado_civil"), MARITAL_STATUS).alias("marital_status"),
        recode(F.col("ds_cor_raca"), SKIN_COLOR).alias("skin_color"),
        recode(F.col("ds_genero"), GENDER).alias("gender"),
        recode(F.col("ds_grau_instrucao"), EDUCATIONAL_LEVEL).alias("educational_level"),
    )
    return latest_of_candidates(rows)


def latest_of_candidates(rows: DataFrame) -> DataFrame:
    """One row per personal id; the latest of several sets of latest rows is the latest of all."""
    order = [F.col("extracted_at").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in CANDIDATE_COLUMNS[1:]]
    return keep_first(rows, ["cpf_number"], order)


def candidate_dimension(latest: DataFrame) -> DataFrame:
    """The candidate dimension from latest rows; a candidate without a name fails the job."""
    return latest.withColumn("name", require(F.col("name"), "candidate name")).select(*CANDIDATE_COLUMNS)


def build_dim_candidate(candidacies: DataFrame) -> DataFrame:
    """One row per personal id from its latest extract."""
    return candidate_dimension(latest_candidates(candidacies))


def build_dim_election(votes: DataFrame) -> DataFrame:
    """Distinct (coverage, office, round) with an id hashed before recoding."""
    distinct = votes.select(
        "tp_abrangencia", "ds_cargo", strict_cast(F.col("nr_turno"), "int", "nr_turno").alias("round")
    ).distinct()
    return distinct.select(
        require(hash_key(F.col("tp_abrangencia"), F.col("ds_cargo"), F.col("round")), "election id").alias("id"),
        require(recode(F.col("tp_abrangencia"), COVERAGE_TYPE), "coverage_type").alias("coverage_type"),
        require(recode(F.col("ds_cargo"), OFFICE), "office").alias("office"),
        require(F.col("round"), "round").alias("round"),
    )


def location_id(votes_zone: str = "nr_zona", section: str = "nr_secao", city_code: str = "cd_municipio"):
    """Polling-location id: MD5 of zone-section-municipality code as written."""
    return hash_key(F.col(votes_zone), F.col(section), F.col(city_code))


def election_id():
    """Election id of a tally: MD5 of coverage-office-round as written."""
    return hash_key(F.col("tp_abrangencia"), F.col("ds_cargo"), F.col("nr_turno"))


def build_dim_location(votes: DataFrame) -> DataFrame:
    """Distinct polling locations (zone, section, municipality) with a hashed id."""
    distinct = votes.select("nr_zona", "nr_secao", "cd_municipio", "nm_municipio", "sg_uf").distinct()
    return distinct.select(
        require(location_id(), "location id").alias("id"),
        require(strict_cast(F.col("nr_zona"), "int", "nr_zona"), "nr_zona").alias("electoral_zone"),
        require(strict_cast(F.col("nr_secao"), "int", "nr_secao"), "nr_secao").alias("electoral_section"),
        require(F.col("nm_municipio"), "nm_municipio").alias("city"),
        require(F.col("sg_uf"), "sg_uf").alias("state"),
    )


def party_rows(candidacies: DataFrame) -> DataFrame:
    """Party number, election day, name and abbreviation of each candidacy; ``13`` and ``013`` are one party."""
    number = require(strict_cast(F.col("nr_partido"), "int", "nr_partido"), "nr_partido")
    return candidacies.select(number.alias("id"), "dt_eleicao", F.col("nm_partido").alias("party_name"),
                              F.col("sg_partido").alias("abbreviation"))


def latest_of_parties(rows: DataFrame, chronological: bool = False) -> DataFrame:
    """One of the `party_rows` per party; the latest of several sets of latest rows is the latest of all.

    By default "latest" is the greatest election-day text (NULL greatest), as
    day-first text sorts; ``chronological=True`` compares parsed dates instead
    (NULL dates lose).
    """
    if chronological:
        recency = parse_day_first_date(F.col("dt_eleicao"), "dt_eleicao").desc_nulls_last()
    else:
        recency = F.col("dt_eleicao").desc_nulls_first()
    return keep_first(rows, ["id"], [recency, F.col("party_name").asc_nulls_last(), F.col("abbreviation").asc_nulls_last()])


def party_dimension(latest: DataFrame) -> DataFrame:
    """The party dimension from latest rows; a missing name or abbreviation fails the job."""
    return latest.select(
        "id",
        require(F.col("party_name"), "nm_partido").alias("party_name"),
        require(F.col("abbreviation"), "sg_partido").alias("abbreviation"),
    )


def build_dim_party(candidacies: DataFrame, chronological: bool = False) -> DataFrame:
    """Per party number, name and abbreviation of its latest row."""
    return party_dimension(latest_of_parties(party_rows(candidacies), chronological))


def distinct_candidacies(candidacies: DataFrame) -> DataFrame:
    """Candidacies reduced to the seven columns the vote fact joins on, distinct."""
    return candidacies.select(*CANDIDACY_KEY_COLUMNS).distinct()


# -- fact ------------------------------------------------------------------------

def classify_vote(candidate_cpf, ballot):
    """(vote_type, party_id) of a tally; the first matching rule wins.

    A matched candidacy with a personal id is a candidate vote; ballot 95 is a
    blank vote and 96 a null vote; anything else, a NULL ballot included, is a
    party vote whose party id is the ballot number.
    """
    vote_type = (
        F.when(candidate_cpf.isNotNull(), F.lit("candidate"))
        .when(ballot == F.lit(BLANK_BALLOT), F.lit("blank_vote"))
        .when(ballot == F.lit(NULL_BALLOT), F.lit("null_vote"))
        .otherwise(F.lit("party"))
    )
    is_party = (candidate_cpf.isNull() & ~ballot.eqNullSafe(F.lit(BLANK_BALLOT))
                & ~ballot.eqNullSafe(F.lit(NULL_BALLOT)))
    return vote_type, F.when(is_party, strict_cast(ballot, "int", "nr_votavel"))


def build_fact_votes(votes: DataFrame, candidacies: DataFrame) -> DataFrame:
    """Each tally with its date, hashed keys, candidate or party, vote type and amount.

    Tallies are left-joined to the distinct candidacies on ballot number,
    election, office, state and unit; a ballot number held by two candidacies
    yields two fact rows.  The candidacy side is small next to the tallies and
    is broadcast by adaptive execution when it fits; hot ballot numbers (blank
    and null votes) are split by the skew-join rule otherwise.
    """
    cands = distinct_candidacies(candidacies).select(
        *[F.col(c).alias(f"c_{c}") for c in CANDIDACY_KEY_COLUMNS]
    )
    condition = [votes[v] == cands[f"c_{c}"] for v, c in CANDIDACY_MATCH]
    joined = votes.join(cands, condition, "left")
    cpf = F.col("c_nr_cpf_candidato")
    vote_type, party_id = classify_vote(cpf, F.col("nr_votavel"))
    return joined.select(
        require(parse_day_first_date(F.col("dt_eleicao"), "dt_eleicao"), "dt_eleicao").alias("date"),
        require(location_id(), "location id").alias("location_id"),
        require(election_id(), "election id").alias("election_id"),
        cpf.alias("candidate_id"),
        party_id.alias("party_id"),
        vote_type.alias("vote_type"),
        strict_cast(F.col("qt_votos"), "int", "qt_votos").alias("vote_amount"),
    )


# -- reports on the star schema --------------------------------------------------

def _per_candidate(fact: DataFrame) -> DataFrame:
    """Candidate votes pre-aggregated per candidate id (before any dimension join)."""
    return (
        fact.where(F.col("vote_type") == F.lit("candidate"))
        .groupBy("candidate_id")
        .agg(F.count("vote_amount").alias("vote_count"), F.sum("vote_amount").alias("vote_sum"))
    )


def votes_by_gender_report(fact: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """Tally count and vote sum per candidate gender, for candidates with a known gender.

    The fact is reduced to one row per candidate before the join (the
    dimension has one row per id, so the result is the same as joining every
    tally), which keeps the join and the final shuffle small.
    """
    per_candidate = _per_candidate(fact)
    joined = per_candidate.join(
        dim_candidate.select(F.col("cpf_number").alias("candidate_id"), "gender"), "candidate_id", "left"
    )
    return (
        joined.where(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(F.sum("vote_count").cast("long").alias("vote_count"), F.sum("vote_sum").cast("long").alias("vote_sum"))
    )


CANDIDATE_ATTRIBUTES = ["gender", "skin_color", "educational_level", "marital_status"]


def votes_by_candidate_attribute_report(fact: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """Candidate vote count and sum per value of each recoded candidate attribute."""
    per_candidate = _per_candidate(fact)
    joined = per_candidate.join(
        dim_candidate.select(F.col("cpf_number").alias("candidate_id"), *CANDIDATE_ATTRIBUTES), "candidate_id", "left"
    )
    long = joined.unpivot(["candidate_id", "vote_count", "vote_sum"], CANDIDATE_ATTRIBUTES, "attribute", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("attribute", "value")
        .agg(F.sum("vote_count").cast("long").alias("vote_count"), F.sum("vote_sum").cast("long").alias("vote_sum"))
    )


def votes_by_party_report(fact: DataFrame, dim_party: DataFrame) -> DataFrame:
    """Party-label votes per party number with the stored party name."""
    per_party = (
        fact.where(F.col("vote_type") == F.lit("party"))
        .groupBy("party_id")
        .agg(F.count(F.lit(1)).alias("tallies"), F.sum("vote_amount").cast("long").alias("vote_sum"))
    )
    # One name for each number, also with a stored party table that repeats one.
    named = F.min(F.struct("party_name", "abbreviation")).alias("named")
    parties = dim_party.groupBy(F.col("id").alias("party_id")).agg(named).select("party_id", "named.*")
    return per_party.join(parties, "party_id", "left").select(
        "party_id", "party_name", "abbreviation", "tallies", "vote_sum"
    )


def vote_type_totals_report(fact: DataFrame, dim_election: DataFrame) -> DataFrame:
    """Tallies and votes per election and vote type, with the recoded election attributes."""
    per_type = fact.groupBy("election_id", "vote_type").agg(
        F.count(F.lit(1)).alias("tallies"), F.sum("vote_amount").cast("long").alias("vote_sum")
    )
    elections = dim_election.select(F.col("id").alias("election_id"), "coverage_type", "office", "round")
    return per_type.join(elections, "election_id", "left").select(
        "election_id", "vote_type", "coverage_type", "office", "round", "tallies", "vote_sum"
    )


def section_winners_report(fact: DataFrame) -> DataFrame:
    """Leading candidate per (date, location, election) by summed votes; ties to the smallest id."""
    sums = (
        fact.where(F.col("vote_type") == F.lit("candidate"))
        .groupBy("date", "location_id", "election_id", "candidate_id")
        .agg(F.sum("vote_amount").cast("long").alias("votes"))
    )
    # min over (no votes?, -votes, id): the largest non-NULL sum, then the smallest id.
    best = F.min(F.struct(F.col("votes").isNull().alias("k0"), (-F.col("votes")).alias("k1"),
                          F.col("candidate_id").alias("k2"), F.col("votes").alias("v")))
    return (
        sums.groupBy("date", "location_id", "election_id")
        .agg(best.alias("best"), F.sum("votes").cast("long").alias("total"))
        .select("date", "location_id", "election_id", F.col("best.k2").alias("candidate_id"),
                F.col("best.v").alias("votes"), "total")
    )


def orphan_fact_candidates_report(fact: DataFrame, dim_candidate: DataFrame) -> DataFrame:
    """Candidate ids in the fact with no candidate dimension row, with tallies and votes."""
    per_candidate = (
        fact.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("tallies"), F.sum("vote_amount").cast("long").alias("vote_sum"))
    )
    known = dim_candidate.select(F.col("cpf_number").alias("candidate_id"))
    return per_candidate.join(known, "candidate_id", "left_anti")


def orphan_fact_elections_report(fact: DataFrame, dim_election: DataFrame) -> DataFrame:
    """Election ids in the fact with no election dimension row, with tallies and votes."""
    per_election = fact.groupBy("election_id").agg(
        F.count(F.lit(1)).alias("tallies"), F.sum("vote_amount").cast("long").alias("vote_sum")
    )
    known = dim_election.select(F.col("id").alias("election_id"))
    return per_election.join(known, "election_id", "left_anti")


def candidate_history_report(candidacies: DataFrame) -> DataFrame:
    """Per person: distinct candidacies, elections and offices, first and last year."""
    rows = known_candidacies(candidacies).select(
        "nr_cpf_candidato", "cd_eleicao", "cd_cargo", "sg_ue", "ds_cargo",
        strict_cast(F.col("ano_eleicao"), "int", "ano_eleicao").alias("year"),
    )
    return rows.groupBy("nr_cpf_candidato").agg(
        F.count_distinct(F.struct("cd_eleicao", "cd_cargo", "sg_ue")).alias("candidacies"),
        F.count_distinct("cd_eleicao").alias("elections"),
        F.count_distinct("ds_cargo").alias("offices"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def municipality_vote_totals_report(votes: DataFrame) -> DataFrame:
    """Votes per municipality, election and office, blank and null votes included.

    Aggregated in two steps - first per section, then per municipality - so a
    large municipality is spread over many tasks in the first step and the
    distinct-section count needs no separate shuffle of raw rows.  Rows are dealt out
    by section first, so that no task sorts all rows of the files it reads.
    """
    amount, ballot = F.col("amount"), F.col("nr_votavel")
    keys = ["cd_municipio", "cd_eleicao", "cd_cargo"]
    section = [*keys, "nr_zona", "nr_secao"]
    counted = votes.select(*section, "nm_municipio", "nr_votavel", strict_cast(F.col("qt_votos"), "int", "qt_votos").alias("amount"))
    per_section = counted.repartition(*section).groupBy(*section).agg(
        F.min("nm_municipio").alias("nm_municipio"),
        F.count(F.lit(1)).alias("tallies"),
        F.sum(amount).alias("votes"),
        F.sum(F.when(ballot == F.lit(BLANK_BALLOT), amount)).alias("blank_votes"),
        F.sum(F.when(ballot == F.lit(NULL_BALLOT), amount)).alias("null_votes"),
    )
    return per_section.groupBy(*keys).agg(
        F.min("nm_municipio").alias("nm_municipio"),
        F.count(F.lit(1)).alias("sections"),
        F.sum("tallies").cast("long").alias("tallies"),
        F.sum("votes").cast("long").alias("votes"),
        F.sum("blank_votes").cast("long").alias("blank_votes"),
        F.sum("null_votes").cast("long").alias("null_votes"),
    )


def blank_counts_report(raw: DataFrame) -> DataFrame:
    """Per column: empty values, whitespace-only values, and NULLs after staging."""
    blank = F.lit(" \t\r\n")
    aggs = []
    for c in raw.columns:
        col = F.col(c).cast("string")
        aggs += [
            F.count_if(col == F.lit("")).alias(f"{c}__empty"),
            F.count_if((col != F.lit("")) & (F.btrim(col, blank) == F.lit(""))).alias(f"{c}__blank"),
            F.count_if(col.isNull()).alias(f"{c}__null"),
        ]
    wide = raw.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__empty").alias("empty_count"),
                 F.col(f"{c}__blank").alias("blank_count"), F.col(f"{c}__null").alias("null_before"))
        for c in raw.columns
    ]))
    return wide.select(stacked.alias("r")).select(
        "r.column_name",
        F.col("r.empty_count").cast("long").alias("empty_count"),
        F.col("r.blank_count").cast("long").alias("blank_count"),
        (F.col("r.null_before") + F.col("r.empty_count") + F.col("r.blank_count")).cast("long").alias("null_after"),
    )


# -- archive-level entry points ---------------------------------------------------

def staged_votes(spark: SparkSession, root: str) -> DataFrame:
    return stage_vote_tallies(read_raw(spark, root, "vote_tallies"))


def staged_candidacies(spark: SparkSession, root: str) -> DataFrame:
    return stage_candidacies(read_raw(spark, root, "candidacies"))


def fact_votes(spark: SparkSession, root: str) -> DataFrame:
    """The vote fact built from the archive's vote and candidacy extracts."""
    return build_fact_votes(staged_votes(spark, root), staged_candidacies(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: distinct election days of the vote extract."""
    return build_dim_date(staged_votes(spark, root))


def dim_candidate(spark: SparkSession, root: str) -> DataFrame:
    """Candidate dimension: one row per personal id from its latest extract."""
    return build_dim_candidate(staged_candidacies(spark, root))


def dim_election(spark: SparkSession, root: str) -> DataFrame:
    """Election dimension: distinct coverage, office and round of the votes."""
    return build_dim_election(staged_votes(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Polling-location dimension: distinct zone, section and municipality of the votes."""
    return build_dim_location(staged_votes(spark, root))


def dim_party(spark: SparkSession, root: str) -> DataFrame:
    """Party dimension: latest name per party number by election-day text."""
    return build_dim_party(staged_candidacies(spark, root))


def dim_party_chronological(spark: SparkSession, root: str) -> DataFrame:
    """Party dimension taking each party's latest name by election date."""
    return build_dim_party(staged_candidacies(spark, root), chronological=True)


def distinct_candidacies_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct seven-column candidacy rows that the vote fact joins on."""
    return distinct_candidacies(staged_candidacies(spark, root))


def votes_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Candidate tallies and votes per candidate gender."""
    return votes_by_gender_report(fact_votes(spark, root), dim_candidate(spark, root))


def votes_by_candidate_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Candidate votes per gender, skin colour, education and marital status."""
    return votes_by_candidate_attribute_report(fact_votes(spark, root), dim_candidate(spark, root))


def votes_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Party-label votes per party number with the party's stored name."""
    return votes_by_party_report(fact_votes(spark, root), dim_party(spark, root))


def vote_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Votes by election and vote type with the recoded election attributes."""
    return vote_type_totals_report(fact_votes(spark, root), dim_election(spark, root))


def section_winners(spark: SparkSession, root: str) -> DataFrame:
    """Leading candidate per polling location, election and date."""
    return section_winners_report(fact_votes(spark, root))


def orphan_fact_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate ids in the vote fact without a candidate dimension row."""
    return orphan_fact_candidates_report(fact_votes(spark, root), dim_candidate(spark, root))


def orphan_fact_elections(spark: SparkSession, root: str) -> DataFrame:
    """Election ids in the vote fact without an election dimension row."""
    return orphan_fact_elections_report(fact_votes(spark, root), dim_election(spark, root))


def candidate_history(spark: SparkSession, root: str) -> DataFrame:
    """Each person's candidacies across elections."""
    return candidate_history_report(staged_candidacies(spark, root))


def municipality_vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Staged votes per municipality, election and office."""
    return municipality_vote_totals_report(staged_votes(spark, root))


def blank_to_null_candidacies(spark: SparkSession, root: str) -> DataFrame:
    """Per candidacy column, how many values staging turns into NULL."""
    return blank_counts_report(read_raw(spark, root, "candidacies"))


def stage_vote_tallies_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged per-section vote extract."""
    return staged_votes(spark, root)
