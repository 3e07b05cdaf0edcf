"""Results from the votes in force: contests, turnout, and party shares per census city.

An extract repeats tallies and delivers some again after a recount.  Everything
here starts from ``build_current_tallies``, which keeps one row per tally, so
repeated deliveries never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.functions.checks import strict_cast
from stellate.functions.time import parse_day_first_datetime
from stellate.plans import city, election
from stellate.sources.archive import read_raw
from stellate.sources.election import stage_section_electorate

# What names one tally: a ballot number's votes for an office in a polling section.
TALLY_KEY = ["cd_eleicao", "cd_cargo", "sg_ue", "cd_municipio", "nr_zona", "nr_secao", "nr_votavel"]
CONTEST = ["cd_eleicao", "cd_cargo", "sg_ue"]
SECTION = ["cd_eleicao", "cd_municipio", "nr_zona", "nr_secao"]
# All tallies of a ballot number in one municipality's contest.
BALLOT = [*CONTEST, "cd_municipio", "nr_votavel"]


def deliveries(extract: DataFrame, amount: str, *columns: str) -> DataFrame:
    """``columns`` of an extract's rows with their extract time and the number in column ``amount``."""
    return extract.select(
        *columns,
        parse_day_first_datetime(F.col("dt_geracao"), F.col("hh_geracao"), "extract time").alias("extracted_at"),
        strict_cast(F.col(amount), "int", amount).alias("amount"),
    )


def latest_delivery() -> Column:
    """Aggregate of `deliveries`: (undated, extracted_at, amount) of the latest extract, the largest amount on ties.

    A missing extract time counts as the latest; a missing amount loses ties.
    """
    return F.max(F.struct(F.col("extracted_at").isNull().alias("undated"), "extracted_at", "amount"))


def build_current_tallies(votes: DataFrame) -> DataFrame:
    """One row per tally with the votes of its latest delivery and the smallest name on its ballots.

    Few tallies come more than once, so rows are dealt out before they are grouped: grouping
    them where they are read would hold and sort nearly all rows of a file for nothing.  They
    are dealt and sorted by ballot number, which serves sums over a ballot number too.
    """
    return (
        deliveries(votes, "qt_votos", *TALLY_KEY, "nm_votavel")
        .repartition(*BALLOT)
        .groupBy(*BALLOT, "nr_zona", "nr_secao")
        .agg(
            latest_delivery().alias("latest"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("nm_votavel").alias("ballot_name"),
        )
        .select(*TALLY_KEY, F.col("latest.amount").alias("votes"), "latest.extracted_at", "deliveries", "ballot_name")
    )


def valid_votes(tallies: DataFrame) -> DataFrame:
    """Tallies of candidates and parties, without blank and null votes; a missing ballot number stays."""
    blank = F.col("nr_votavel").isin(election.BLANK_BALLOT, election.NULL_BALLOT)
    return tallies.where(~F.coalesce(blank, F.lit(False)))


def vote_total() -> Column:
    """Aggregate: sum of ``votes``, missing amounts adding nothing."""
    return F.coalesce(F.sum("votes"), F.lit(0)).cast("long")


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL where ``whole`` is NULL or 0."""
    return F.when(whole != 0, part.cast("double") / whole)


def election_results_report(tallies: DataFrame) -> DataFrame:
    """Votes, share and position of each ballot number in its contest; equal votes share a position."""
    per_ballot = valid_votes(tallies).groupBy(*CONTEST, "nr_votavel").agg(
        F.min("ballot_name").alias("ballot_name"), vote_total().alias("votes")
    )
    contest = Window.partitionBy(*CONTEST)
    return per_ballot.select(
        *CONTEST, "nr_votavel", "ballot_name", "votes",
        share(F.col("votes"), F.sum("votes").over(contest)).alias("vote_share"),
        F.rank().over(contest.orderBy(F.col("votes").desc())).alias("position"),
    )


def section_turnout_report(tallies: DataFrame, electorate: DataFrame) -> DataFrame:
    """Votes cast per section and office, blank and null votes included, against registered voters."""
    cast = tallies.groupBy("cd_eleicao", "cd_cargo", "cd_municipio", "nr_zona", "nr_secao").agg(
        vote_total().alias("votes")
    )
    registered = deliveries(electorate, "qt_eleitor", *SECTION).groupBy(*SECTION).agg(
        latest_delivery().alias("latest")
    ).select(*SECTION, F.col("latest.amount").alias("registered_voters"))
    return cast.join(registered, SECTION, "left").select(
        "cd_eleicao", "cd_cargo", "cd_municipio", "nr_zona", "nr_secao", "votes", "registered_voters",
        share(F.col("votes"), F.col("registered_voters")).alias("turnout"),
    )


def unusual_sections_report(tallies: DataFrame) -> DataFrame:
    """How far each section's votes are from the shares of its municipality, per contest.

    The deviation is the chi-squared sum over the municipality's ballot numbers, where a
    section is expected to give each number its share of the municipality's votes.  With
    ``a`` votes here of ``t`` in the municipality, that sum is (all votes / section's
    votes) * sum(a * a / t) - section's votes; numbers without a tally here add nothing
    to it, so sections are never crossed with ballot numbers.
    """
    place = [*CONTEST, "cd_municipio"]
    section = [*place, "nr_zona", "nr_secao"]
    in_order = Window.partitionBy(*BALLOT).orderBy("nr_zona", "nr_secao")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = tallies.select(
        *section, "votes", F.sum("votes").over(whole).alias("ballot_votes"), F.row_number().over(in_order).alias("row"),
    )
    # A ballot number's votes in the municipality, on one of its rows only, so that they add up.
    voted = F.col("ballot_votes") > 0
    once = F.when(voted & (F.col("row") == 1), F.col("ballot_votes"))
    amount = F.col("votes").cast("double")
    sections = weighed.repartition(*section).groupBy(*section).agg(
        vote_total().alias("votes"), F.sum(F.when(voted, amount * amount / F.col("ballot_votes"))).alias("squares"),
        F.sum(once).alias("ballot_votes"), F.count(once).alias("ballot_numbers"),
    )
    municipality = Window.partitionBy(*place)
    votes = F.when(F.col("votes") != 0, F.col("votes"))
    deviation = F.greatest(F.lit(0.0), F.col("all_votes") / votes * F.col("squares") - votes)
    return sections.withColumns({
        "all_votes": F.sum("ballot_votes").over(municipality),
        "ballot_numbers": F.sum("ballot_numbers").over(municipality),
    }).select(
        *section, "votes", "ballot_numbers", F.when(votes.isNotNull(), F.round(deviation, 6)).alias("deviation"),
    )


def party_names_report(fact: DataFrame, chronological: DataFrame, by_text: DataFrame) -> DataFrame:
    """Party-label votes with each party's latest name, and the name that day-first text order picks."""
    per_party = election.votes_by_party_report(fact, chronological)
    other = by_text.select(
        F.col("id").alias("party_id"), F.col("party_name").alias("text_order_name"),
        F.col("abbreviation").alias("text_order_abbreviation"),
    )
    same = F.col("party_name").eqNullSafe(F.col("text_order_name")) & F.col("abbreviation").eqNullSafe(
        F.col("text_order_abbreviation")
    )
    return per_party.join(other, "party_id", "left").select(
        "party_id", "party_name", "abbreviation", "text_order_name", "text_order_abbreviation",
        (~same).alias("named_differently"), "tallies", "vote_sum",
    )


def city_party_shares_report(
    tallies: DataFrame, dim_party: DataFrame, location_link: DataFrame, dim_city: DataFrame
) -> DataFrame:
    """Votes and share of each party per census city, election and office.

    A ballot number begins with its party's two digits.  Votes are added up per
    polling location before its id is hashed and linked to cities; the link holds one
    row per location and city.
    """
    contest = ["cd_eleicao", "cd_cargo"]
    numbered = valid_votes(tallies).select(
        *contest, "nr_zona", "nr_secao", "cd_municipio", "votes",
        strict_cast(F.substring("nr_votavel", 1, 2), "int", "party number").alias("party_number"),
    )
    per_section = numbered.groupBy("nr_zona", "nr_secao", "cd_municipio", *contest, "party_number").agg(
        vote_total().alias("votes")
    )
    per_location = per_section.select(election.location_id().alias("location_id"), *contest, "party_number", "votes")
    of_parties = per_location.join(dim_party.select(F.col("id").alias("party_number")), "party_number", "left_semi")
    cities = location_link.where(F.col("city_id").isNotNull()).select("location_id", "city_id").distinct()
    per_city = city.at_locations(of_parties, cities).groupBy("city_id", *contest, "party_number").agg(
        vote_total().alias("votes")
    )
    names = dim_city.groupBy(F.col("id").alias("city_id")).agg(F.min(F.struct("city", "state")).alias("named"))
    whole = F.sum("votes").over(Window.partitionBy("city_id", *contest))
    return per_city.withColumn("vote_share", share(F.col("votes"), whole)).join(names, "city_id").select(
        "city_id", *contest, "party_number", F.col("named.city").alias("census_city"),
        F.col("named.state").alias("state"), "votes", "vote_share",
    )


def party_urban_correlation_report(shares: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Pearson correlation, over cities, of a party's vote share with the share of urban households.

    A party without votes in a city of the contest counts with share 0 there.  Such
    cities have no row, so their part is added from the number of cities alone.
    """
    contest = ["cd_eleicao", "cd_cargo"]
    urban = dim_city.groupBy(F.col("id").alias("city_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(share(F.col("urban_household_amount"), F.col("household_amount"))).alias("urban"),
    ).where((F.col("rows") == 1) & F.col("urban").isNotNull())
    rows = shares.where(F.col("vote_share").isNotNull()).join(urban.select("city_id", "urban"), "city_id")

    # A city has a row for each party; its urban share counts once for the contest.  Windows keep
    # the shares from being computed a second time; a contest has at most cities times parties rows.
    once = F.row_number().over(Window.partitionBy(*contest, "city_id").orderBy("party_number")) == 1
    of_contest = Window.partitionBy(*contest)
    counted = rows.withColumn("counted", F.when(once, F.col("urban")))
    stated = counted.withColumns({
        "cities": F.count("counted").over(of_contest),
        "mean": F.avg("counted").over(of_contest),
        "spread": F.var_pop("counted").over(of_contest),
        "alike": F.min("counted").over(of_contest) == F.max("counted").over(of_contest),
    })
    per_party = stated.groupBy(*contest, "party_number", "cities", "spread", "alike").agg(
        F.count(F.lit(1)).alias("present"),
        F.sum((F.col("urban") - F.col("mean")) * F.col("vote_share")).alias("together"),
        F.avg("vote_share").alias("share_mean"), F.var_pop("vote_share").alias("share_spread"),
        F.min("vote_share").alias("least"), F.max("vote_share").alias("most"),
    )
    n, present = F.col("cities"), F.col("present")
    absent = n - present
    least = F.when(absent > 0, F.lit(0.0)).otherwise(F.col("least"))
    # Squared distance from the mean over all cities: inside the present ones, and between present and absent.
    squares = present * F.col("share_spread") + F.pow("share_mean", F.lit(2)) * present * absent / n
    ratio = F.col("together") / F.sqrt(n * F.col("spread") * squares)
    return per_party.select(
        *contest, "party_number", "cities",
        F.when(~F.col("alike") & (least != F.col("most")), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
        .alias("correlation"),
    )


# -- archive-level entry points ---------------------------------------------------

def _tallies(spark: SparkSession, root: str) -> DataFrame:
    return build_current_tallies(election.staged_votes(spark, root))


def current_vote_tallies(spark: SparkSession, root: str) -> DataFrame:
    """The tallies in force: one row per tally, from its latest delivery."""
    return _tallies(spark, root).drop("ballot_name")


def election_results(spark: SparkSession, root: str) -> DataFrame:
    """Result of every contest: votes, share and position of each ballot number."""
    return election_results_report(_tallies(spark, root))


def section_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Votes cast in each polling section against its registered voters."""
    electorate = stage_section_electorate(read_raw(spark, root, "section_electorate"))
    return section_turnout_report(_tallies(spark, root), electorate)


def votes_by_party_chronological(spark: SparkSession, root: str) -> DataFrame:
    """Party-label votes with the party's latest name by date and by day-first text."""
    return party_names_report(
        election.fact_votes(spark, root), election.dim_party_chronological(spark, root), election.dim_party(spark, root)
    )


def city_party_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each party's share of the valid votes per census city, election and office."""
    return city_party_shares_report(
        _tallies(spark, root), election.dim_party(spark, root), city.location_city_link(spark, root),
        city.dim_city(spark, root),
    )


def party_urban_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How each party's vote share across cities goes with how urban the cities are."""
    return party_urban_correlation_report(city_party_shares(spark, root), city.dim_city(spark, root))


def unusual_sections(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of each polling section's votes from those of its municipality."""
    return unusual_sections_report(current_vote_tallies(spark, root))
