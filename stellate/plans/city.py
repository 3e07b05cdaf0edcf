"""City census dimension and its link to polling locations.

Census lines are staged by matching JSON keys in any case.  Polling
locations name their municipality in upper case without accents, while the
census writes names in mixed case with accents, so the link compares names
under a case- and accent-insensitive collation and states ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.checks import require
from stellate.functions.keys import hash_key
from stellate.functions.text import fold_case_and_accents
from stellate.plans import election
from stellate.sources.archive import read_raw
from stellate.sources.election import stage_city_census

CITY_COLUMNS = [
    ("ibge_res_pop", "residential_population"),
    ("ibge_res_pop_bras", "brazilian_residential_population"),
    ("ibge_res_pop_estr", "foreign_residential_population"),
    ("ibge_du", "household_amount"),
    ("ibge_du_urban", "urban_household_amount"),
    ("ibge_du_rural", "rural_household_amount"),
]


def build_dim_city(staged_census: DataFrame) -> DataFrame:
    """Distinct census rows with an id hashed from city and state (case kept)."""
    return staged_census.select(
        require(hash_key(F.col("city"), F.col("state")), "city id (city and state)").alias("id"),
        "city",
        "state",
        "capital",
        *[F.col(src).alias(dst) for src, dst in CITY_COLUMNS],
    ).distinct()


def build_location_city_link(dim_location: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Each polling location with the census cities of the same name and state.

    Locations are reduced to distinct (city, state) names before the join -
    there are far fewer municipalities than polling sections - and the
    matches are joined back to the locations on those names.
    """
    names = dim_location.select(F.col("city").alias("location_city"), F.col("state")).distinct()
    cities = dim_city.select(
        F.col("id").alias("city_id"), F.col("city").alias("census_city"),
        F.col("state").alias("census_state"), "residential_population",
    )
    cond = [
        F.upper(names["state"]) == F.upper(cities["census_state"]),
        fold_case_and_accents(names["location_city"]) == fold_case_and_accents(cities["census_city"]),
    ]
    matched = names.join(cities, cond, "left").drop("census_state")
    locations = dim_location.select(F.col("id").alias("location_id"), F.col("city").alias("location_city"), "state")
    # Locations always have names.  Null-safe equality keeps Spark from checking that on every vote they come from.
    same = [locations[c].eqNullSafe(matched[c]) for c in ("location_city", "state")]
    joined = locations.join(matched, same, "left")
    return joined.select(
        "location_id", locations["location_city"], locations["state"], "city_id", "census_city", "residential_population"
    )


def at_locations(rows: DataFrame, link: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``link`` has for their location; rows without a location are left out.

    Ids in ``link`` are never NULL.  With plain equality Spark would look for NULL ids before it
    reduces votes to locations, and hash every vote for it.
    """
    return rows.join(link, rows["location_id"].eqNullSafe(link["location_id"])).drop(link["location_id"])


def votes_per_resident_report(fact: DataFrame, link: DataFrame) -> DataFrame:
    """Votes per linked city and election day, relative to the city's population."""
    per_location = fact.groupBy("location_id", "date").agg(F.sum("vote_amount").alias("vote_sum"))
    linked = at_locations(per_location, link.where(F.col("city_id").isNotNull()))
    per_city = linked.groupBy("city_id", "date").agg(
        F.min("census_city").alias("census_city"),
        F.min("state").alias("state"),
        F.min("residential_population").alias("residential_population"),
        F.sum("vote_sum").cast("long").alias("vote_sum"),
    )
    population = F.col("residential_population")
    return per_city.select(
        "city_id", "date", "census_city", "state", "residential_population", "vote_sum",
        F.when(population.isNotNull() & (population != 0), F.col("vote_sum") / population)
        .cast("double").alias("votes_per_resident"),
    )


# -- archive-level entry points ----------------------------------------------------

def staged_census(spark: SparkSession, root: str) -> DataFrame:
    return stage_city_census(read_raw(spark, root, "city_census"))


def stage_city_census_table(spark: SparkSession, root: str) -> DataFrame:
    """Census lines staged into typed columns."""
    return staged_census(spark, root)


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """City demographics dimension."""
    return build_dim_city(staged_census(spark, root))


def location_city_link(spark: SparkSession, root: str) -> DataFrame:
    """Polling locations linked to census cities by name and state."""
    return build_location_city_link(election.dim_location(spark, root), dim_city(spark, root))


def votes_per_resident(spark: SparkSession, root: str) -> DataFrame:
    """Votes per linked city and day relative to its population."""
    return votes_per_resident_report(election.fact_votes(spark, root), location_city_link(spark, root))
