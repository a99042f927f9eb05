"""Place and sales area reports: coverage gaps, misspellings, tariff overlaps, zones and sampling."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

from bonusgrid.operators.bands import FROM, UNTIL, overlapping_pairs
from bonusgrid.operators.graph import with_component
from bonusgrid.operators.ordered import running_totals
from bonusgrid.operators.rankings import place_hash
from bonusgrid.operators.relational import keep_first, union_all
from bonusgrid.operators.similarity import join_within_edits
from bonusgrid.plans.calculation.configuration import (
    Configuration,
    is_available_on,
    open_areas,
)
from bonusgrid.schemas import LOCATION_KEY, RANKING_OUTPUT_COLUMNS
from bonusgrid.settings import RUN_DATE
from bonusgrid.sources.tables import read_market, read_table
from bonusgrid.sources.workspace import checkpoint

MAX_EDIT_DISTANCE = 2
# Standard ASCII transliterations of German letters.
TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

SAMPLE_FRACTION = 0.1
SAMPLE_COLUMNS = (
    "offer_id",
    *RANKING_OUTPUT_COLUMNS,
    "offer_rank",
    "provider",
    "price_sum_net",
)


def find_coverage_gaps(
    market: DataFrame, config: Configuration, day: date
) -> DataFrame:
    """Find places that are in the market data or an open sales area but not both, per commodity."""
    group_key = ("commodity", *LOCATION_KEY)
    market_places = market.groupBy(*group_key).agg(
        F.max("households").alias("households"),
        F.max("snapshot_date").alias("last_listed"),
    )
    areas = open_areas(config.assignments, config.definitions, day)
    area_places = areas.groupBy(*group_key).agg(
        count_distinct("area_collection").alias("collections")
    )
    gap_type = when(count("collections") == 0, "no_area").when(
        count("last_listed") == 0, "no_market"
    )
    return (
        union_all([market_places, area_places])
        .groupBy(*group_key)
        .agg(
            gap_type.alias("gap"),
            F.max("households").alias("households"),
            F.max("last_listed").alias("last_listed"),
            coalesce(F.max("collections"), lit(0)).alias("collections"),
        )
        .filter(col("gap").isNotNull())
    )


def suggest_spellings(assignments: DataFrame, market: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched assigned place to the closest market place in its postcode."""

    def with_match_keys(places: DataFrame) -> DataFrame:
        postcode = regexp_replace(trim("zip"), r"\A0+", "")
        return places.withColumns(
            {"postcode": postcode, "town": _normalise_city(col("city"))}
        )

    market_places = checkpoint(_distinct_non_null_places(market))
    unmatched = _distinct_non_null_places(assignments).join(
        market_places, list(LOCATION_KEY), "left_anti"
    )
    candidates = with_match_keys(market_places).withColumnsRenamed(
        {"zip": "market_zip", "city": "market_city"}
    )
    matches = join_within_edits(
        with_match_keys(unmatched), candidates, "postcode", "town", MAX_EDIT_DISTANCE
    )
    best_matches = keep_first(
        matches, LOCATION_KEY, ["distance", "market_city", "market_zip"]
    )
    suggestions = unmatched.join(best_matches, list(LOCATION_KEY), "left")
    return suggestions.select(*LOCATION_KEY, "market_zip", "market_city", "distance")


def find_overlapping_tariffs(config: Configuration, day: date) -> DataFrame:
    """Find pairs of available tariffs with overlapping consumption bands per product and place."""
    product_key = (*LOCATION_KEY, "tariff_name", "commodity")
    tariffs = config.tariffs.filter(
        is_available_on(lit(day)) & col("tariff_name").isNotNull()
    )
    areas = open_areas(config.assignments, config.definitions, day)
    area_tariffs = areas.join(tariffs, ["area_collection", "commodity"])
    pids = (
        least("a.pid", "b.pid").alias("pid_a"),
        greatest("a.pid", "b.pid").alias("pid_b"),
    )
    return (
        overlapping_pairs(
            area_tariffs.select(*product_key, "pid", FROM, UNTIL).distinct(),
            product_key,
        )
        .filter("a.pid != b.pid")
        .select(*product_key, *pids, "overlap_from", "overlap_until")
        .distinct()
    )


def assign_zones(assignments: DataFrame) -> DataFrame:
    """Group places into zones: connected components linked by shared postcodes or cities."""
    places = checkpoint(_distinct_non_null_places(assignments))
    # Link each postcode to its city's lowest postcode to avoid generating all pairwise edges.
    min_zips = places.groupBy("city").agg(F.min("zip").alias("first_zip"))
    edges = (
        places.join(min_zips, "city")
        .select("zip", "first_zip")
        .filter("zip != first_zip")
    )
    zoned_places = with_component(places, "zip", edges, "zone_zip")
    zone_sizes = zoned_places.groupBy("zone_zip").agg(
        count("*").alias("zone_places"),
        count_distinct("zip").alias("zone_zips"),
        count_distinct("city").alias("zone_cities"),
    )
    return zoned_places.join(zone_sizes, "zone_zip").select(
        *LOCATION_KEY, *zone_sizes.columns
    )


def sample_places(market: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Deterministically sample a `fraction` of the places and return all their rows.

    A place is sampled if its hash is at or below a threshold, so the market data only needs a
    filter and the sample is stable as other places are added or removed. If the sample is empty
    or more than four standard deviations from its expected size, the threshold is adjusted to
    select exactly the expected number of places (at least one).
    """
    hashes = market.select(place_hash().alias("hash")).distinct()
    threshold = int(fraction * (2**64 - 1)) - 2**63 - 1
    place_count, sample_size = hashes.agg(
        count("*"), count_if(col("hash") <= threshold)
    ).first()
    expected_size = place_count * fraction
    if place_count and (
        not sample_size
        or abs(sample_size - expected_size)
        > 4 * math.sqrt(expected_size * (1 - fraction))
    ):
        ranked_hashes = running_totals(hashes, [], ["hash"], {"number": lit(1)})
        threshold = ranked_hashes.filter(
            col("number") == max(1, round(expected_size))
        ).first()["hash"]
    return market.filter(place_hash() <= threshold)


def area_coverage_gaps(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report places that cannot get a bonus because they lack a sales area or market data."""
    config = Configuration.from_folder(spark, data_dir)
    return find_coverage_gaps(read_market(spark, data_dir), config, day)


def place_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest market spellings for assigned places with typos or missing umlauts or leading zeros."""
    assignments = read_table(spark, data_dir, "area_assignment")
    return suggest_spellings(assignments, read_market(spark, data_dir))


def tariff_overlaps(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Report places where two tariffs of the same product would both get a bonus."""
    return find_overlapping_tariffs(Configuration.from_folder(spark, data_dir), day)


def pricing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of places whose bonuses should be set together."""
    return assign_zones(read_table(spark, data_dir, "area_assignment"))


def market_place_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full market history for a 10% sample of places, for quickly testing new rules."""
    return sample_places(read_market(spark, data_dir)).select(*SAMPLE_COLUMNS)


def _distinct_non_null_places(df: DataFrame) -> DataFrame:
    return df.select(*LOCATION_KEY).dropna().distinct()


def _normalise_city(city: Column) -> Column:
    city = lower(trim(city))
    for letter, replacement in TRANSLITERATIONS.items():
        city = replace(city, lit(letter), lit(replacement))
    return city
