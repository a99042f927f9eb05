"""Price levels by region, rank and consumption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    left,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_slope,
)

from bonusgrid.analytics.market_quality import total_offer_bonus
from bonusgrid.operators.ordered import median, middle_prices_of_large_groups
from bonusgrid.operators.rankings import first_per_rank, ranked_offers
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.schemas import LOCATION_KEY, SNAPSHOT_KEY
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import stage

PRICE_LEVEL_KEY = ("feed", "snapshot_date", "consumption")

# Postcode prefix length for each area level. The country level has no area code.
AREA_CODE_LENGTHS = {"district": 2, "zone": 1, "country": None}

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def aggregate_regional_prices(market: DataFrame) -> DataFrame:
    """Aggregate prices and bonuses at postcode district, zone and country level."""
    price = col("price_sum_net")
    priced_offers = (
        first_per_rank(market)
        .filter(price.isNotNull())
        .withColumn("bonus", total_offer_bonus())
    )
    offers = stage(
        priced_offers.select(*PRICE_LEVEL_KEY, "zip", "provider", price, "bonus")
    )
    area_codes = (left("zip", lit(length)) for length in AREA_CODE_LENGTHS.values())
    area_map = map_from_arrays(lit(list(AREA_CODE_LENGTHS)), array(*area_codes))
    area_offers = offers.select("*", explode(area_map).alias("area_level", "area_code"))
    area_key = (*PRICE_LEVEL_KEY, "area_level", "area_code")
    area_stats = area_offers.groupBy(*area_key).agg(
        count("*").alias("offers"),
        F.min(price).alias("min_price"),
        avg(price.cast("double")).alias("mean_price"),
        avg(col("bonus").cast("double")).alias("mean_bonus"),
    )
    provider_counts = area_offers.groupBy(*area_key).agg(
        count_distinct("provider").alias("providers")
    )
    middle_prices = middle_prices_of_large_groups(
        area_offers, area_key, "price_sum_net"
    )
    metric_cols = (
        "min_price",
        "mean_price",
        median().alias("median_price"),
        "mean_bonus",
    )
    return (
        area_stats.transform(join_null_safe, provider_counts, area_key)
        .transform(join_null_safe, middle_prices, area_key)
        .select(*area_key, "offers", "providers", *metric_cols)
    )


def estimate_price_quantiles(market: DataFrame) -> DataFrame:
    """Estimate price quantiles using mergeable sketches of bounded size."""
    estimates = percentile_approx(
        "price_sum_net", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        market.filter(col("price_sum_net").isNotNull())
        .groupBy(*PRICE_LEVEL_KEY)
        .agg(count("*").alias("offers"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def fit_price_curves(market: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on consumption per snapshot, location and rank."""
    price = col("price_sum_net").cast("double")
    consumption = col("consumption")
    slope = regr_slope(price, consumption)
    midpoint = F.min(consumption) / 2 + F.max(consumption) / 2
    return (
        ranked_offers(market, together=[*LOCATION_KEY, *SNAPSHOT_KEY])
        .filter(price.isNotNull())
        .groupBy("feed", "snapshot_date", *LOCATION_KEY, "offer_rank")
        .agg(
            count("*").alias("points"),
            F.min(consumption).alias("min_consumption"),
            F.max(consumption).alias("max_consumption"),
            slope.alias("unit_price"),
            (avg(price) + slope * (midpoint - avg(consumption))).alias("mid_price"),
        )
        .filter("points >= 2")
    )


def market_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices and bonuses per feed, day and consumption from district to country level."""
    return aggregate_regional_prices(read_market(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate price quantiles per feed, day and consumption."""
    return estimate_price_quantiles(read_market(spark, data_dir))


def rank_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report linear price curves per rank, to interpolate targets between quoted consumptions."""
    return fit_price_curves(read_market(spark, data_dir))
