"""Reports on the retailer's market position and competitors."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from bonusgrid.functions.money import at_least_zero, round_up
from bonusgrid.operators.rankings import (
    ranked_offers_with_strategy,
    is_own_offer,
    ranked_offers,
)
from bonusgrid.schemas import (
    MONEY_SUM,
    RANKING_KEY,
    RANKING_OUTPUT_COLUMNS,
    SNAPSHOT_KEY,
)
from bonusgrid.settings import OWN_PROVIDER, TOP_RANK
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import checkpoint

COST_CURVE_STEP = Decimal(5)
COMPETITORS_PER_CITY = 5
MIN_FREQUENT_SHARE = Decimal("0.01")


def compute_own_positions(
    market: DataFrame, own_provider: str = OWN_PROVIDER
) -> DataFrame:
    """Compare the retailer's best offer per ranking with the top competitor offer with a price."""
    is_own = is_own_offer(own_provider)
    own_rank = when(is_own, col("offer_rank"))
    rival_rank = when(~is_own & col("price_sum_net").isNotNull(), col("offer_rank"))
    aggregations = {
        "offers": count("*"),
        "own_rank": F.min(own_rank),
        "own_price": min_by("price_sum_net", own_rank),
        "rival_rank": F.min(rival_rank),
        "rival_provider": min_by("provider", rival_rank),
        "rival_price": min_by("price_sum_net", rival_rank),
    }
    price_gap = (col("own_price") - col("rival_price")).cast(MONEY_SUM)
    return (
        ranked_offers(market)
        .groupBy(*RANKING_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*RANKING_OUTPUT_COLUMNS, *aggregations, price_gap.alias("price_gap"))
    )


def compute_rank_costs(
    market: DataFrame, own_provider: str = OWN_PROVIDER, step: Decimal = COST_CURVE_STEP
) -> DataFrame:
    """Compute the extra bonus the retailer's cheapest listed offer needs to match each rank."""
    is_own = is_own_offer(own_provider)
    price = col("price_sum_net")
    required_bonus = col("need")
    offers, strategy = ranked_offers_with_strategy(market)
    weighted_sum = F.sum(required_bonus.cast("double") * col("households"))
    return (
        strategy.with_figures(offers, own_price=F.min(when(is_own, price)))
        .withColumn("gap", col("own_price") - price)
        .filter(~is_own & col("gap").isNotNull())
        .withColumn("need", round_up(at_least_zero(col("gap")), lit(step)))
        .groupBy("feed", "snapshot_date", "consumption", "offer_rank")
        .agg(
            count("*").alias("rankings"),
            count_if(required_bonus == 0).alias("already_matched"),
            F.sum("households").alias("households"),
            F.max(required_bonus).cast(MONEY_SUM).alias("max_needed"),
            try_divide(weighted_sum, F.sum("households")).alias("mean_needed"),
        )
    )


def get_best_provider_ranks(offers: DataFrame) -> DataFrame:
    """Return each provider's best rank and maximum household count per ranking."""
    return offers.groupBy(*RANKING_KEY, "provider").agg(
        F.min("offer_rank").alias("rank"), F.max("households").alias("households")
    )


def compute_provider_visibility(market: DataFrame) -> DataFrame:
    """Compute each provider's top-rank counts and household-weighted share per snapshot."""
    offers, strategy = ranked_offers_with_strategy(market)
    rank, weight = col("rank"), col("weight")
    # Each ranking has exactly one leader, so summing led_weight gives the snapshot's total weight.
    provider_stats = checkpoint(
        strategy.with_figures(
            get_best_provider_ranks(offers),
            weight=F.max("households"),
            lead=F.min(rank),
        )
        .groupBy("feed", "snapshot_date", "provider")
        .agg(
            count("*").alias("rankings"),
            count_if(rank == 1).alias("first_places"),
            count_if(rank <= TOP_RANK).alias("top3_places"),
            avg(rank).alias("mean_rank"),
            _sum_if(rank <= TOP_RANK, weight).alias("top_weight"),
            _sum_if(rank == col("lead"), weight).alias("led_weight"),
        )
    )
    totals = provider_stats.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("led_weight").alias("all_weight")
    )
    return (
        provider_stats.filter(col("provider").isNotNull())
        .join(totals, ["feed", "snapshot_date"])
        .withColumn("top3_share", try_divide("top_weight", "all_weight"))
        .drop("top_weight", "led_weight", "all_weight")
    )


def find_top_competitors(
    market: DataFrame,
    own_provider: str = OWN_PROVIDER,
    top_n: int = COMPETITORS_PER_CITY,
) -> DataFrame:
    """Return the `top_n` competitors per city that most often outrank the retailer."""
    is_own = is_own_offer(own_provider)
    offers, strategy = ranked_offers_with_strategy(market)
    city_window = Window.partitionBy("city").orderBy(
        desc("wins"), "meetings", "provider"
    )
    return (
        strategy.with_figures(
            get_best_provider_ranks(offers), own_rank=F.min(when(is_own, col("rank")))
        )
        .filter(~is_own & col("provider").isNotNull() & col("own_rank").isNotNull())
        .groupBy("city", "provider")
        .agg(
            count("*").alias("meetings"),
            count_if(col("rank") < col("own_rank")).alias("wins"),
        )
        .filter("wins > 0")
        .withColumn("rival_no", row_number().over(city_window))
        .filter(col("rival_no") <= top_n)
        .select("city", col("rival_no").cast("long"), "provider", "meetings", "wins")
    )


def find_frequent_tariffs(
    market: DataFrame, min_share: Decimal = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return tariffs that hold at least `min_share` of a commodity's top positions.

    Counts are exact, since partial aggregation already reduces the data to one row per tariff.
    """
    top_offers = market.filter(col("offer_rank") <= TOP_RANK).dropna(
        subset=["provider", "tariff_name"]
    )
    counts = top_offers.groupBy("commodity", "provider", "tariff_name").count()
    totals = counts.groupBy("commodity").agg(F.sum("count").alias("total_rows"))
    row_count = col("count").alias("estimated_rows")
    return (
        counts.join(totals, "commodity")
        .filter(col("count") >= col("total_rows") * min_share)
        .select("commodity", "provider", "tariff_name", "total_rows", row_count)
    )


def own_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retailer's rank and price gap to the leading competitor in each ranking."""
    return compute_own_positions(read_market(spark, data_dir))


def rank_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extra bonus required for each rank, to help set the rules' target ranks."""
    return compute_rank_costs(read_market(spark, data_dir))


def provider_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily visibility in the top ranks."""
    return compute_provider_visibility(read_market(spark, data_dir))


def town_top_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five competitors in each city."""
    return find_top_competitors(read_market(spark, data_dir))


def frequent_top_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tariffs that hold at least 1% of a commodity's top positions."""
    return find_frequent_tariffs(read_market(spark, data_dir))


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
