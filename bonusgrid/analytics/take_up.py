"""Customer sign-up rates by offer rank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from bonusgrid.operators.rankings import is_own_offer, ranked_offers
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.schemas import LOCATION_KEY, RANKING_KEY, SNAPSHOT_KEY
from bonusgrid.settings import OWN_PROVIDER
from bonusgrid.sources.tables import read_market, read_signups


def rankings_with_signups(
    market: DataFrame, signups: DataFrame, own_provider: str = OWN_PROVIDER
) -> DataFrame:
    """Return each ranking with its `households`, the retailer's `own_rank` and its `signups`.

    Each sign-up is attributed to the ranking with the same feed, location and day and the nearest
    consumption. Ties go to the lower consumption.
    """
    listing_key = (*LOCATION_KEY, *SNAPSHOT_KEY)
    consumption_window = Window.partitionBy(*listing_key).orderBy("consumption")
    consumption = col("consumption").cast("decimal(20,0)")
    rankings = (
        ranked_offers(market, listing_key)
        .groupBy(*RANKING_KEY)
        .agg(
            F.max("households").alias("households"),
            F.min(when(is_own_offer(own_provider), col("offer_rank"))).alias(
                "own_rank"
            ),
        )
        .withColumn(
            "above", (consumption + lag(consumption).over(consumption_window)) / 2
        )
        .withColumn(
            "up_to", (consumption + lead(consumption).over(consumption_window)) / 2
        )
    )
    renamed_signups = signups.withColumnsRenamed(
        {"signup_date": "snapshot_date", "consumption": "ordered"}
    )
    signup_counts = (
        renamed_signups.dropna(subset=["feed", "ordered"])
        .groupBy(*listing_key, "ordered")
        .count()
    )
    is_nearest = expr(
        "(above IS NULL OR ordered > above) AND (up_to IS NULL OR ordered <= up_to)"
    )
    return (
        join_null_safe(rankings, signup_counts, listing_key, "left", is_nearest)
        .groupBy(*RANKING_KEY, "households", "own_rank")
        .agg(coalesce(F.sum("count"), lit(0)).alias("signups"))
    )


def take_up_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sign-ups per thousand households at each rank that the retailer held."""
    rankings = rankings_with_signups(
        read_market(spark, data_dir), read_signups(spark, data_dir)
    )
    totals = rankings.groupBy("feed", "own_rank").agg(
        count("*").alias("rankings"),
        *(F.sum(name).alias(name) for name in ("households", "signups")),
    )
    return totals.withColumn("take_up", try_divide(1000 * col("signups"), "households"))
