"""Data quality reports to review before using market data in bonus calculations."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from bonusgrid.functions.dates import parse_compact_date
from bonusgrid.functions.money import at_least_zero
from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.operators.ordered import middle_prices
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.rankings import load_order, place
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.plans.calculation.engine import with_snapshot
from bonusgrid.schemas import (
    MONEY_SUM,
    RANKING_KEY,
    RANKING_OUTPUT_COLUMNS,
    SNAPSHOT_KEY,
)
from bonusgrid.sources.tables import read_market, read_table
from bonusgrid.sources.workspace import checkpoint, stage

SUM_TOLERANCE = Decimal("0.01")
OUTLIER_FACTOR = 2
MIN_OFFERS_FOR_OUTLIERS = 5


def total_offer_bonus() -> Column:
    """Sum an offer's two bonuses, treating nulls as 0."""
    return coalesce("nc_bonus", lit(0)) + coalesce("i_bonus", lit(0))


def build_fallback_calendar(market: DataFrame, calculations: DataFrame) -> DataFrame:
    """Resolve the snapshot for each feed and run date, up to one day after the latest snapshot."""
    snapshots = checkpoint(
        market.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("offers"))
    )
    start_date, end_date = snapshots.agg(
        F.min("snapshot_date"), F.max("snapshot_date") + 1
    ).first()
    run_dates = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    feed_usage = calculations.select("feed", lit(1).alias("n")).union(
        snapshots.select("feed", lit(0))
    )
    status = (
        when(col("snapshot_date").isNull(), "missing")
        .when(col("snapshot_date") == col("date_calculated"), "current")
        .otherwise("fallback")
    )
    return (
        feed_usage.groupBy("feed")
        .agg(F.sum("n").alias("calculations"))
        .withColumn("date_calculated", explode(run_dates))
        .transform(with_snapshot, snapshots)
        .join(snapshots, list(SNAPSHOT_KEY), "left")
        .select(
            "feed",
            col("date_calculated").alias("run_date"),
            status.alias("status"),
            "snapshot_date",
            coalesce("offers", lit(0)).alias("offers"),
            "calculations",
        )
    )


def compute_snapshot_freshness(market: DataFrame) -> DataFrame:
    """Compute row count, share and lag in days per snapshot and portal export date."""
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY)
    lag_days = datediff("snapshot_date", parse_compact_date(col("export_date")))
    return (
        market.groupBy("feed", "snapshot_date", "export_date")
        .agg(F.count("*").alias("offers"), count_distinct(place()).alias("places"))
        .withColumns(
            {
                "share": col("offers") / F.sum("offers").over(snapshot_window),
                "lag_days": lag_days.cast("long"),
                "mixed_dates": F.count("export_date").over(snapshot_window) > 1,
            }
        )
    )


def find_invalid_rankings(market: DataFrame) -> DataFrame:
    """Find rankings with duplicate, conflicting, missing or unpriced ranks, or price inversions."""
    offer_fields = struct("provider", "tariff_name", "price_sum_net")
    offers, strategy = colocate_with_strategy(market, RANKING_KEY, ["offer_rank"])
    rank_stats = offers.groupBy(*RANKING_KEY, "offer_rank").agg(
        F.count("*").alias("copies"),
        (F.min(offer_fields) != F.max(offer_fields)).alias("conflicting"),
        min_by("price_sum_net", load_order(market)).alias("price"),
    )
    violation_counts = {
        "repeated_rows": F.sum("copies") - F.count("*"),
        "conflicting_ranks": count_if("conflicting"),
        "missing_ranks": at_least_zero(F.max("offer_rank"))
        - count_if(col("offer_rank") >= 1),
        "unpriced_ranks": count_if(col("price").isNull()),
        "price_inversions": count_if(col("price") < col("price_above")),
    }
    return (
        strategy.with_previous(rank_stats, "offer_rank", "price", "price_above")
        .groupBy(*RANKING_OUTPUT_COLUMNS)
        .agg(
            F.sum("copies").alias("offers"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .filter(greatest(*violation_counts) > 0)
    )


def find_price_anomalies(market: DataFrame) -> DataFrame:
    """Find offers whose total does not match its components or is far from the ranking's median.

    Medians are computed only for the few rankings with a mismatched total or a price range wide
    enough to contain an outlier.
    """
    price = col("price_sum_net")
    median = col("lower_middle")
    expected_price = (col("basic_rate") + col("kwh_sum") - total_offer_bonus()).cast(
        MONEY_SUM
    )
    is_mismatch = coalesce(F.abs(price - expected_price) > SUM_TOLERANCE, lit(False))
    is_outlier = (price * OUTLIER_FACTOR < median) | (price > median * OUTLIER_FACTOR)
    priced_offers = market.filter(price.isNotNull()).withColumn(
        "ranking_hash", xxhash64(*RANKING_KEY)
    )
    candidate_rankings = (
        priced_offers.groupBy("ranking_hash")
        .agg(
            (
                bool_or(is_mismatch) | (F.max(price) > F.min(price) * OUTLIER_FACTOR)
            ).alias("doubt")
        )
        .filter("doubt")
    )
    candidate_offers = stage(
        priced_offers.join(
            broadcast_if_small(candidate_rankings), "ranking_hash", "left_semi"
        )
    )
    medians = middle_prices(
        candidate_offers, RANKING_KEY, "price_sum_net", F.count("*").alias("offers")
    )
    return (
        join_null_safe(candidate_offers, broadcast_if_small(medians), RANKING_KEY)
        .select(
            "offer_id",
            *RANKING_OUTPUT_COLUMNS,
            "provider",
            price,
            expected_price.alias("expected_price"),
            median.alias("median_price"),
            is_mismatch.alias("sum_mismatch"),
            (is_outlier & (col("offers") >= MIN_OFFERS_FOR_OUTLIERS)).alias("outlier"),
        )
        .filter("sum_mismatch OR outlier")
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether calculations would use current data, fall back or fail, per feed and day."""
    calculations = read_table(spark, data_dir, "bonus_calculation_1")
    return build_fallback_calendar(read_market(spark, data_dir), calculations)


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of stale or undated rows in each snapshot."""
    return compute_snapshot_freshness(read_market(spark, data_dir))


def ranking_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rankings that fail the rank sequence or price checks."""
    return find_invalid_rankings(read_market(spark, data_dir))


def offer_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offers whose price is likely incorrect."""
    return find_price_anomalies(read_market(spark, data_dir))
