"""Offer changes between consecutive snapshots of a feed.

An offer is a provider's tariff in one series. Duplicate offers within a snapshot are deduplicated
by keeping the row that was loaded first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    product,
    row_number,
    when,
)

from bonusgrid.operators.placement import colocate
from bonusgrid.operators.rankings import (
    build_series_calendar,
    align_with_previous_day,
    load_order,
)
from bonusgrid.schemas import LOCATION_KEY, SERIES_KEY
from bonusgrid.sources.store import save_table
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path

OFFER_KEY = (*LOCATION_KEY, "consumption", "provider", "tariff_name")
INDEX_BASE = 100


def compare_consecutive_snapshots(market: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each offer's previous and current price and rank. A null rank means not listed."""

    def first_loaded(column: str, condition: Column) -> Column:
        return min_by(column, when(condition, load_order(market)))

    is_new = col("is_new")
    # There are about as many pairs as rows, so repartition before any task aggregates pairs.
    by_series = colocate(market, SERIES_KEY, fan_out=1)
    return (
        align_with_previous_day(by_series, calendar, "feed", "snapshot_date")
        .groupBy("feed", "snapshot_date", *OFFER_KEY, "previous_date")
        .agg(
            first_loaded("price_sum_net", ~is_new).alias("old_price"),
            first_loaded("price_sum_net", is_new).alias("new_price"),
            first_loaded("offer_rank", ~is_new).alias("old_rank"),
            first_loaded("offer_rank", is_new).alias("new_rank"),
            first_loaded("households", is_new).alias("households"),
        )
    )


def find_changed_offers(market: DataFrame) -> DataFrame:
    """Return offers that were added, removed or repriced, ignoring rank-only changes."""
    change_kind = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .when(~col("old_price").eqNullSafe(col("new_price")), "repriced")
    )
    diff_cols = ("old_price", "new_price", "old_rank", "new_rank")
    return (
        compare_consecutive_snapshots(market, _build_feed_calendar(market))
        .select(
            "feed",
            "snapshot_date",
            *OFFER_KEY,
            "previous_date",
            change_kind.alias("change_kind"),
            *diff_cols
        )
        .filter(col("change_kind").isNotNull())
    )


def compute_chained_index(market: DataFrame) -> DataFrame:
    """Compute a chained price index per feed from offers priced in two consecutive snapshots."""

    def weighted_sum(price_col: str) -> Column:
        return F.sum(col(price_col).cast("double") * col("households"))

    calendar = _build_feed_calendar(market)
    ratios = (
        compare_consecutive_snapshots(market, calendar)
        .filter("old_price > 0 AND new_price > 0 AND households > 0")
        .groupBy("feed", "snapshot_date")
        .agg(
            count("*").alias("matched_offers"),
            (weighted_sum("new_price") / weighted_sum("old_price")).alias(
                "price_ratio"
            ),
        )
    )
    cumulative_ratio = product("price_ratio").over(
        Window.partitionBy("feed").orderBy("snapshot_date")
    )
    return calendar.join(ratios, ["feed", "snapshot_date"], "left").select(
        "feed",
        "snapshot_date",
        coalesce("matched_offers", lit(0)).alias("matched_offers"),
        "price_ratio",
        (INDEX_BASE * coalesce(cumulative_ratio, lit(1.0))).alias("price_index"),
    )


def build_price_periods(market: DataFrame) -> DataFrame:
    """Collapse a feed's consecutive snapshots that list an offer at the same price into one row."""
    price_key = (*OFFER_KEY, "feed", "price_sum_net")
    load_sequence = load_order(market)
    price_window = Window.partitionBy(*price_key).orderBy("day_no")
    aggregations = {
        "valid_from": F.min("snapshot_date"),
        "valid_until": F.max("snapshot_date"),
        "snapshots": count("*"),
        "best_rank": F.min("offer_rank"),
        "is_current": bool_or(col("next_date").isNull()),
    }
    period_cols = (
        "valid_from",
        "valid_until",
        "price_sum_net",
        "snapshots",
        "best_rank",
        "is_current",
    )
    return (
        colocate(market, SERIES_KEY)
        .groupBy(*OFFER_KEY, "feed", "snapshot_date")
        .agg(
            *(
                min_by(name, load_sequence).alias(name)
                for name in ("price_sum_net", "offer_rank")
            )
        )
        .join(_build_feed_calendar(market), ["feed", "snapshot_date"])
        # Gaps and islands: day_no minus the row number is constant across consecutive snapshots.
        .withColumn("run", col("day_no") - row_number().over(price_window))
        .groupBy(*price_key, "run")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("feed", *OFFER_KEY, *period_cols)
    )


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offers added, removed or repriced between consecutive snapshots."""
    return find_changed_offers(read_market(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a like-for-like price index per feed, unaffected by added or removed offers."""
    return compute_chained_index(read_market(spark, data_dir))


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each offer's price history, with one row per constant-price period."""
    return save_table(
        build_price_periods(read_market(spark, data_dir)),
        new_scratch_path(spark, "price-history"),
    )


def _build_feed_calendar(market: DataFrame) -> DataFrame:
    return build_series_calendar(market, "feed", "snapshot_date")
