"""Market history transformations shared by the jobs and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from bonusgrid.operators.groups import GroupStrategy, colocate_with_strategy
from bonusgrid.operators.placement import broadcast_if_small, colocate
from bonusgrid.operators.relational import keep_first
from bonusgrid.schemas import LOCATION_KEY, RANKING_KEY

# Columns that define the load order of offers. Which ones a snapshot has depends on its source.
LOAD_ORDER = ("archive_id", "src_file", "line_no", "offer_id")


def place() -> Column:
    """Combine postcode and city into a struct, so that null fields compare as equal."""
    return struct(*LOCATION_KEY).alias("place")


def place_hash() -> Column:
    """Return a 64-bit location hash that distinguishes a null postcode from a null city."""
    return xxhash64(*LOCATION_KEY, *(col(name).isNull() for name in LOCATION_KEY))


def is_own_offer(own_provider: str) -> Column:
    """Check whether an offer belongs to the retailer. A null provider counts as a competitor."""
    return col("provider").eqNullSafe(own_provider)


def load_order(offers: DataFrame) -> Column:
    """Return a sort key for the order in which a snapshot's offers were loaded."""
    order_cols = _load_order_columns(offers)
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def first_per_rank(
    offers: DataFrame, ranking_keys: Sequence[str] = RANKING_KEY
) -> DataFrame:
    """Deduplicate offers by rank within each ranking, keeping the first one loaded."""
    return keep_first(
        offers, [*ranking_keys, "offer_rank"], _load_order_columns(offers)
    )


def ranked_offers(
    market: DataFrame, together: Sequence[str] = RANKING_KEY
) -> DataFrame:
    """Return one offer per rank, colocated by the `together` keys to minimise later shuffles."""
    return first_per_rank(colocate(market, together))


def ranked_offers_with_strategy(market: DataFrame) -> tuple[DataFrame, GroupStrategy]:
    """Return one offer per rank and the strategy for comparing offers within a ranking."""
    colocated, strategy = colocate_with_strategy(market, RANKING_KEY, ["offer_rank"])
    return first_per_rank(colocated), strategy


def place_households(market: DataFrame) -> DataFrame:
    """Return the maximum household count the portal has reported for each location."""
    return market.groupBy(*LOCATION_KEY).agg(F.max("households").alias("households"))


def build_series_calendar(df: DataFrame, series_col: str, date_col: str) -> DataFrame:
    """Return the distinct dates of each series with `day_no`, `previous_date` and `next_date`."""
    window = Window.partitionBy(series_col).orderBy(date_col)
    dates = df.select(series_col, date_col).distinct()
    return broadcast_if_small(
        dates.withColumns(
            {
                "day_no": row_number().over(window),
                "previous_date": lag(date_col).over(window),
                "next_date": lead(date_col).over(window),
            }
        )
    )


def align_with_previous_day(
    df: DataFrame, calendar: DataFrame, series_col: str, date_col: str
) -> DataFrame:
    """Align each date's rows (`is_new`) with the rows of the previous date in the series.

    Both sides carry the later date and `previous_date`, so a single aggregation can deduplicate
    and compare them. The first date of a series appears only as the old side of the second.
    """

    def build_side(is_new: bool, new_date_col: str, old_date_col: str) -> Column:
        dates = (col(new_date_col).alias("new"), col(old_date_col).alias("old"))
        return struct(lit(is_new).alias("is_new"), *dates)

    sides = array(
        build_side(True, date_col, "previous_date"),
        build_side(False, "next_date", date_col),
    )
    return (
        df.join(calendar, [series_col, date_col])
        .withColumn("_side", explode(sides))
        .filter(col("_side.new").isNotNull() & col("_side.old").isNotNull())
        .select(
            *(name for name in df.columns if name != date_col),
            col("_side.new").alias(date_col),
            col("_side.old").alias("previous_date"),
            "_side.is_new",
        )
    )


def daily_price_changes(market: DataFrame) -> DataFrame:
    """Compute the day-over-day change in each provider's lowest unit price per location and feed.

    `move` is 0 for an unchanged price. A row is returned only if both calendar days have a price.
    """
    listing_keys = (*LOCATION_KEY, "provider", "feed")
    window = Window.partitionBy(*listing_keys).orderBy("snapshot_date")
    is_consecutive = datediff("snapshot_date", lag("snapshot_date").over(window)) == 1
    return (
        market.filter(col("provider").isNotNull() & col("kwh_rate").isNotNull())
        .groupBy(*listing_keys, "snapshot_date")
        .agg(F.min("kwh_rate").alias("rate"))
        .withColumn(
            "move", when(is_consecutive, col("rate") - lag("rate").over(window))
        )
        .filter(col("move").isNotNull())
        .drop("rate")
    )


def _load_order_columns(offers: DataFrame) -> list[str]:
    return [name for name in LOAD_ORDER if name in offers.columns]
