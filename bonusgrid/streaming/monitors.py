"""Live tables over incoming offers and results, maintained with Spark streaming aggregations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline_outer,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from bonusgrid.functions.dates import parse_compact_date
from bonusgrid.operators.pricing import total_bonus
from bonusgrid.operators.rankings import is_own_offer
from bonusgrid.schemas import (
    CALCULATION_ID,
    MONEY_TOTAL,
    LOCATION_KEY,
    RUN_KEY,
    SERIES_KEY,
)
from bonusgrid.settings import OWN_PROVIDER, TOP_RANK
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import read_table
from bonusgrid.sources.workspace import new_scratch_path
from bonusgrid.streaming.base import AggregatingJob, StreamJob, replay_table

WINDOW_DAYS = 3


class MarketLeaders(AggregatingJob):
    """Track each series' best-ranked priced competitor offer on the latest date that has one."""

    key = SERIES_KEY
    details = (
        "snapshot_date",
        "offer_id",
        "offer_rank",
        "provider",
        "tariff_name",
        "price_sum_net",
    )

    def __init__(
        self, spark: SparkSession, folder: str, own_provider: str = OWN_PROVIDER
    ):
        super().__init__(spark, folder)
        self._own_provider = own_provider

    def prepare(self, stream: DataFrame) -> DataFrame:
        sort_key = struct(-unix_date("snapshot_date"), "offer_rank", "offer_id")
        return (
            stream.filter(
                ~is_own_offer(self._own_provider) & col("price_sum_net").isNotNull()
            )
            .groupBy(*SERIES_KEY)
            .agg(min_by(struct(*self.details), sort_key).alias("leader"))
            .select("feed", *LOCATION_KEY, "consumption", "leader.*")
        )


class OwnRankAlerts(AggregatingJob):
    """Emit an alert for each day the retailer drops out of or re-enters a series' top ranks.

    The state per series is the set of snapshot dates and own ranks. A series' alerts are
    recomputed whenever its state changes, so a late-arriving row can retract an alert.
    """

    key = SERIES_KEY

    def __init__(
        self, spark: SparkSession, folder: str, own_provider: str = OWN_PROVIDER
    ):
        super().__init__(spark, folder)
        self._own_provider = own_provider

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_own = is_own_offer(self._own_provider)
        observation = struct(
            "snapshot_date",
            (~is_own).alias("absent"),
            when(is_own, col("offer_rank")).alias("rank"),
        )

        def is_first_of_day(entry: Column, index: Column) -> Column:
            return ~entry["snapshot_date"].eqNullSafe(
                get("seen", index - 1)["snapshot_date"]
            )

        def is_top_ranked(day: Column) -> Column:
            return coalesce(day["rank"] <= TOP_RANK, lit(False))

        def compare_with_previous(day: Column, index: Column) -> Column:
            previous = get("days", index - 1)
            crossed_threshold = (index > 0) & (
                is_top_ranked(previous) != is_top_ranked(day)
            )
            alert = when(
                crossed_threshold,
                when(is_top_ranked(day), "regained").otherwise("lost"),
            )
            return struct(
                day["snapshot_date"].alias("snapshot_date"),
                previous["snapshot_date"].alias("previous_date"),
                alert.alias("alert"),
                previous["rank"].alias("previous_rank"),
                day["rank"].alias("own_rank"),
            )

        alerts = F.filter(
            transform("days", compare_with_previous),
            lambda day: day["alert"].isNotNull(),
        )
        return (
            stream.groupBy(*SERIES_KEY)
            .agg(sort_array(collect_set(observation)).alias("seen"))
            .withColumn("days", F.filter("seen", is_first_of_day))
            # A series without alerts emits one null row, which overwrites its previous alerts.
            .select(*SERIES_KEY, inline_outer(alerts))
        )

    def read(self) -> DataFrame:
        alert_cols = ("previous_date", "alert", "previous_rank", "own_rank")
        alerts = super().read().filter(col("alert").isNotNull())
        return alerts.select(
            "feed", "snapshot_date", *LOCATION_KEY, "consumption", *alert_cols
        )


class RollingPrices(AggregatingJob):
    """Compute sliding-window price statistics for top-ranked offers by portal export date."""

    key = ("feed", "consumption", "window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        price, day = col("price_sum_net"), col("day")
        window = F.window(day.cast("timestamp_ntz"), f"{WINDOW_DAYS} days", "1 day")
        metrics = {
            "offers": count("*"),
            "stale_offers": count_if(day < col("snapshot_date")),
            "min_price": F.min(price),
            "max_price": F.max(price),
            "mean_price": F.sum(price).cast("double") / count("*"),
        }
        return (
            stream.filter((col("offer_rank") <= TOP_RANK) & price.isNotNull())
            .withColumn(
                "day", coalesce(parse_compact_date(col("export_date")), "snapshot_date")
            )
            .groupBy("feed", "consumption", window)
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(
                "feed",
                "consumption",
                col("window.start").cast("date").alias("window_start"),
                (col("window.end").cast("date") - 1).alias("window_end"),
                *metrics,
            )
        )


class BillingUsage(StreamJob):
    """Aggregate result counts and bonuses by department and day. The state is one row per run."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, calculations: DataFrame):
        super().__init__(spark, folder)
        self._departments = calculations.select(
            CALCULATION_ID, col("suffix").alias("department_responsible")
        )
        self._totals = StoredTable(spark, f"{folder}/table")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*RUN_KEY).agg(
            count("*").alias("rows"), F.sum(total_bonus()).alias("bonus")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.replace(
            batch.join(self._departments, CALCULATION_ID, "left")
            .groupBy("department_responsible", "date_calculated")
            .agg(
                F.sum("rows").alias("amount"),
                count("*").alias("calculations"),
                F.sum("bonus").cast(MONEY_TOTAL).alias("bonus_total"),
            )
        )

    def read(self) -> DataFrame:
        return self._totals.read()


def stream_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the market history as a stream and return the leading competitors."""
    offers = replay_table(
        spark, data_dir, "market_snapshots", *SERIES_KEY, *MarketLeaders.details
    )
    return MarketLeaders(spark, new_scratch_path(spark, "leaders")).catch_up(offers)


def stream_own_rank_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the market history as a stream and return the final set of rank alerts."""
    columns = (*SERIES_KEY, "snapshot_date", "provider", "offer_rank")
    offers = replay_table(spark, data_dir, "market_snapshots", *columns)
    return OwnRankAlerts(spark, new_scratch_path(spark, "alerts")).catch_up(offers)


def stream_rolling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the market history as a stream and return three-day rolling price statistics."""
    columns = (
        "feed",
        "consumption",
        "snapshot_date",
        "export_date",
        "offer_rank",
        "price_sum_net",
    )
    offers = replay_table(spark, data_dir, "market_snapshots", *columns)
    return RollingPrices(spark, new_scratch_path(spark, "rolling-prices")).catch_up(
        offers
    )


def stream_billing_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results history as a stream and return daily usage per department."""
    calculations = read_table(spark, data_dir, "bonus_calculation_1")
    results = replay_table(spark, data_dir, "bonus_results", *RUN_KEY, "nc", "ib")
    return BillingUsage(spark, new_scratch_path(spark, "usage"), calculations).catch_up(
        results
    )
