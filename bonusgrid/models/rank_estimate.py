"""Estimate the rank that a price would reach on days without a snapshot.

For a known location, the model does a nearest-neighbour lookup in its price ladder: the latest
price observed at each rank. For an unknown location, it falls back to the mean rank of similar
prices for that consumption across all locations, and then to the mean rank of the feed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
)

from bonusgrid.functions.money import price_bracket
from bonusgrid.models.holdout import in_latest_snapshot
from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.rankings import first_per_rank
from bonusgrid.operators.relational import union_all
from bonusgrid.schemas import SERIES_KEY, RANKING_OUTPUT_COLUMNS
from bonusgrid.sources.store import StoredTable, save_table
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

# Prices within about this fraction of each other share a bracket.
BRACKET_WIDTH = 0.02


@dataclass(frozen=True)
class RankEstimator:
    """Nearest-price model. Per series, `ladders` maps prices from one `low` to the next to a rank."""

    ladders: DataFrame

    @classmethod
    def fit(cls, market: DataFrame, folder: str) -> "RankEstimator":
        """Fit the model on the priced offers in `market` and save it to `folder`."""
        df, strategy = colocate_with_strategy(market, SERIES_KEY, ["offer_rank"])
        price_ranks = (
            _priced_offers(df)
            .groupBy(*SERIES_KEY, "offer_rank")
            .agg(max_by("price_sum_net", "snapshot_date").cast("double").alias("price"))
            .groupBy(*SERIES_KEY, "price")
            .agg(
                avg("offer_rank").alias("rung"),
                count("*").alias("ranks"),
                F.sum("offer_rank").alias("rank_sum"),
            )
        )
        midpoint = coalesce((col("price") + col("cheaper")) / 2, lit(float("-inf")))
        ladders = strategy.with_previous(price_ranks, "price", "price", "cheaper")
        return cls(
            save_table(ladders.withColumn("low", midpoint).drop("cheaper"), folder)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RankEstimator":
        return cls(StoredTable(spark, folder).read())

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add `predicted_rank`, dropping offers from feeds not seen in training."""
        price = col("price_sum_net").cast("double")
        # As-of join: sort offers with their series' lower bounds and take the preceding bound's rank.
        queries = offers.select(
            "*", _bracket(price), array(price, lit(1.0)).alias("position")
        )
        bounds = self.ladders.select(
            *SERIES_KEY, array("low", lit(0.0)).alias("position"), "rung"
        )
        df, strategy = colocate_with_strategy(
            stage(union_all([queries, bounds])), SERIES_KEY, queries.columns
        )
        mean_rank = F.sum("rank_sum") / F.sum("ranks")
        bracket_groups = self.ladders.groupBy(
            "feed", "consumption", _bracket(col("price"))
        )
        by_bracket = broadcast_if_small(
            bracket_groups.agg(mean_rank.alias("bracket_rank"))
        )
        by_feed = broadcast_if_small(
            self.ladders.groupBy("feed").agg(mean_rank.alias("feed_rank"))
        )
        estimate = greatest(
            coalesce("local_rank", "bracket_rank", "feed_rank"), lit(1.0)
        )
        return (
            strategy.with_previous(df, "position", "rung", "local_rank")
            .filter(col("rung").isNull())
            .join(by_bracket, ["feed", "consumption", "bracket"], "left")
            .join(by_feed, "feed")
            .select(*offers.columns, estimate.alias("predicted_rank"))
        )


def backtest_ranks(market: DataFrame, folder: str) -> DataFrame:
    """Train on earlier snapshots, save the model to `folder`, and predict the latest offers' ranks."""
    is_holdout = in_latest_snapshot(market)
    model = RankEstimator.fit(market.filter(~is_holdout), folder)
    test_df = _priced_offers(market.filter(is_holdout))
    return model.predict(
        test_df.select(
            "offer_id", *RANKING_OUTPUT_COLUMNS, "price_sum_net", "offer_rank"
        )
    )


def offer_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers in each feed's latest snapshot with the rank predicted from their price."""
    return backtest_ranks(
        read_market(spark, data_dir), new_scratch_path(spark, "rank-model")
    )


def _priced_offers(market: DataFrame) -> DataFrame:
    return first_per_rank(market).filter(col("price_sum_net").isNotNull())


def _bracket(price: Column) -> Column:
    return price_bracket(price, BRACKET_WIDTH).alias("bracket")
