"""Estimate the probability that a provider changes its unit price at a location overnight.

The model is a hierarchy of observed repricing rates, each shrunk towards its parent: locations
towards their postcode district, and districts and providers towards the whole market. The provider
and location odds are then combined into the prior for that provider's rate at that location.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, left, lit

from bonusgrid.models.holdout import in_latest_snapshot
from bonusgrid.operators.rankings import daily_price_changes
from bonusgrid.operators.relational import join_null_safe, union_all
from bonusgrid.schemas import LOCATION_KEY
from bonusgrid.sources.store import StoredTable, save_table
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

LEVELS = {
    "market": (),
    "provider": ("provider",),
    "district": ("district",),
    "place": LOCATION_KEY,
    "listing": ("provider", *LOCATION_KEY),
}
# Weight of the prior, as a pseudo-count of observed nights.
PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class RepricingModel:
    """Hierarchical model backed by `counts` of nights and price changes, partitioned by level."""

    counts: StoredTable

    @classmethod
    def fit(cls, observations: DataFrame, folder: str) -> "RepricingModel":
        aggs = (count("*").alias("nights"), count_if("repriced").alias("changes"))
        model = cls.load(observations.sparkSession, folder)
        model.counts.replace(
            union_all(
                _with_district(observations)
                .groupBy(*keys)
                .agg(*aggs)
                .withColumn("level", lit(level))
                for level, keys in LEVELS.items()
            )
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RepricingModel":
        return cls(StoredTable(spark, folder, ["level"]))

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add the repricing `probability` and the market-wide baseline rate, `market_share`."""

        def shrink_rate(level: str, prior: Column) -> Column:
            changes = col(f"{level}_changes")
            nights = col(f"{level}_nights")
            return coalesce(
                (changes + PRIOR_WEIGHT * prior) / (nights + PRIOR_WEIGHT), prior
            )

        def to_odds(rate: Column) -> Column:
            return rate / (1 - rate)

        totals = self.counts.read([("market",)]).first()
        market_rate = lit((totals.changes + 1) / (totals.nights + 2))
        joined = _with_district(observations)
        for level, keys in LEVELS.items():
            if keys:
                count_cols = (
                    col(name).alias(f"{level}_{name}") for name in ("nights", "changes")
                )
                counts = self.counts.read([(level,)]).select(*keys, *count_cols)
                joined = join_null_safe(joined, counts, keys, "left")
        location_rate = shrink_rate("place", shrink_rate("district", market_rate))
        prior_odds = (
            to_odds(shrink_rate("provider", market_rate))
            * to_odds(location_rate)
            / to_odds(market_rate)
        )
        probability = shrink_rate("listing", 1 - 1 / (1 + prior_odds))
        return joined.select(
            *observations.columns,
            probability.alias("probability"),
            market_rate.alias("market_share"),
        )


def backtest_repricing(market: DataFrame, folder: str) -> DataFrame:
    """Train on earlier nights, score the latest, and save the `model` and its `errors`."""
    labelled = (
        daily_price_changes(market)
        .withColumn("repriced", col("move") != 0)
        .drop("move")
    )
    observations = stage(labelled)
    is_holdout = in_latest_snapshot(market)
    model = RepricingModel.fit(observations.filter(~is_holdout), f"{folder}/model")
    scored = stage(model.predict(observations.filter(is_holdout)))

    def mean_squared_error(prediction_col: str) -> Column:
        return avg((col("repriced").cast("double") - col(prediction_col)) ** 2)

    errors = scored.groupBy("feed").agg(
        count("*").alias("cases"),
        mean_squared_error("probability").alias("squared_error"),
        mean_squared_error("market_share").alias("squared_error_of_market_share"),
    )
    save_table(errors, f"{folder}/errors")
    return scored.select(
        "feed", *LOCATION_KEY, "provider", "snapshot_date", "repriced", "probability"
    )


def repricing_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repricing probabilities for each feed's latest night from earlier nights."""
    return backtest_repricing(
        read_market(spark, data_dir), new_scratch_path(spark, "repricing-model")
    )


def _with_district(df: DataFrame) -> DataFrame:
    return df.withColumn("district", left("zip", lit(2)))
