"""Estimate daily sign-ups per ranking.

The estimate is the ranking's household count times one factor each for its feed and consumption,
the retailer's rank, its city and its location. The factors of this Poisson model are fitted one at
a time with the others held fixed, and are shrunk towards 1 where sign-ups are sparse.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, try_divide

from bonusgrid.analytics.take_up import rankings_with_signups
from bonusgrid.models.holdout import in_latest_snapshot
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.schemas import LOCATION_KEY, SERIES_KEY
from bonusgrid.sources.store import StoredTable, save_table
from bonusgrid.sources.tables import read_market, read_signups
from bonusgrid.sources.workspace import new_scratch_path, stage

# Each factor's grouping keys and the prior weight, in sign-ups, that shrinks it towards 1.
FACTORS = {
    "level": (("feed", "consumption"), 0.01),
    "rank": (("own_rank",), 5.0),
    "town": (("city",), 10.0),
    "place": (LOCATION_KEY, 10.0),
}
FIT_ITERATIONS = 2


@dataclass(frozen=True)
class DemandModel:
    """Poisson model with one stored table of `factor` values per entry in `FACTORS`."""

    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, rankings: DataFrame, folder: str) -> "DemandModel":
        totals = (F.sum(name).alias(name) for name in ("households", "signups"))
        totals_df = stage(rankings.groupBy(*SERIES_KEY, "own_rank").agg(*totals))
        factors = {}
        for name, (keys, prior_weight) in list(FACTORS.items()) * FIT_ITERATIONS:
            partial_model = cls(
                {other: table for other, table in factors.items() if other != name}
            )
            factor = (F.sum("signups") + prior_weight) / (
                F.sum("expected") + prior_weight
            )
            fitted = (
                partial_model.predict(totals_df, "expected")
                .groupBy(*keys)
                .agg(factor.alias("factor"))
            )
            factors[name] = stage(fitted)
        return cls(
            {
                name: save_table(table, f"{folder}/{name}")
                for name, table in factors.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DemandModel":
        return cls(
            {name: StoredTable(spark, f"{folder}/{name}").read() for name in FACTORS}
        )

    def predict(self, rankings: DataFrame, output_col: str) -> DataFrame:
        """Add the expected sign-ups as `output_col`. Keys not seen in training get a factor of 1."""
        df = rankings.withColumn(output_col, greatest("households", lit(0.0)))
        for name, table in self.factors.items():
            joined = join_null_safe(df, table, FACTORS[name][0], "left").fillna(
                {"factor": 1.0}
            )
            df = joined.withColumn(output_col, col(output_col) * col("factor")).drop(
                "factor"
            )
        return df


def backtest_demand(market: DataFrame, signups: DataFrame, folder: str) -> DataFrame:
    """Train on earlier snapshots, score the latest, and save the `model` and its `errors`."""
    rankings = stage(rankings_with_signups(market, signups))
    is_holdout = in_latest_snapshot(market)
    train_df = rankings.filter(~is_holdout)
    model = DemandModel.fit(train_df, f"{folder}/model")
    rate = try_divide(F.sum("signups"), F.sum("households")).alias("rate")
    test_df = rankings.filter(is_holdout).join(
        train_df.groupBy("feed").agg(rate), "feed"
    )
    first_rank_scenario = model.predict(test_df, "expected_signups").withColumns(
        {"actual_rank": col("own_rank"), "own_rank": lit(1).cast("long")}
    )
    estimates = stage(model.predict(first_rank_scenario, "expected_if_first"))
    actual = col("signups")
    errors = estimates.groupBy("feed").agg(
        count("*").alias("rankings"),
        avg((actual - col("expected_signups")) ** 2).alias("squared_error"),
        avg((actual - col("households") * col("rate")) ** 2).alias(
            "squared_error_of_rate"
        ),
    )
    save_table(errors, f"{folder}/errors")
    return estimates.select(
        *("feed", *LOCATION_KEY, "consumption", "snapshot_date", "households"),
        col("actual_rank").alias("own_rank"),
        *("signups", "expected_signups", "expected_if_first"),
    )


def signup_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sign-ups expected in each newest ranking, at the retailer's rank and in first place."""
    market = read_market(spark, data_dir)
    signups = read_signups(spark, data_dir)
    return backtest_demand(market, signups, new_scratch_path(spark, "demand"))
