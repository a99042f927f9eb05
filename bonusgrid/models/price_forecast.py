"""Forecast the next price at the target rank.

Prices are usually unchanged and otherwise move by small factors. The model therefore takes the
last non-outlier price as a baseline and multiplies it by quantiles of the feed's past price ratios.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    min_by,
    percentile,
    when,
)

from bonusgrid.models.holdout import in_latest_snapshot
from bonusgrid.operators.rankings import load_order
from bonusgrid.schemas import LOCATION_KEY, SERIES_KEY
from bonusgrid.settings import TOP_RANK
from bonusgrid.sources.store import StoredTable, save_table
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

LOW_QUANTILE = 0.1
# Weight of the pooled factors, in observations, when blended with a feed's own factors.
POOLED_WEIGHT = 100
# A price this many times above or below the median of the last three is treated as a typo.
OUTLIER_FACTOR = 4


def price_steps(market: DataFrame, rank: int = TOP_RANK) -> DataFrame:
    """Return each positive price at `rank` with its series' previous price and baseline `level`."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("snapshot_date")
    lags = [lag("actual_price", offset).over(series_window) for offset in (1, 2, 3)]
    previous = col("previous_price")
    median = col("typical")
    is_outlier = (previous > median * OUTLIER_FACTOR) | (
        previous * OUTLIER_FACTOR < median
    )
    return (
        market.filter(col("offer_rank") == rank)
        .groupBy(*SERIES_KEY, "snapshot_date")
        .agg(min_by("price_sum_net", load_order(market)).alias("actual_price"))
        .filter("actual_price > 0")
        .withColumns(
            {
                "previous_price": lags[0],
                "typical": sum(lags) - least(*lags) - greatest(*lags),
            }
        )
        .filter(previous.isNotNull())
        .withColumn(
            "level", when(is_outlier, median).otherwise(previous).cast("double")
        )
        .drop("typical")
    )


@dataclass(frozen=True)
class PriceForecaster:
    """Quantile model. `factors` holds log price ratios per feed, plus a pooled row (null feed)."""

    factors: DataFrame

    @classmethod
    def fit(cls, steps: DataFrame, folder: str) -> "PriceForecaster":
        # Rounding caps the exact percentile histogram at 7,000 entries per doubling of the ratio.
        log_ratio = F.round(log(col("actual_price") / col("level")), 4)
        factors = steps.rollup("feed").agg(
            percentile(log_ratio, [LOW_QUANTILE, 0.5]).alias("factors"),
            count("*").alias("steps"),
        )
        return cls(save_table(factors, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceForecaster":
        return cls(StoredTable(spark, folder).read())

    def predict(self, steps: DataFrame) -> DataFrame:
        """Add `forecast_price` (the median) and `low_price` (the 10th percentile)."""
        pooled = self.factors.filter(col("feed").isNull()).select("factors").scalar()
        feed_weight = col("steps") / (col("steps") + POOLED_WEIGHT)

        def predict_quantile(index: int) -> Column:
            pooled_factor = coalesce(pooled[index], lit(0.0))
            blended = (
                feed_weight * col("factors")[index] + (1 - feed_weight) * pooled_factor
            )
            return col("level") * exp(coalesce(blended, pooled_factor))

        prices = {
            "forecast_price": predict_quantile(1),
            "low_price": predict_quantile(0),
        }
        return (
            steps.join(self.factors, "feed", "left")
            .withColumns(prices)
            .drop("factors", "steps")
        )


def backtest_forecast(market: DataFrame, folder: str) -> DataFrame:
    """Train on earlier snapshots, forecast the latest, and save the `model` and its `errors`."""
    steps = stage(price_steps(market))
    is_holdout = in_latest_snapshot(market)
    model = PriceForecaster.fit(steps.filter(~is_holdout), f"{folder}/model")
    forecasts = model.predict(steps.filter(is_holdout))
    actual = col("actual_price").cast("double")
    errors = forecasts.groupBy("feed").agg(
        count("*").alias("series"),
        avg(F.abs(actual - col("forecast_price"))).alias("mean_error"),
        avg(F.abs(actual - col("previous_price"))).alias("mean_error_of_previous"),
        avg((actual < col("low_price")).cast("int")).alias("share_below_low"),
    )
    save_table(errors, f"{folder}/errors")
    price_cols = ("previous_price", "actual_price", "forecast_price", "low_price")
    return forecasts.select(
        "feed", *LOCATION_KEY, "consumption", "snapshot_date", *price_cols
    )


def target_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the price at rank three in each feed's latest snapshot from earlier snapshots."""
    return backtest_forecast(
        read_market(spark, data_dir), new_scratch_path(spark, "price-forecast")
    )
