"""Incrementally update each campaign's bonus spend from sign-ups, however late they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bonusgrid.operators.relational import join_null_safe
from bonusgrid.plans.settlement import get_effective_bands, settle_signups
from bonusgrid.schemas import CAMPAIGN_ID, MONEY_TOTAL
from bonusgrid.sources.store import UpsertTable
from bonusgrid.sources.tables import read_results
from bonusgrid.sources.workspace import new_scratch_path, stage
from bonusgrid.streaming.base import (
    StreamJob,
    location_bucket,
    replay_table,
    filter_by_location_buckets,
)

CAMPAIGN_DAY_KEY = (CAMPAIGN_ID, "signup_date")


class CampaignSpend(StreamJob):
    """Sum sign-ups and bonuses by campaign and day. Sign-ups with no bonus have a null campaign."""

    def __init__(self, spark: SparkSession, folder: str, results: DataFrame):
        super().__init__(spark, folder)
        bands = get_effective_bands(results).select("*", location_bucket())
        self._bands = stage(bands.sortWithinPartitions("bucket"))
        self._totals = UpsertTable(spark, f"{folder}/totals", CAMPAIGN_DAY_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        settled_df = settle_signups(
            batch, filter_by_location_buckets(self._bands, batch)
        ).select(
            *CAMPAIGN_DAY_KEY,
            lit(1).alias("signups"),
            *(col(name).alias(f"{name}_total") for name in ("nc", "ib")),
        )
        totals = stage(_sum_by_campaign_day(settled_df))
        if self._totals.last_update() >= 0:
            existing_df = join_null_safe(
                self._totals.read(), totals, CAMPAIGN_DAY_KEY, "left_semi"
            )
            totals = _sum_by_campaign_day(totals.unionByName(existing_df))
        self._totals.upsert(batch_id, totals)

    def read(self) -> DataFrame:
        cumulative_window = Window.partitionBy(CAMPAIGN_ID).orderBy("signup_date")
        spend = F.sum(col("nc_total") + col("ib_total")).over(cumulative_window)
        return self._totals.read().withColumn("spend_to_date", spend.cast(MONEY_TOTAL))


def stream_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sign-ups as a stream and return daily and cumulative spend per campaign."""
    job = CampaignSpend(
        spark, new_scratch_path(spark, "spend"), read_results(spark, data_dir)
    )
    return job.catch_up(replay_table(spark, data_dir, "signups"))


def _sum_by_campaign_day(df: DataFrame) -> DataFrame:
    amounts = (
        F.sum(name).cast(MONEY_TOTAL).alias(name) for name in ("nc_total", "ib_total")
    )
    return df.groupBy(*CAMPAIGN_DAY_KEY).agg(
        F.sum("signups").alias("signups"), *amounts
    )
