"""Incrementally update one day's bonuses as offers arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.pricing import MarginPolicy
from bonusgrid.plans.calculation.configuration import Configuration
from bonusgrid.plans.calculation.engine import (
    Calculation,
    compute_snapshot_stats,
    to_bands,
    usable_snapshot_dates,
)
from bonusgrid.schemas import LOCATION_KEY, RANKING_KEY, RESULTS_SCHEMA, SNAPSHOT_KEY
from bonusgrid.settings import OWN_PROVIDER, RUN_DATE
from bonusgrid.sources.store import PartitionKey, StoredTable, UpsertTable
from bonusgrid.sources.tables import create_local_df
from bonusgrid.sources.workspace import new_scratch_path, stage
from bonusgrid.streaming.base import (
    StreamJob,
    location_bucket,
    replay_table,
    filter_by_affected_keys,
)

OFFER_COLUMNS = (*RANKING_KEY, "offer_rank", "offer_id", "provider", "price_sum_net")
FEED_LOCATION_KEY = (*LOCATION_KEY, "feed")


class StreamingBonuses(StreamJob):
    """Maintains bonuses for `run_date` that match a batch calculation over all offers so far.

    Offers for the run date and the previous day are stored by location bucket, along with snapshot
    statistics for each batch. A batch reads only the affected buckets, recalculates its locations
    from all their offers, and upserts the bonuses for just those locations.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: Configuration,
        run_date: date,
        own_provider: str = OWN_PROVIDER,
        policy: MarginPolicy = MarginPolicy.SPEND_MARGIN,
    ):
        super().__init__(spark, folder)
        self._run_date = run_date
        self._arguments = (config, [run_date], own_provider, policy)
        partition_cols = [*SNAPSHOT_KEY, "batch_id"]
        self._offers = StoredTable(
            spark, f"{folder}/offers", partition_cols, sorted_by=["bucket"]
        )
        self._census = StoredTable(spark, f"{folder}/census", ["batch_id"])
        self._bonuses = UpsertTable(spark, f"{folder}/bonuses", FEED_LOCATION_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_usable_date = col("snapshot_date").isin(
            usable_snapshot_dates([self._run_date])
        )
        return stream_df.filter(is_usable_date).select(*OFFER_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).alias("batch_id")
        new_partitions = self._offers.replace(
            batch_df.select("*", batch_id_col, location_bucket()), rebalance=False
        )
        affected_partitions = self._affected_partitions(new_partitions)
        if not affected_partitions:
            return
        batch_stats_df = compute_snapshot_stats(
            self._offers.read(new_partitions)
        ).select("*", batch_id_col)
        self._census.replace(batch_stats_df, rebalance=False)
        affected_keys_df = broadcast_if_small(
            self._offers.read(affected_partitions).select(*FEED_LOCATION_KEY).distinct()
        )
        offers_df = self._offers.read()
        stats_df = self._census.read()
        calculation = Calculation(offers_df, *self._arguments, known_census=stats_df)
        affected_offers_df = stage(
            filter_by_affected_keys(
                calculation.snapshot_rows, affected_keys_df, FEED_LOCATION_KEY
            )
        )
        matches_df = calculation.match(
            calculation.terms, calculation.competitors(rows=affected_offers_df)
        )
        self._bonuses.upsert(
            batch_id,
            to_bands(calculation.targets(matches_df), "feed"),
            affected_keys_df,
        )

    def read(self) -> DataFrame:
        if self._bonuses.last_update() < 0:
            return create_local_df(self.spark, [], RESULTS_SCHEMA)
        return self._bonuses.read().select(*RESULTS_SCHEMA.names)

    def _affected_partitions(
        self, new_partitions: list[PartitionKey]
    ) -> list[PartitionKey]:
        """Return the offer partitions whose locations need their bonuses recalculated.

        A feed's first offer for the run date ends its fallback to the previous day, which affects
        all of that day's locations. Previous-day offers that arrive afterwards have no effect.
        """
        run_date = str(self._run_date)
        all_partitions = self._offers.partitions()
        current_feeds = {
            feed
            for day, feed, _ in set(all_partitions) - set(new_partitions)
            if day == run_date
        }
        newly_current_feeds = {
            feed for day, feed, _ in new_partitions if day == run_date
        } - current_feeds
        return [
            key
            for key in all_partitions
            if key[1] in newly_current_feeds
            or (
                key in new_partitions
                and (key[0] == run_date or key[1] not in current_feeds)
            )
        ]


def stream_bonus_calculation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the market history as a stream and return the bonuses for `run_date`."""
    config = Configuration.from_folder(spark, data_dir)
    job = StreamingBonuses(
        spark, new_scratch_path(spark, "live-bonuses"), config, run_date
    )
    return job.catch_up(
        replay_table(spark, data_dir, "market_snapshots", *OFFER_COLUMNS)
    )
