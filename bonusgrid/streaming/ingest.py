"""Streaming ingestion of feed archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.relational import count_difference, key_in, union_all
from bonusgrid.plans.ingest.deliveries import (
    IngestReport,
    accepted_archives,
    inspect_archives,
    parse_archives,
    rejected_archives,
    snapshot_offers,
)
from bonusgrid.plans.ingest.snapshots import (
    overwrite_delivered_snapshots,
    snapshot_table,
)
from bonusgrid.schemas import OFFERS_SCHEMA, RANKING_KEY, SNAPSHOT_KEY
from bonusgrid.sources.archives import empty_deliveries, stream_landing
from bonusgrid.sources.files import Journal, Location
from bonusgrid.sources.store import PartitionKey, StoredTable, UpsertTable
from bonusgrid.sources.workspace import checkpoint, new_scratch_path
from bonusgrid.streaming.base import (
    StreamJob,
    location_bucket,
    replay_table,
    filter_by_affected_keys,
)


class StreamingIngest(StreamJob):
    """Maintains daily snapshots that match a batch ingest of all archives so far.

    Each archive is parsed once and its records are retained, because a correction can restore
    offers from another lot that the superseded archive had overridden. A batch rebuilds only the
    rankings in its accepted archives and in the archives they supersede.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.snapshots = snapshot_table(spark, f"{folder}/snapshots")
        partition_cols = [*SNAPSHOT_KEY, "batch_id"]
        self._records = StoredTable(
            spark, f"{folder}/records", partition_cols, sorted_by=["bucket"]
        )
        self._deliveries = UpsertTable(spark, f"{folder}/deliveries", ["archive_id"])
        self._empty = StoredTable(spark, f"{folder}/empty_deliveries")
        self._published = Journal(spark, f"{folder}/published")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).alias("batch_id")
        parsed_df = parse_archives(batch_df).select(
            "*", batch_id_col, location_bucket()
        )
        new_partitions = self._records.replace(parsed_df, rebalance=False)
        inspected_df = inspect_archives(self._records.read(new_partitions))
        self._deliveries.upsert(batch_id, inspected_df.select("*", batch_id_col))

        deliveries_df = self._deliveries.read()
        snapshot_keys = {key[:2] for key in new_partitions}
        candidates_df = checkpoint(
            deliveries_df.filter(key_in(deliveries_df, SNAPSHOT_KEY, snapshot_keys))
        )
        accepted_df, prev_accepted_df = map(
            accepted_archives,
            (candidates_df, candidates_df.filter(f"batch_id < {batch_id}")),
        )
        changed_archives_df = broadcast_if_small(
            count_difference(prev_accepted_df, accepted_df)
        )
        changed_partitions = (
            changed_archives_df.select(*self._records.keys).distinct().collect()
        )
        changed_records_df = self._records.read(changed_partitions).join(
            changed_archives_df, "archive_id", "left_semi"
        )
        affected_keys_df = broadcast_if_small(
            changed_records_df.filter("NOT is_header").select(*RANKING_KEY).distinct()
        )
        records_df = self._records.read(
            k for k in self._records.partitions() if k[:2] in snapshot_keys
        )
        offers_df = snapshot_offers(
            filter_by_affected_keys(records_df, affected_keys_df, RANKING_KEY),
            accepted_df,
        )
        for day in sorted(
            {partition.snapshot_date for partition in changed_partitions}
        ):
            date_filter = col("snapshot_date") == day
            self._rankings(str(day)).upsert(
                batch_id,
                offers_df.filter(date_filter),
                affected_keys_df.filter(date_filter),
            )

    def read(self) -> DataFrame:
        return self._offers(self._days()).select(*OFFERS_SCHEMA.names)

    def watch(self, landing_dir: str, files_per_batch: int) -> IngestReport:
        """Ingest files added to `landing_dir` since the last call and publish the snapshots."""
        self.catch_up(stream_landing(self.spark, landing_dir, files_per_batch))
        empty_deliveries_df = empty_deliveries(self.spark, landing_dir)
        self._empty.replace(inspect_archives(parse_archives(empty_deliveries_df)))
        return IngestReport(self.publish(), self.quarantine())

    def publish(self) -> list[PartitionKey]:
        """Write changed snapshots to the `snapshots` table that the batch jobs read."""
        _, last_entry = self._published.head()
        latest_batch_id = self._deliveries.last_update()
        published_batch_id = last_entry["batch_id"] if last_entry else -1
        if latest_batch_id == published_batch_id:
            return []
        valid_df = self._deliveries.read().filter(
            f"batch_id > {published_batch_id} AND fault IS NULL"
        )
        changed_keys = valid_df.select(*SNAPSHOT_KEY).distinct().collect()
        offers_df = self._offers({str(day) for day, _ in changed_keys})
        offers_df = offers_df.filter(key_in(offers_df, SNAPSHOT_KEY, changed_keys))
        written_keys = overwrite_delivered_snapshots(
            self.snapshots, offers_df, changed_keys, rebalance=False
        )
        self._published.append({"batch_id": latest_batch_id})
        return written_keys

    def quarantine(self) -> DataFrame:
        """Return the rejected archives with their rejection reasons and paths."""
        streamed_dfs = (
            [self._deliveries.read()] if self._deliveries.last_update() >= 0 else []
        )
        empty_delivery_dfs = [self._empty.read()] if self._empty.partitions() else []
        return rejected_archives(union_all(streamed_dfs + empty_delivery_dfs))

    def _days(self) -> set[str]:
        return set(Location(self.spark, f"{self.folder}/rankings").names())

    def _rankings(self, day: str) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/rankings/{day}", RANKING_KEY)

    def _offers(self, days: set[str]) -> DataFrame:
        daily_dfs = (
            table.read()
            for table in map(self._rankings, days)
            if table.last_update() >= 0
        )
        return union_all([self.snapshots.read([]), *daily_dfs])


def stream_market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all registered archives as a stream and return the resulting snapshots."""
    job = StreamingIngest(spark, new_scratch_path(spark, "live-ingest"))
    return job.catch_up(replay_table(spark, data_dir, "feed_archives"))
