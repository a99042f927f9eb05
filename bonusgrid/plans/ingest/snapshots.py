"""Market data storage: one snapshot per feed and day, and the latest ranking for each series."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from bonusgrid.functions.names import snapshot_name
from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.operators.placement import SLICE, try_colocate_for_write
from bonusgrid.operators.rankings import first_per_rank, place
from bonusgrid.schemas import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    OFFERS_SCHEMA,
    LOCATION_KEY,
    RANKING_KEY,
    SERIES_KEY,
    SNAPSHOT_KEY,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
)
from bonusgrid.sources.store import PartitionKey, StoredTable
from bonusgrid.sources.tables import read_market
from bonusgrid.sources.workspace import new_scratch_path

# Lineage columns for stored offers. Each source populates only the columns available to it.
LINEAGE_SCHEMA = struct_of(
    archive_id=BIGINT, src_file=TEXT, line_no=BIGINT, offer_id=BIGINT
)

_OFFER_COLUMNS = (
    "snapshot_date",
    "offer_id",
    "provider",
    "tariff_name",
    "price_sum_net",
)
_RANKING_COLUMNS = ("feed", "zip", "city", "consumption", "offer_rank", *_OFFER_COLUMNS)


def snapshot_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the snapshot table in `folder`, stored as gzip Parquet partitioned by day and feed."""
    return StoredTable(
        spark,
        folder,
        SNAPSHOT_KEY,
        StructType([*OFFERS_SCHEMA, *LINEAGE_SCHEMA]),
        compression="gzip",
    )


def overwrite_delivered_snapshots(
    snapshots: StoredTable,
    offers: DataFrame,
    delivered_keys: Iterable[tuple],
    **options
) -> list[PartitionKey]:
    """Write `offers` and clear any existing snapshots that were redelivered with no offers."""
    redelivered_keys = {(str(day), feed) for day, feed in delivered_keys}.intersection(
        snapshots.partitions()
    )
    return snapshots.replace(offers, clear=redelivered_keys, **options)


def read_stored_market(
    spark: SparkSession,
    folder: str,
    days: Iterable[date],
    history: DataFrame | None = None,
) -> DataFrame:
    """Read the snapshots for `days` from `folder`, falling back to `history` for missing ones."""
    snapshots, days = snapshot_table(spark, folder), list(days)
    partition_keys = [
        key for key in snapshots.partitions() if date.fromisoformat(key[0]) in days
    ]
    return snapshots.read_over(history, partition_keys).filter(
        col("snapshot_date").isin(days)
    )


def compact_history(market: DataFrame, snapshots: StoredTable) -> list[PartitionKey]:
    """Deduplicate `market` to one offer per rank, write it and return the partitions written."""
    colocated = try_colocate_for_write(market, SNAPSHOT_KEY, LOCATION_KEY)
    if colocated is None:
        return snapshots.replace(first_per_rank(market))
    return snapshots.replace(
        first_per_rank(colocated, [*RANKING_KEY, SLICE]).drop(SLICE), rebalance=False
    )


def reconcile_row_counts(market: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each snapshot's row count before compaction alongside metrics for the stored data."""
    input_counts = market.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("input_rows"))
    stored_metrics = stored.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("stored_rows"),
        count_distinct(place()).alias("places"),
        F.sum("price_sum_net").cast(MONEY_TOTAL).alias("price_total"),
    )
    name = snapshot_name(col("snapshot_date"), col("feed")).alias("snapshot_name")
    metric_cols = ("input_rows", "stored_rows", "places", "price_total")
    joined = input_counts.join(stored_metrics, list(SNAPSHOT_KEY), "left")
    return joined.select("feed", "snapshot_date", name, *metric_cols)


class CurrentRankings:
    """Table of the latest known ranking for each feed, location and consumption level."""

    def __init__(self, spark: SparkSession, folder: str):
        ranking_fields = [
            TABLE_SCHEMAS["market_snapshots"][name] for name in _RANKING_COLUMNS
        ]
        schema = StructType([*ranking_fields, *struct_of(first_seen=DATE)])
        self._table = StoredTable(spark, folder, ["feed"], schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, offers: DataFrame) -> None:
        """Merge snapshots into the table. The merge is idempotent and order-independent.

        A newer ranking fully replaces the stored one, so ranks that it no longer lists are
        deleted. Only the feed partitions present in `offers` are rewritten.
        """
        existing = self._table.read(offers.select("feed").distinct().collect())
        incoming = offers.select(
            *_RANKING_COLUMNS, col("snapshot_date").alias("first_seen")
        )
        combined, strategy = colocate_with_strategy(
            existing.unionByName(incoming), SERIES_KEY, ["offer_rank"]
        )
        # Aggregate by rank first to reduce each series to one row per rank.
        latest_first = struct(-unix_date("snapshot_date"), "offer_id")
        latest_per_rank = combined.groupBy(*SERIES_KEY, "offer_rank").agg(
            min_by(struct(*_OFFER_COLUMNS), latest_first).alias("offer"),
            F.min("first_seen").alias("first_seen"),
        )
        offer_date = col("offer.snapshot_date")
        with_bounds = strategy.with_figures(
            latest_per_rank, earliest=F.min("first_seen"), latest=F.max(offer_date)
        )
        current = with_bounds.filter(offer_date == col("latest")).withColumn(
            "first_seen", col("earliest")
        )
        self._table.replace(
            current.select(*SERIES_KEY, "offer_rank", "offer.*", "first_seen")
        )


def snapshot_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the market history without duplicates and return a row count reconciliation."""
    market = read_market(spark, data_dir)
    snapshots = snapshot_table(spark, new_scratch_path(spark, "snapshots"))
    compact_history(market, snapshots)
    return reconcile_row_counts(market, snapshots.read())


def current_rankings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all earlier days, merge the last day incrementally and return the latest rankings."""
    market = read_market(spark, data_dir)
    (last_day,) = market.agg(F.max("snapshot_date")).first()
    rankings = CurrentRankings(spark, new_scratch_path(spark, "rankings"))
    rankings.merge(market.filter(col("snapshot_date") < lit(last_day)))
    rankings.merge(market.filter(col("snapshot_date") == lit(last_day)))
    return rankings.read()
