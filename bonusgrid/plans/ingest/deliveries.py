"""Ingest delivered ZIP archives.

The portal sends each feed in lots and may resend a lot. Any validation error rejects the entire
archive. The latest valid archive for each lot, feed and day is loaded.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    md5,
    when,
)

from bonusgrid.functions.dates import business_date
from bonusgrid.functions.german_text import field_values
from bonusgrid.functions.names import feed_from_archive_name
from bonusgrid.operators.placement import broadcast_if_small
from bonusgrid.operators.rankings import first_per_rank
from bonusgrid.operators.relational import keep_first
from bonusgrid.plans.ingest.feed_format import (
    FIELDS,
    as_offers,
    parse_records,
    with_layout,
)
from bonusgrid.plans.ingest.snapshots import (
    overwrite_delivered_snapshots,
    snapshot_table,
)
from bonusgrid.schemas import OFFERS_SCHEMA, SNAPSHOT_KEY
from bonusgrid.sources.archives import (
    explode_records,
    land_archives,
    read_landing,
    unpack_blocks,
)
from bonusgrid.sources.files import Location
from bonusgrid.sources.store import (
    PartitionKey,
    StoredTable,
    fits_folder_name,
    save_table,
)
from bonusgrid.sources.tables import read_archives
from bonusgrid.sources.workspace import checkpoint, new_scratch_path, stage

# Archive rejection reasons in priority order. Only the first that applies is reported.
REJECTION_REASONS = [
    "unreadable",
    "no_csv",
    "bad_encoding",
    "missing_column",
    "bad_number",
    "name_too_long",
]
ACCEPTED = "accepted"
SUPERSEDED = "superseded"

DELIVERY = ("archive_id", "feed", "snapshot_date", "lot_id", "received_at", "path")


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingestion run: the (day, feed) partitions written and the rejected archives."""

    snapshots: list[PartitionKey]
    rejected: DataFrame

    def rejections(self) -> dict[str, int]:
        """Count the rejected archives by reason."""
        return dict(self.rejected.groupBy("reason").count().collect())


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse all CSV members into typed records with archive metadata and a per-record `fault`.

    Header rows are kept and flagged with `is_header`. An archive or member with no records yields
    one row with a null `line_no`.
    """
    metadata_cols = {
        "feed": feed_from_archive_name(col("file_name")),
        "snapshot_date": business_date(col("received_at")),
        "path": col("file_name"),
    }
    # Archives read from a landing folder already have `snapshot_date` and `path`.
    missing_cols = {
        name: expr
        for name, expr in metadata_cols.items()
        if name not in archives.columns
    }
    unpacked = unpack_blocks(
        archives.withColumns(missing_cols).select(*DELIVERY, "zip_bytes")
    )
    blocks = with_layout(unpacked, "header", "member_name").withColumnRenamed(
        "header_no", "top"
    )
    reason = col("reason")
    is_header = col("record_no") == col("top")
    fault = coalesce(
        col("fault"),
        when(reason != "bad_number", "missing_column")
        .when(~is_header, reason)
        .when(~fits_folder_name("feed"), "name_too_long"),
    )
    return parse_records(explode_records(blocks), "record").select(
        *DELIVERY,
        col("member_name").alias("src_file"),
        col("record_no").alias("line_no"),
        is_header.alias("is_header"),
        fault.alias("fault"),
        *(field.column for field in FIELDS),
    )


def inspect_archives(records: DataFrame) -> DataFrame:
    """Return each archive's highest-priority `fault`, or `csv_members` and `data_rows` if valid."""
    reasons = lit(REJECTION_REASONS)
    first_fault = get(
        reasons, F.min(array_position(reasons, col("fault"))).cast("int") - 1
    )
    is_valid = count("fault") == 0
    return records.groupBy(*DELIVERY).agg(
        first_fault.alias("fault"),
        when(is_valid, count_if("is_header")).alias("csv_members"),
        when(is_valid, count_if(~col("is_header"))).alias("data_rows"),
    )


def accepted_archives(inspected: DataFrame) -> DataFrame:
    """Return the latest valid archive for each lot, feed and day."""
    latest_first = [desc("received_at"), desc("archive_id")]
    return keep_first(
        inspected.filter(col("fault").isNull()), [*SNAPSHOT_KEY, "lot_id"], latest_first
    )


def rejected_archives(inspected: DataFrame) -> DataFrame:
    """Return the invalid archives with their rejection `reason` and `path` for troubleshooting."""
    invalid_archives = inspected.filter(col("fault").isNotNull())
    return invalid_archives.select(*DELIVERY, col("fault").alias("reason"))


def with_archive_status(inspected: DataFrame) -> DataFrame:
    """Return each archive with its `status`: a rejection reason, `accepted` or `superseded`."""
    accepted = accepted_archives(inspected).select(
        "archive_id", lit(ACCEPTED).alias("_verdict")
    )
    status = coalesce("fault", "_verdict", lit(SUPERSEDED)).alias("status")
    return inspected.join(accepted, "archive_id", "left").select(
        "archive_id",
        "feed",
        "snapshot_date",
        "lot_id",
        status,
        "csv_members",
        "data_rows",
    )


def snapshot_offers(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the offers from accepted archives, deduplicated to the first offer per rank."""
    accepted_ids = broadcast_if_small(accepted.select("archive_id"))
    data_rows = records.filter(~col("is_header")).join(
        accepted_ids, "archive_id", "left_semi"
    )
    return as_offers(first_per_rank(data_rows), "archive_id", "src_file", "line_no")


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    snapshot_dir: str,
    quarantine_dir: str | None = None,
    days: Iterable[date] | None = None,
) -> IngestReport:
    """Load the archives in a landing folder into snapshots and quarantine the invalid ones.

    If `days` is given, only the folders for those days are read. All (day, feed) partitions with an
    accepted archive are overwritten in a single operation. Other snapshots are left unchanged.
    """
    folders = [landing_dir]
    if days is not None:
        available_days = set(map(str, days)).intersection(
            Location(spark, landing_dir).names()
        )
        folders = [f"{landing_dir}/{name}" for name in sorted(available_days)]
    records = stage(parse_archives(read_landing(spark, *folders)))
    inspected = checkpoint(inspect_archives(records))
    # Partition by hash because a feed name may be too long for a partition directory.
    feed_hash = md5("feed").alias("feed_hash")
    has_valid_archive = bool_or(col("fault").isNull()).alias("any_sound")
    delivered = (
        inspected.groupBy(*SNAPSHOT_KEY).agg(feed_hash, has_valid_archive).collect()
    )
    quarantine_keys = [(row.snapshot_date, row.feed_hash) for row in delivered]
    quarantine_path = quarantine_dir or f"{snapshot_dir}/quarantine"
    quarantine = StoredTable(spark, quarantine_path, ["snapshot_date", "feed_hash"])
    quarantine.replace(
        rejected_archives(inspected).select("*", feed_hash), clear=quarantine_keys
    )
    written_keys = overwrite_delivered_snapshots(
        snapshot_table(spark, snapshot_dir),
        snapshot_offers(records, accepted_archives(inspected)),
        [(row.snapshot_date, row.feed) for row in delivered if row.any_sound],
        rebalance=False,
    )
    return IngestReport(
        written_keys, quarantine.read(quarantine_keys).drop("feed_hash")
    )


def unpack_raw(archives: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write all records untyped, and return them along with the skipped archives and members."""
    raw_records = explode_records(
        unpack_blocks(archives.select("archive_id", "zip_bytes"))
    )
    table = StoredTable(archives.sparkSession, output_dir)
    table.replace(
        raw_records.withColumn("field_values", field_values(col("record"))).drop(
            "record"
        )
    )
    stored = table.read()
    records = stored.filter(col("record_no").isNotNull()).drop("fault")
    skipped = stored.filter(col("fault").isNotNull())
    return records, skipped.select(
        "archive_id", "member_name", col("fault").alias("reason")
    )


def market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered archives through a landing folder and return the snapshots."""
    scratch_dir = new_scratch_path(spark, "ingest")
    land_archives(read_archives(spark, data_dir), f"{scratch_dir}/landing")
    ingest_landing(spark, f"{scratch_dir}/landing", f"{scratch_dir}/snapshots")
    return (
        snapshot_table(spark, f"{scratch_dir}/snapshots")
        .read()
        .select(*OFFERS_SCHEMA.names)
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery log with each archive's validation status, without loading any offers."""
    records = parse_archives(read_archives(spark, data_dir))
    statuses = with_archive_status(checkpoint(inspect_archives(records)))
    return save_table(statuses, new_scratch_path(spark, "delivery-log"))


def archive_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archive records as untyped fields, including those that ingestion discards."""
    scratch_dir = new_scratch_path(spark, "raw")
    records, skipped = unpack_raw(
        read_archives(spark, data_dir), f"{scratch_dir}/records"
    )
    save_table(skipped, f"{scratch_dir}/skipped")
    return records
