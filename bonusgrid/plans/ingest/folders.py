"""Ingest folders of standalone CSV files in the portal's encoding, using each file's own header.

A file that is not valid cp1252 or has no usable header is quarantined entirely. An invalid number
rejects only the affected record. No file supersedes another.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnull,
    regexp_replace,
    substring_index,
    when,
)

from bonusgrid.operators.rankings import first_per_rank
from bonusgrid.plans.ingest.deliveries import IngestReport
from bonusgrid.plans.ingest.feed_format import (
    FIELDS,
    as_offers,
    parse_records,
    with_layout,
)
from bonusgrid.plans.ingest.lines import FILE_KEY, get_quarantined_lines
from bonusgrid.plans.ingest.snapshots import (
    overwrite_delivered_snapshots,
    snapshot_table,
)
from bonusgrid.schemas import DATE, SNAPSHOT_KEY, TEXT, struct_of
from bonusgrid.sources.archives import cut_files, explode_records, read_files
from bonusgrid.sources.files import Location
from bonusgrid.sources.store import StoredTable
from bonusgrid.sources.tables import create_local_df
from bonusgrid.sources.workspace import stage


class CsvFolder(NamedTuple):
    """A folder whose `*.csv` files belong to one snapshot."""

    folder: str
    feed: str
    snapshot_date: date


def ingest_folders(
    spark: SparkSession,
    folders: Sequence[CsvFolder],
    snapshot_dir: str,
    quarantine_dir: str,
) -> IngestReport:
    """Overwrite each folder's snapshot, even if it has no offers, and quarantine invalid input."""
    parsed = stage(parse_folders(spark, folders))
    delivered_keys = [(folder.snapshot_date, folder.feed) for folder in folders]
    quarantine = StoredTable(spark, quarantine_dir, SNAPSHOT_KEY)
    quarantine.replace(get_quarantined_lines(parsed), clear=delivered_keys)
    offers = as_offers(
        first_per_rank(parsed.filter("reason IS NULL")), "src_file", "line_no"
    )
    snapshots = snapshot_table(spark, snapshot_dir)
    written_keys = overwrite_delivered_snapshots(
        snapshots, offers, delivered_keys, rebalance=False
    )
    return IngestReport(written_keys, quarantine.read(delivered_keys))


def parse_folders(spark: SparkSession, folders: Sequence[CsvFolder]) -> DataFrame:
    """Parse files with a usable header into typed records. Others each yield one `reason` row."""
    resolved_sources = {
        source._replace(folder=Location(spark, source.folder).uri) for source in folders
    }
    schema = struct_of(folder=TEXT, feed=TEXT, snapshot_date=DATE)
    folder_metadata = create_local_df(
        spark, map(CsvFolder._asdict, resolved_sources), schema
    )
    files = read_files(spark, *{source.folder for source in resolved_sources}).select(
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        substring_index("path", "/", -1).alias("src_file"),
        "content",
    )
    csv_files = (
        files.filter(col("src_file").endswith(".csv"))
        .join(folder_metadata, "folder")
        .drop("folder")
    )
    fault = coalesce(
        "fault",
        when(isnull("header"), "no_header"),
        when(array_contains("positions", 0), "missing_column"),
    )
    blocks = (
        with_layout(cut_files(csv_files), "header", "src_file")
        .withColumn("fault", fault)
        .filter("fault IS NULL OR first_record_no = 1")
        .withColumn("records", when(isnull("fault"), col("records")))
    )
    records = explode_records(blocks).filter("fault IS NOT NULL OR record_no > 1")
    reason = coalesce("fault", "reason")
    bad_column = when(reason.isin("missing_column", "bad_number"), col("bad_column"))
    return parse_records(records, "record").select(
        *FILE_KEY,
        col("record_no").alias("line_no"),
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        "bad_value",
        when(reason.isNotNull(), col("record")).alias("line_text"),
        *(field.column for field in FIELDS),
    )
