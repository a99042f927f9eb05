"""Individual ingestion steps, for tracing a value from the raw delivery to the stored snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from bonusgrid.functions import names
from bonusgrid.functions.dates import business_date, format_compact_date
from bonusgrid.operators.rankings import first_per_rank
from bonusgrid.operators.relational import filter_allowed_values, union_all
from bonusgrid.plans.ingest import feed_format
from bonusgrid.plans.ingest.deliveries import parse_archives
from bonusgrid.plans.ingest.lines import FILE_KEY, get_file_layouts, parse_lines
from bonusgrid.plans.ingest.snapshots import snapshot_table
from bonusgrid.schemas import OFFERS_SCHEMA, SNAPSHOT_KEY
from bonusgrid.sources.archives import explode_records, unpack_blocks
from bonusgrid.sources.tables import read_archives, read_lines, read_market
from bonusgrid.sources.workspace import new_scratch_path, stage

LINE_KEY = (*FILE_KEY, "line_no")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded, numbered records of all readable CSV members, before field splitting."""
    blocks = unpack_blocks(
        read_archives(spark, data_dir).select("archive_id", "zip_bytes")
    )
    return explode_records(blocks).filter(col("record").isNotNull()).drop("fault")


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date on which each archive was received, and the previous day."""
    day = business_date(col("received_at"))
    return read_archives(spark, data_dir).select(
        "archive_id",
        format_compact_date(day).alias("today"),
        format_compact_date(day - 1).alias("yesterday"),
    )


def delivery_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's feed and the commodities used for listing and pricing it."""
    feed = names.feed_from_archive_name(col("file_name"))
    return read_archives(spark, data_dir).select(
        "archive_id",
        feed.alias("feed"),
        names.listed_commodity(feed).alias("listed_commodity"),
        names.priced_commodity(feed).alias("priced_commodity"),
    )


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required header names and their positions for each standalone file."""
    layouts = get_file_layouts(read_lines(spark, data_dir))
    return layouts.select(*FILE_KEY, "price_basis", "needed_names", "positions")


def normalised_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized export date of each valid line."""
    raw_date = col("export_date")
    normalized_date = feed_format.normalize_date(raw_date).alias("export_date")
    return _read_valid_lines(spark, data_dir).select(
        *LINE_KEY, raw_date.alias("delivered"), normalized_date
    )


def unit_prices_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's price per kWh, in cents as delivered and in euros as stored."""
    cents = col("kwh_rate")
    euros = feed_format.unit_price(cents).alias("kwh_rate")
    return _read_valid_lines(spark, data_dir).select(
        *LINE_KEY, cents.alias("cents"), euros
    )


def typed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all valid lines to the snapshot schema, keeping duplicates."""
    return feed_format.as_offers(_read_valid_lines(spark, data_dir))


def all_delivered_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records from all archive members and standalone files, keeping duplicates."""
    records = stage(parse_archives(read_archives(spark, data_dir)))
    valid_archive_records = records.filter(col("fault").isNull() & ~col("is_header"))
    combined = union_all([valid_archive_records, _read_valid_lines(spark, data_dir)])
    return feed_format.as_offers(combined, "archive_id", "src_file", "line_no")


def classified_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored offer's commodity, customer group and price basis from its feed name."""
    return feed_format.with_feed_attributes(
        read_market(spark, data_dir).select("offer_id", "feed")
    )


def first_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the market history to one offer per ranking and rank."""
    return first_per_rank(read_market(spark, data_dir))


def export_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers by snapshot and export date, excluding null export dates."""
    dated_offers = read_market(spark, data_dir).filter(col("export_date").isNotNull())
    return dated_offers.groupBy(*SNAPSHOT_KEY, "export_date").agg(
        count("*").alias("offers")
    )


def commodity_offers(
    spark: SparkSession, data_dir: str, commodity: str = "Strom"
) -> DataFrame:
    """Filter the market history to one commodity."""
    return filter_allowed_values(read_market(spark, data_dir), commodity=[commodity])


def stored_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market history unchanged to a snapshot table and read it back."""
    snapshots = snapshot_table(spark, new_scratch_path(spark, "snapshots"))
    snapshots.replace(read_market(spark, data_dir))
    return snapshots.read().select("offer_id", *OFFERS_SCHEMA.names)


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(parse_lines(read_lines(spark, data_dir))).filter(
        col("reason").isNull()
    )
