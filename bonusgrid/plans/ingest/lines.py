"""Ingest standalone CSV files supplied as one row per line, rejecting invalid lines individually."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    array_sort,
    coalesce,
    col,
    count,
    lit,
    when,
)

from bonusgrid.functions.names import prices_net
from bonusgrid.operators.placement import repartition_small_input
from bonusgrid.operators.rankings import first_per_rank
from bonusgrid.plans.ingest.feed_format import (
    NET,
    as_offers,
    parse_records,
    with_layout,
)
from bonusgrid.plans.ingest.snapshots import (
    overwrite_delivered_snapshots,
    snapshot_table,
)
from bonusgrid.schemas import OFFERS_SCHEMA, SNAPSHOT_KEY
from bonusgrid.sources.store import StoredTable, save_table
from bonusgrid.sources.tables import read_lines
from bonusgrid.sources.workspace import new_scratch_path, stage

FILE_KEY = ("src_file", "feed", "snapshot_date")
QUARANTINE_COLUMNS = (
    *FILE_KEY,
    "line_no",
    "reason",
    "bad_column",
    "bad_value",
    "line_text",
)


def get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the column layout of each file that has a header."""
    headers = lines.filter((col("line_no") == 1) & _has_text())
    return with_layout(headers, "line_text", "src_file").drop("line_no", "line_text")


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty data lines, joined to their file's column `positions`."""
    positions = get_file_layouts(lines).select(*FILE_KEY, "positions")
    return repartition_small_input(lines.filter(_is_data_line())).join(
        positions, list(FILE_KEY), "left"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns. Invalid lines get a `reason` and keep their raw text."""
    parsed = parse_records(data_lines(lines), "line_text")
    return parsed.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation."""
    return parsed.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_lines(lines: DataFrame, snapshot_dir: str, quarantine_dir: str) -> DataFrame:
    """Overwrite the snapshots present in `lines`, quarantine invalid lines and return the offers."""
    spark = lines.sparkSession
    parsed = stage(parse_lines(lines))
    delivered_keys = lines.select(*SNAPSHOT_KEY).distinct().collect()
    StoredTable(spark, quarantine_dir, SNAPSHOT_KEY).replace(
        get_quarantined_lines(parsed), clear=delivered_keys
    )
    offers = as_offers(
        first_per_rank(parsed.filter(col("reason").isNull())), "src_file", "line_no"
    )
    snapshots = snapshot_table(spark, snapshot_dir)
    written_keys = overwrite_delivered_snapshots(snapshots, offers, delivered_keys)
    return snapshots.read(written_keys).select(
        *OFFERS_SCHEMA.names, "src_file", "line_no"
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the portal's expected layout and its feed's price basis."""
    line_counts = (
        lines.filter(_is_data_line())
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("data_lines"))
    )
    found_positions = array_remove("positions", 0)
    extra_names = F.filter(
        "header_names", lambda name: ~array_contains("needed_names", name)
    )
    return (
        get_file_layouts(lines)
        .join(line_counts, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            "price_basis",
            array_except("needed_names", "header_names").alias("missing_names"),
            extra_names.alias("extra_names"),
            (found_positions != array_sort(found_positions)).alias("reordered"),
            ((col("price_basis") == NET) != prices_net(col("feed"))).alias(
                "basis_mismatch"
            ),
            coalesce("data_lines", lit(0)).alias("data_lines"),
        )
    )


def csv_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the standalone files and return each offer with its source file and line number."""
    scratch_dir = new_scratch_path(spark, "line-ingest")
    return ingest_lines(
        read_lines(spark, data_dir),
        f"{scratch_dir}/snapshots",
        f"{scratch_dir}/quarantine",
    )


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines with the reason and failing field, to report back to the portal."""
    parsed = stage(parse_lines(read_lines(spark, data_dir)).select(*QUARANTINE_COLUMNS))
    return save_table(
        get_quarantined_lines(parsed), new_scratch_path(spark, "quarantine")
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns and price basis mismatches in standalone files."""
    return detect_header_drift(read_lines(spark, data_dir))


def _has_text() -> Column:
    return col("line_text") != ""


def _is_data_line() -> Column:
    return (col("line_no") != 1) & _has_text()
