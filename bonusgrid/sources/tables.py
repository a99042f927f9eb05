"""Input table readers and a helper for creating small DataFrames from job metadata."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bonusgrid.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or directory) with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the portal's ranking history, one row per offer."""
    return read_table(spark, data_dir, "market_snapshots")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of calculated bonuses, one row per consumption band."""
    return read_table(spark, data_dir, "bonus_results")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered deliveries, one row per ZIP archive."""
    return read_table(spark, data_dir, "feed_archives")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the standalone CSV files, one row per line."""
    return read_table(spark, data_dir, "feed_lines")


def read_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retailer's own prices by product, area collection, band and period."""
    return read_table(spark, data_dir, "tariffs_available")


def read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer signups for the retailer's tariffs, one row per signup."""
    return read_table(spark, data_dir, "signups")


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has optimizer size statistics and needs no Python worker."""
    rows = list(rows)
    if not rows:
        columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
        return spark.range(0).select(*columns).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
