"""Base classes for streaming jobs and helpers for replaying a table as a stream.

No job sets a watermark, because late data must never be dropped.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bonusgrid.operators.placement import estimate_task_count
from bonusgrid.operators.rankings import place_hash
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.session import clone_session
from bonusgrid.sources.files import Location
from bonusgrid.sources.store import UpsertTable
from bonusgrid.sources.tables import read_table
from bonusgrid.sources.workspace import new_scratch_path

REPLAY_BATCHES = 3
MAX_BYTES_PER_BATCH = 16 * 1024**3
LOCATION_BUCKETS = 1024


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under `folder`.

    On restart, Spark replays the unfinished micro-batch, so `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with any trigger supported by `DataStreamWriter`."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()


class AggregatingJob(StreamJob):
    """A job backed by Spark's state store. Groups changed by a batch are upserted by `key`."""

    output_mode = "update"
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_update():
            self.table.upsert(batch_id, batch_df)
        else:
            # This batch is already written, but Spark only commits its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()


def location_bucket() -> Column:
    """Hash the location into a `bucket` column. Sorting files by it enables data skipping."""
    return pmod(place_hash(), lit(LOCATION_BUCKETS)).cast("int").alias("bucket")


def filter_by_location_buckets(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Filter `df` to the buckets of the given locations, using predicate pushdown."""
    (buckets,) = locations_df.agg(collect_set(location_bucket())).first()
    return df.filter(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")


def filter_by_affected_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` that match `keys_df`. The join `keys` must include the location."""
    return join_null_safe(
        filter_by_location_buckets(df, keys_df), keys_df, keys, "left_semi"
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Replay an input table as a stream of micro-batches to backfill a new job.

    Tables with enough files are read in place. A file cannot span batches, so others are copied.
    """
    df = read_table(spark, data_dir, name)
    table_path = Location(spark, f"{data_dir}/{name}.parquet")
    if len(df.inputFiles()) < REPLAY_BATCHES:
        return replay(df.select(*columns or "*"))
    max_bytes = min(math.ceil(table_path.size() / REPLAY_BATCHES), MAX_BYTES_PER_BATCH)
    reader = _session_with_state_partitions(spark, df.count()).readStream.schema(
        df.schema
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes)
        .parquet(table_path.uri)
        .select(*columns or "*")
    )


def replay(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Copy `df` to scratch storage and read it back as a stream of micro-batches."""
    spark, row_count = df.sparkSession, df.count()
    replay_dir = new_scratch_path(spark, "replay")
    rows_per_batch = math.ceil(row_count / num_batches)
    rows_per_file = math.ceil(
        rows_per_batch / estimate_task_count(spark, rows_per_batch)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(replay_dir)
    file_count = len(Location(spark, replay_dir).names())
    session = _session_with_state_partitions(spark, row_count)
    return read_parquet_stream(
        session, replay_dir, df.schema, math.ceil(file_count / num_batches)
    )


def _session_with_state_partitions(spark: SparkSession, row_count: int) -> SparkSession:
    """Clone `spark` with state partitions sized for `row_count`; they cannot be resized later."""
    partitions = max(
        estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
