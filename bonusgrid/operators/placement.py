"""Partitioning, broadcasting and skew handling based on measured data sizes."""

import math
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from bonusgrid.schemas import BIGINT, struct_of
from bonusgrid.sources.files import Location
from bonusgrid.sources.tables import create_local_df
from bonusgrid.sources.workspace import checkpoint, stage

BROADCAST_BYTES = 64 * 1024**2
HARMLESS_GROUP_ROWS = 20_000
HARMLESS_SHARE_OF_TASK = 0.25
FEWEST_ROWS_PER_TASK = 5_000
MOST_ROWS_PER_TASK = 2_000_000
MOST_HELD_ROWS_PER_TASK = 500_000
MOST_TASKS = 100_000
FEWEST_BYTES_PER_SCAN_TASK = 16 * 1024**2

SLICE = "_slice"

# Computes `fan_out` for `estimate_task_count` from the row count and the largest group's size.
FanOut = Callable[[int, int], float]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it fits in `BROADCAST_BYTES`.

    A larger DataFrame gets no hint, so its joins shuffle and Spark splits skewed partitions.
    """
    checkpointed = checkpoint(df)
    return (
        broadcast(checkpointed)
        if _size_in_bytes(checkpointed) <= BROADCAST_BYTES
        else checkpointed
    )


def versions_per_broadcast(df: DataFrame) -> int:
    """Return how many variants of `df` fit in one broadcast with headroom (at least one)."""
    return max(1, BROADCAST_BYTES // max(1, 2 * _size_in_bytes(df)))


def estimate_task_count(spark: SparkSession, rows: int, fan_out: float = 0) -> int:
    """Estimate a task count that uses all cores without making tasks too small or too large.

    `fan_out` is the number of wide rows a task buffers in sorts and hash tables per input row.
    """
    parallelism = min(
        math.ceil(rows / FEWEST_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    min_tasks = max(rows / MOST_ROWS_PER_TASK, rows * fan_out / MOST_HELD_ROWS_PER_TASK)
    return min(max(1, parallelism, math.ceil(min_tasks)), MOST_TASKS)


def max_join_pairs(match_histogram: Mapping[int, int], rows: int, largest: int) -> int:
    """Return an upper bound on join output size for `rows` rows, at most `largest` per group.

    `match_histogram[n]` is the number of groups whose rows have `n` matches each. In the worst
    case, the groups with the most matches have the maximum size.
    """
    num_pairs = 0
    for num_matches in sorted(match_histogram, reverse=True):
        allocated_rows = min(rows, match_histogram[num_matches] * largest)
        num_pairs += allocated_rows * num_matches
        rows -= allocated_rows
    return num_pairs


def try_colocate(
    df: DataFrame, keys: Sequence[str], fan_out: float = 0
) -> DataFrame | None:
    """Repartition by `keys` so that later windows and aggregations on them need no shuffle.

    Each group goes to a single task, so return None if the groups are skewed.
    The skew check reads only the keys and shuffles one counter per group.
    """
    return try_colocate_with_counts(df, keys, *estimate_group_sizes(df, keys), fan_out)


def estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and an upper bound on the size of the largest group."""
    sizes = df.groupBy(xxhash64(*keys)).count()
    return tuple(sizes.agg(F.sum("count"), F.max("count")).fillna(0).first())


def try_colocate_with_counts(
    df: DataFrame, keys: Sequence[str], rows: int, largest: int, fan_out: float = 0
) -> DataFrame | None:
    """Like `try_colocate`, but with a precomputed row count and upper bound on group size."""
    spark = df.sparkSession
    if is_skewed(spark, rows, largest):
        return None
    return df.repartition(estimate_task_count(spark, rows, fan_out), *keys)


def is_skewed(spark: SparkSession, rows: int, largest: int) -> bool:
    """Check whether the `largest` group is too large for one task, given the total row count."""
    threshold = max(
        HARMLESS_GROUP_ROWS,
        HARMLESS_SHARE_OF_TASK * rows / estimate_task_count(spark, rows),
    )
    return largest > threshold


def colocate(df: DataFrame, keys: Sequence[str], fan_out: float = 0) -> DataFrame:
    """Repartition by `keys` unless skewed, in which case later steps pre-aggregate and shuffle."""
    colocated = try_colocate(df, keys, fan_out)
    return df if colocated is None else colocated


def colocate_or_spread(
    df: DataFrame, keys: Sequence[str], member_cols: Sequence[str], fan_out: FanOut
) -> DataFrame:
    """Repartition by `keys`, adding `member_cols` to the partition key if the groups are skewed.

    `member_cols` should distinguish the rows of a group, so that few rows share the same values.
    """
    spark, (rows, largest) = df.sparkSession, estimate_group_sizes(df, keys)
    extra_keys = member_cols if is_skewed(spark, rows, largest) else ()
    return df.repartition(
        estimate_task_count(spark, rows, fan_out(rows, largest)), *keys, *extra_keys
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into potentially skewed groups and all other rows, keeping each group intact."""
    keyed = df.withColumn("_group", xxhash64(*keys))
    sizes = keyed.groupBy("_group").count()
    skewed_keys = broadcast_if_small(sizes.filter(col("count") > HARMLESS_GROUP_ROWS))
    skewed_df, remaining_df = (
        keyed.join(skewed_keys, "_group", how) for how in ("left_semi", "left_anti")
    )
    return skewed_df.drop("_group"), remaining_df.drop("_group")


def try_colocate_for_write(
    df: DataFrame, partition_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame | None:
    """Like `try_colocate`, but avoid a second shuffle for a write partitioned by `partition_cols`.

    Each output partition gets enough dedicated tasks to sort its rows in memory. The `SLICE`
    column holds the task index, and windows that include it in their keys need no shuffle.
    """
    partition_hash = xxhash64(*partition_cols).alias("_home")
    group_hash = xxhash64(*keys)
    sizes = (
        df.groupBy(partition_hash, group_hash)
        .count()
        .groupBy("_home")
        .agg(F.sum("count"), F.max("count"))
    )
    layout, num_tasks = [], 0
    for key, rows, largest in sizes.collect():
        if largest > MOST_HELD_ROWS_PER_TASK:
            return None
        num_slices = math.ceil(rows / MOST_HELD_ROWS_PER_TASK)
        layout.append({"_home": key, "_first": num_tasks, "_slices": num_slices})
        num_tasks += num_slices
    schema = struct_of(_home=BIGINT, _first=BIGINT, _slices=BIGINT)
    return (
        df.select("*", partition_hash)
        .join(broadcast(create_local_df(df.sparkSession, layout, schema)), "_home")
        .withColumn(SLICE, (col("_first") + pmod(group_hash, "_slices")).cast("int"))
        .drop(*schema.names)
        .repartitionById(min(max(1, num_tasks), MOST_TASKS), SLICE)
    )


def salted_join(base_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Prepare a stored table for repeated joins with DataFrames that have one row per `key`.

    Rows with a skewed key are salted, and the matching lookup row is replicated for each salt.
    """
    num_salts = ceil(count("*") / HARMLESS_GROUP_ROWS).alias("_parts")
    skewed_keys = broadcast_if_small(
        base_df.groupBy(key).agg(num_salts).filter("_parts > 1")
    )
    if skewed_keys.isEmpty():
        return lambda lookup_df: lookup_df.hint("shuffle_hash").join(base_df, key)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(skewed_keys, key, "left").fillna({"_parts": 1})
        return with_salt_counts.withColumn("_part", salt).drop("_parts")

    salted = stage(add_salt(base_df, pmod(xxhash64(*base_df.columns), "_parts")))
    all_salts = explode(sequence(lit(0), col("_parts") - 1))

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated = add_salt(lookup_df, all_salts).hint("shuffle_hash")
        return replicated.join(salted, [key, "_part"]).drop("_part")

    return join


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    A larger input is split well enough by the scan and is not shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    return (
        df.repartition(num_cores)
        if total_bytes < num_cores * FEWEST_BYTES_PER_SCAN_TASK
        else df
    )


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(struct(*df.columns).cast("string")) + 16 * len(df.columns)
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return total_bytes or 0
