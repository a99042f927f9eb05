"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only Spark SQL functions.

A row's shard is computed from its key and the number of shards, with no lookup table. When a shard
is added, only the rows assigned to the new shard move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from bonusgrid.operators.ordered import running_totals

# Multiplier of the published algorithm's linear congruential generator (LCG), modulo 2**64.
LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1
# Split the multiplier into 32-bit halves, the low one signed, so that no product overflows a long.
_MULTIPLIER_HIGH = (LCG_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = (LCG_MULTIPLIER & _LOW_32_MASK) - 2**32


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to `num_shards - 1`."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def advance_state(high: Column, low: Column, shard: Column) -> Column:
        """Return a struct of the next LCG value and the key's current shard."""
        low_product = low * _MULTIPLIER_LOW + 1
        cross_terms = (high * _MULTIPLIER_LOW).bitwiseAND(
            _LOW_32_MASK
        ) + low * _MULTIPLIER_HIGH
        return struct(
            (cross_terms + shiftright(low_product, 32))
            .bitwiseAND(_LOW_32_MASK)
            .alias("high"),
            low_product.bitwiseAND(_LOW_32_MASK).alias("low"),
            shard.alias("shard"),
        )

    def get_next_shard(state: Column) -> Column:
        return floor(
            (state.shard + 1) * (float(2**31) / (shiftright(state.high, 1) + 1))
        )

    def jump(state: Column, _: Column) -> Column:
        return when(
            get_next_shard(state) < num_shards,
            advance_state(state.high, state.low, get_next_shard(state)),
        ).otherwise(state)

    def get_final_shard(state: Column) -> Column:
        max_jumps_error = raise_error(f"a key needs more than {MAX_JUMPS} jumps")
        return when(get_next_shard(state) < num_shards, max_jumps_error).otherwise(
            state.shard.cast("int")
        )

    initial_state = advance_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0).cast("long")
    )
    return aggregate(
        array_repeat(lit(0), min(num_shards - 1, MAX_JUMPS)),
        initial_state,
        jump,
        get_final_shard,
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings; null is a valid key."""
    return jump_hash(xxhash64(col(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, key: str, num_shards: int) -> DataFrame:
    """Add `shard` and `slot`, the row's contiguous zero-based index within its shard in key order.

    Slots are computed over range partitions, so no task holds a whole shard or all rows of one key.
    Rows with equal keys, including null, share a shard and get consecutive slots. Existing `shard`
    and `slot` columns are overwritten; all others pass through regardless of their contents. Empty
    input produces empty output.
    """
    sharded = df.select(
        struct("*").alias("row"),
        shard_for_key(key, num_shards).alias("shard"),
        col(key).alias("key"),
        monotonically_increasing_id().alias("arrival"),
    )
    numbered = running_totals(sharded, ["shard"], ["key", "arrival"], {"taken": lit(1)})
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("taken") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_moved_rows(
    df: DataFrame, key: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when scaling up to `new_num_shards`, with their new `shard`."""
    return df.withColumn("shard", shard_for_key(key, new_num_shards)).filter(
        col("shard") >= num_shards
    )


def write_shards(df: DataFrame, key: str, num_shards: int, output_dir: str) -> None:
    """Write the rows as Parquet to `<output_dir>/shard=<n>`.

    `output_dir` must not already exist. Multiple tasks may write to the same shard.
    """
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
