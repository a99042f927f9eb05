"""Many-to-one joins that handle heavily skewed join keys."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bonusgrid.sources.workspace import stage

FEWEST_ROWS_PER_PART = 2_000
MOST_BUSY_KEYS = 100_000


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    counts: DataFrame | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup`, which has about one row per join key. `keys` should be narrow.

    Rows with a hot key are salted by row hash, and the lookup row is replicated for each salt.
    The number of rows per salt grows with the table, so there are fewer than `MOST_BUSY_KEYS` hot
    keys, and only the list of those keys is broadcast. All other keys use a regular join, which
    can reuse a shuffle of `lookup` from other joins.

    `counts` optionally provides the precomputed `count` of `rows` per key. Both sides may be read
    more than once. Null keys never match.
    """
    how = "right" if keep_unmatched else "inner"
    if counts is None:
        counts = rows.groupBy(keys).count()
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    rows_per_salt = max(FEWEST_ROWS_PER_PART, math.ceil(total_rows / MOST_BUSY_KEYS))
    if max_count <= rows_per_salt:
        return lookup.join(rows, keys, how)

    num_salts = ceil(col("count") / rows_per_salt).alias("_parts")
    hot_keys = broadcast(stage(counts.select(*keys, num_salts).filter("_parts > 1")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys).withColumn("_part", salt).drop("_parts")

    salted_lookup = add_salt(lookup, explode(sequence(lit(0), col("_parts") - 1)))
    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), "_parts"))
    unsalted_join = lookup.join(rows.join(hot_keys, keys, "left_anti"), keys, how)
    return unsalted_join.unionByName(
        salted_lookup.join(salted_rows, [*keys, "_part"], how).drop("_part")
    )
