"""Running totals and medians for groups that are too large to be sorted in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id, when

from bonusgrid.functions.money import price_bracket
from bonusgrid.operators.placement import broadcast_if_small, try_colocate
from bonusgrid.operators.relational import Ordering, join_null_safe
from bonusgrid.sources.workspace import checkpoint

MEDIAN_BRACKET_WIDTH = 0.02


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the running total of each non-null amount per group, including the current row."""

    def add(partition_total: Column, carry: Column) -> Column:
        return partition_total + coalesce(carry, lit(0))

    return _sliced_running_aggregate(
        df, keys, order_by, amounts, F.sum, add, last_row=Window.currentRow
    )


def preceding_maxima(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add the running maximum of each value per group, excluding the current row."""
    return _sliced_running_aggregate(
        df, keys, order_by, values, F.max, greatest, last_row=-1
    )


def middle_prices(
    df: DataFrame, keys: Sequence[str], price: str, extra_agg: Column
) -> DataFrame:
    """Return each group's `lower_middle` and `upper_middle` non-null prices, plus `extra_agg`."""
    colocated = try_colocate(df, keys)
    if colocated is None:
        middle_df = middle_prices_of_large_groups(df, keys, price)
        return join_null_safe(middle_df, df.groupBy(*keys).agg(extra_agg), keys)
    counted = colocated.withColumn("count", lit(1))
    ranked = counted.withColumn("_past_half", _past_half(keys, price))
    return _aggregate_middle_prices(ranked, keys, price, extra_agg)


def middle_prices_of_large_groups(
    df: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    """Find the middle prices in two passes, without sorting or shuffling most of the rows.

    The first pass counts rows per price bracket to find the brackets containing the middle prices.
    The second counts rows per distinct price within those brackets.
    """
    bracketed = df.withColumn(
        "_bracket", price_bracket(col(price), MEDIAN_BRACKET_WIDTH)
    )
    past_half = col("_past_half")
    count = col("count")
    median_brackets = (
        bracketed.groupBy(*keys, "_bracket")
        .count()
        .withColumn("_past_half", _past_half(keys, "_bracket"))
        .filter((past_half >= 0) & (past_half <= 2 * count))
        .select(*keys, "_bracket", (past_half - 2 * count).alias("_before"))
    )
    running_window = Window.partitionBy("_bracket", *keys).orderBy(price)
    return (
        join_null_safe(
            bracketed, broadcast_if_small(median_brackets), ["_bracket", *keys]
        )
        .groupBy(*keys, "_bracket", "_before", price)
        .count()
        .withColumn(
            "_past_half", col("_before") + 2 * F.sum(count).over(running_window)
        )
        .transform(_aggregate_middle_prices, keys, price)
    )


def median() -> Column:
    """Compute the exact median from a group's two middle values."""
    return (col("lower_middle") + col("upper_middle")).cast("double") / 2


def _sliced_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    last_row: int,
) -> DataFrame:
    """Compute a running aggregate over range-partitioned rows.

    Each partition combines its local running aggregate with the carry from preceding partitions,
    so only one row per partition and group has to be gathered in a single task.
    """
    # Range boundaries come from a sample. The checkpoint keeps them the same for both readers.
    repartitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint(repartitioned.withColumn("_slice", spark_partition_id()))
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, last_row)
    carry_cols, result_cols = [], []
    for name, value in values.items():
        carry_cols.append(
            aggregate(aggregate(value)).over(carry_window).alias(f"_carry_{name}")
        )
        result_cols.append(
            combine(aggregate(value).over(running_window), col(f"_carry_{name}")).alias(
                name
            )
        )
    # Only the first group in a partition can have started in an earlier partition.
    per_partition = checkpointed.groupBy(*keys, "_slice").agg(*carry_cols)
    carry_df = per_partition.dropna("all", subset=[f"_carry_{name}" for name in values])
    joined = join_null_safe(
        checkpointed, broadcast_if_small(carry_df), ["_slice", *keys], "left"
    )
    return joined.select(*df.columns, *result_cols)


def _past_half(keys: Sequence[str], order_col: str) -> Column:
    """Return the group's offer count up to and including this row, minus the count after it."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return 2 * F.sum("count").over(running_window) - F.sum("count").over(full_window)


def _aggregate_middle_prices(
    df: DataFrame, keys: Sequence[str], price: str, *figures: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(when(col("_past_half") >= 0, col(price))).alias("lower_middle"),
        F.min(when(col("_past_half") > 0, col(price))).alias("upper_middle"),
        *figures,
    )
