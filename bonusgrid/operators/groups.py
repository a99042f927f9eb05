"""Skew-tolerant window functions that stay distributed for very large groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    last,
    struct,
    when,
    xxhash64,
)

from bonusgrid.operators import placement
from bonusgrid.operators.ordered import preceding_maxima, running_totals
from bonusgrid.operators.relational import Ordering, join_null_safe
from bonusgrid.sources.workspace import stage


@dataclass(frozen=True)
class GroupStrategy:
    """Operations by `keys`: windows if all groups are `small`, else range partitions and joins."""

    keys: Sequence[str]
    small: bool

    def with_figures(self, df: DataFrame, **aggs: Column) -> DataFrame:
        """Add aggregates over each row's whole group."""
        if self.small:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
        staged = stage(df)
        aliased_aggs = (agg.alias(name) for name, agg in aggs.items())
        return join_null_safe(
            staged, staged.groupBy(*self.keys).agg(*aliased_aggs), self.keys
        )

    def with_running_totals(
        self, df: DataFrame, order_by: Ordering, **amounts: Column
    ) -> DataFrame:
        """Add the running total of each non-null amount, including the current row."""
        if self.small:
            window = self._up_to(order_by, Window.currentRow)
            return df.withColumns(
                {name: F.sum(amounts[name]).over(window) for name in amounts}
            )
        return running_totals(df, self.keys, order_by, amounts)

    def with_earlier_maxima(
        self, df: DataFrame, order_by: Ordering, **values: Column
    ) -> DataFrame:
        """Add the running maximum of each value, excluding the current row."""
        if self.small:
            window = self._up_to(order_by, -1)
            return df.withColumns(
                {name: F.max(values[name]).over(window) for name in values}
            )
        return preceding_maxima(df, self.keys, order_by, values)

    def with_previous(
        self, df: DataFrame, order_col: str, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null value of `value_col` before the current row as `output_col`."""
        if self.small:
            window = self._up_to([order_col], -1)
            return df.withColumn(
                output_col, last(value_col, ignorenulls=True).over(window)
            )
        candidate = when(
            col(value_col).isNotNull(),
            struct(order_col, col(value_col).alias("_value")),
        )
        latest = self.with_earlier_maxima(df, [order_col], **{output_col: candidate})
        return latest.withColumn(output_col, col(output_col)["_value"])

    def _up_to(self, order_by: Ordering, last_row: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, last_row)


def colocate_with_strategy(
    df: DataFrame, keys: Sequence[str], member_cols: Sequence[str]
) -> tuple[DataFrame, GroupStrategy]:
    """Colocate `df` if possible, and choose a strategy for use after deduplicating on `member_cols`.

    A group that is oversized only because of duplicates is small after deduplication.
    """
    colocated = placement.try_colocate(df, keys)
    if colocated is not None:
        return colocated, GroupStrategy(keys, small=True)
    (num_members,) = df.agg(approx_count_distinct(xxhash64(*member_cols))).first()
    return df, GroupStrategy(keys, small=num_members <= placement.HARMLESS_GROUP_ROWS)
