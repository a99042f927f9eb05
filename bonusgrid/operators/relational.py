"""Join, filter and per-group selection helpers that have no concise built-in equivalent."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from bonusgrid.operators.placement import broadcast_if_small

Ordering = Sequence[Column | str]


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    predicates = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Return the first row of each group. Spark pushes the group limit below the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_first_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the top-ranked rows of each group, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_position", rank).filter("_position = 1").drop("_position")


def latest_dates(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Return the latest `day` of each group."""
    return df.groupBy(*keys).agg(F.max(day).alias(day))


def keep_latest(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Return the rows of each group's latest `day`. Suits groups too large for a single task."""
    latest = broadcast_if_small(latest_dates(df, keys, day))
    # Collect the few relevant dates and filter on them as literals to enable partition pruning.
    (dates,) = latest.agg(collect_set(day)).first()
    pruned = df.filter(col(day).isin(dates))
    return pruned.join(latest, [*keys, day], "left_semi").select(*df.columns)


def valid_on(day: Column, start_col: str, end_col: str) -> Column:
    """Check whether `day` is between two date columns, inclusive. Null dates never match."""
    return day.between(col(start_col), col(end_col))


def filter_allowed_values(df: DataFrame, **allowed: Iterable | None) -> DataFrame:
    """Filter rows by each column's allowed values. None disables the filter for that column."""
    for column, values in allowed.items():
        if values is not None:
            df = df.filter(col(column).isin(list(values)))
    return df


def key_in(df: DataFrame, columns: Sequence[str], keys: Iterable[Sequence]) -> Column:
    """Build a predicate matching `columns` to any of `keys`, with partition and file pruning."""
    first_col, *other_cols = columns
    data_type = df.schema[first_col].dataType
    suffixes_by_value = defaultdict(set)
    for first_value, *suffix in keys:
        suffixes_by_value[first_value].add(tuple(suffix))
    # Values with the same key suffixes share one IN predicate, e.g. dates with the same feeds.
    values_by_suffixes = defaultdict(list)
    for value in sorted(suffixes_by_value):
        values_by_suffixes[frozenset(suffixes_by_value[value])].append(
            lit(value).cast(data_type)
        )
    predicates = {
        suffixes: col(first_col).isin(values)
        for suffixes, values in values_by_suffixes.items()
    }
    return _any_of(
        [
            pred & key_in(df, other_cols, suffixes) if other_cols else pred
            for suffixes, pred in predicates.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ, with new minus old count as `copies_delta`."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    deltas = signed.groupBy(*old.columns).agg(F.sum("_sign").alias("copies_delta"))
    return deltas.filter("copies_delta != 0")


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR in a balanced tree to limit expression depth for long lists."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    middle = len(predicates) // 2
    return _any_of(predicates[:middle]) | _any_of(predicates[middle:])
