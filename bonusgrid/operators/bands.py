"""Operators on consumption bands: closed intervals [`consumption_from`, `consumption_until`]."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_subtract,
    when,
)

from bonusgrid.operators.groups import colocate_with_strategy
from bonusgrid.operators.relational import join_null_safe
from bonusgrid.sources.workspace import stage

FROM = "consumption_from"
UNTIL = "consumption_until"
BOUNDS = (FROM, UNTIL)


def band_contains(value_col: str) -> Column:
    """Check whether the row's band contains `value_col`. A band with a null bound never matches."""
    return col(value_col).between(col(FROM), col(UNTIL))


def is_nonempty_band() -> Column:
    """Check whether the row's band contains at least one value."""
    return col(FROM) <= col(UNTIL)


def join_next_band(
    df: DataFrame, bands: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Join each row to the band with the smallest upper bound at or above its `consumption`.

    This is a forward as-of join. Lower bounds are ignored, so a value in a gap matches the next
    band up, and a value above all bands gets nulls. Ties on the upper bound are broken by the other
    columns in ascending order. Converting the bands to contiguous ranges allows a plain join that
    never sorts `df`. The band's bounds are returned as `<prefix>_from` and `<prefix>_until`.
    """
    tiebreakers = [
        asc_nulls_last(name) for name in bands.columns if name not in (*keys, UNTIL)
    ]
    window = Window.partitionBy(*keys).orderBy(UNTIL, *tiebreakers)
    # A band that loses a tie gets an empty range.
    ranges = (
        bands.filter(col(UNTIL).isNotNull())
        .withColumn("_above", lag(UNTIL).over(window))
        .withColumnsRenamed({FROM: f"{prefix}_from", UNTIL: f"{prefix}_until"})
    )
    consumption = col("consumption")
    above_previous = col("_above").isNull() | (consumption > col("_above"))
    in_range = above_previous & (consumption <= col(f"{prefix}_until"))
    return join_null_safe(df, ranges, keys, "left", in_range).drop("_above")


def close_bands(
    df: DataFrame, keys: Sequence[str], last_until_col: str, ties: Sequence[str] = ()
) -> DataFrame:
    """End each band just before the next in its group starts, and the last at `last_until_col`."""
    window = Window.partitionBy(*keys).orderBy(FROM, last_until_col, *ties)
    return df.withColumn(
        UNTIL, coalesce(lead(FROM).over(window) - 1, col(last_until_col))
    )


def merge_contiguous_bands(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent bands within each group, counting them in `source_rows`."""
    bands, strategy = colocate_with_strategy(
        df.filter(is_nonempty_band()), keys, BOUNDS
    )
    gap_flag = when(try_subtract(FROM, lit(1)) > col("_reached"), 1).otherwise(0)
    return (
        bands.groupBy(*keys, *BOUNDS)
        .count()
        .transform(strategy.with_earlier_maxima, BOUNDS, _reached=col(UNTIL))
        .transform(strategy.with_running_totals, BOUNDS, _stretch=gap_flag)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min(FROM).alias(FROM),
            F.max(UNTIL).alias(UNTIL),
            F.sum("count").alias("source_rows"),
        )
        .drop("_stretch")
    )


def overlapping_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping bands within a group once, as the structs `a` and `b`.

    A sweep line numbers the bands by lower bound and counts how many have started when each one
    ends. A band's matches then form a contiguous index range, so non-overlapping bands are never
    compared. The intersection is returned as `overlap_from` and `overlap_until`.
    The rows of `df` must be distinct.
    """
    return _sweep_overlaps(df.withColumns({"_side": lit(0), "_opposite": lit(0)}), keys)


def cross_party_overlaps(
    df: DataFrame, keys: Sequence[str], party_col: str
) -> DataFrame:
    """Return the `overlapping_pairs` that differ in `party_col`, without generating other pairs.

    The sweep runs per pair of parties in a group, so single-party groups are skipped.
    """
    staged = stage(df)
    parties = staged.select(*keys, col(party_col).alias("_rival")).distinct()
    paired = join_null_safe(
        staged, parties, keys, condition=col(party_col) != col("_rival")
    )
    side = (col(party_col) > col("_rival")).cast("int")
    pair_cols = {
        "_duel": sort_array(array(party_col, "_rival")),
        "_side": side,
        "_opposite": 1 - side,
    }
    return _sweep_overlaps(
        paired.withColumns(pair_cols).drop("_rival"), [*keys, "_duel"]
    ).drop("_duel")


def _sweep_overlaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each band with the bands that start inside it and whose `_side` is its `_opposite`."""
    side_cols = ("_side", "_opposite")
    payload_cols = [
        name for name in df.columns if name not in (*keys, *side_cols, FROM, UNTIL)
    ]
    bands, strategy = colocate_with_strategy(
        stage(df.filter(is_nonempty_band())), keys, [*BOUNDS, *payload_cols]
    )
    endpoints = bands.select(
        *keys,
        *side_cols,
        struct(FROM, UNTIL, *payload_cols).alias("band"),
        posexplode(array(FROM, UNTIL)).alias("_is_end", "_bound"),
    )

    def get_start_count(side_col: str) -> Column:
        return when(col(side_col) == 0, col("_started_0")).otherwise(col("_started_1"))

    start_flags = {
        f"_started_{n}": expr(f"int(_is_end = 0 AND _side = {n})") for n in (0, 1)
    }
    indexed = (
        strategy.with_running_totals(
            endpoints, ("_bound", "_is_end", "band"), **start_flags
        )
        .groupBy(*keys, *side_cols, "band")
        .agg(
            F.min(get_start_count("_side")).alias("_number"),
            (F.min(get_start_count("_opposite")) + 1).alias("_first_partner"),
            F.max(get_start_count("_opposite")).alias("_last_partner"),
        )
    )
    left_df = indexed.filter("_first_partner <= _last_partner").select(
        *keys,
        col("band").alias("a"),
        col("_opposite").alias("_side"),
        explode(sequence("_first_partner", "_last_partner")).alias("_number"),
    )
    right_df = indexed.select(*keys, col("band").alias("b"), "_side", "_number")
    return join_null_safe(left_df, right_df, [*keys, "_side", "_number"]).select(
        *keys,
        "a",
        "b",
        col(f"b.{FROM}").alias("overlap_from"),
        least(f"a.{UNTIL}", f"b.{UNTIL}").alias("overlap_until"),
    )
