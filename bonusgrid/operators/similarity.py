"""Exact similarity joins that generate candidates with equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    floor,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    to_json,
    xxhash64,
)

from bonusgrid.sources.workspace import stage


def join_within_edits(
    left: DataFrame, right: DataFrame, blocking_key: str, text_col: str, max_edits: int
) -> DataFrame:
    """Join rows with the same `blocking_key` whose `text_col` values are within `max_edits` edits.

    Each right-side string is split into `max_edits + 1` segments, so at least one must appear
    unchanged, at a nearby offset, in any matching left-side string (Li et al., "Pass-Join", 2011).
    Only strings that share a segment are compared, regardless of block size. The Levenshtein
    distance is returned as `distance`.
    """
    segment_ids = range(max_edits + 1)

    def build_segment(length: Column, segment_id: int, shift: int = 0) -> Column:
        start, end = (
            floor(length * n / len(segment_ids)) for n in (segment_id, segment_id + 1)
        )
        substring = substr(text_col, start + shift + 1, end - start)
        return struct(
            length.alias("length"),
            lit(segment_id).alias("number"),
            substring.alias("letters"),
        )

    length = F.length(text_col)
    probes = (
        build_segment(length - length_diff, segment_id, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_id in segment_ids
        for shift in range(-segment_id, segment_id + 1)
        if abs(length_diff - shift) <= max_edits - segment_id
    )
    indexed = right.withColumn(
        "_piece", explode(array(*(build_segment(length, n) for n in segment_ids)))
    )
    return (
        left.withColumn("_piece", explode(array_distinct(array(*probes))))
        .join(indexed.withColumnRenamed(text_col, "_other"), [blocking_key, "_piece"])
        .withColumn("distance", levenshtein(text_col, "_other", max_edits).cast("long"))
        .filter("distance >= 0")
        .drop("_piece", "_other")
        .distinct()
    )


def set_signature(*columns: str) -> Column:
    """Aggregate a group of distinct values into an order-independent 128-bit hash."""
    value = to_json(struct(*columns))
    return array(*(bit_xor(xxhash64(lit(seed), value)) for seed in (1, 2)))


def self_join_pairs(
    df: DataFrame, group_col: str, member_col: str, bucket_size: int = 64
) -> DataFrame:
    """Return all row pairs in each group as structs `a` and `b`, smaller `member_col` first.

    To mitigate skew, groups with more than `bucket_size` rows are hashed into buckets, and the
    bucket pairs are joined across multiple tasks.
    """
    num_buckets = ceil(count("*") / bucket_size).alias("tiles")
    sizes = (
        df.groupBy(group_col)
        .agg(num_buckets, count("*").alias("rows"))
        .filter("rows > 1")
    )
    rows = df.select(group_col, struct(*df.drop(group_col).columns).alias("row"))
    staged = stage(rows.join(sizes, group_col))

    def build_side(alias: str, bucket_col: str, other_bucket_col: str) -> DataFrame:
        return staged.select(
            group_col,
            col("row").alias(alias),
            pmod(xxhash64(f"row.{member_col}"), "tiles").alias(bucket_col),
            explode(sequence(lit(0), col("tiles") - 1)).alias(other_bucket_col),
        )

    join_keys = [group_col, "down", "across"]
    pairs = build_side("a", "down", "across").join(
        build_side("b", "across", "down"), join_keys
    )
    return pairs.filter(f"a.{member_col} < b.{member_col}").select("a", "b")
