"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    crc32,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

_NULL_ID_SENTINEL = 2**63 - 1


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def case_when(cases: Sequence[tuple[Column, Column | int]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none match."""
    expr = when(*cases[0])
    for condition, value in cases[1:]:
        expr = expr.when(condition, value)
    return expr


def prefix_sums(array_col: Column) -> Column:
    """Return the inclusive prefix sums of an array column.

    Uses a Hillis-Steele scan, which doubles the offset at each step. Appending the sums one at a
    time would copy the array once per element.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(values: Column) -> Column:
        last_step = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), last_step), values, scan_step)

    return bind(array_col, scan)


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand `struct` into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> list[Column]:
    """Return the composite key (`doc`, `variant`) used to identify and sort documents.

    Handles null and duplicate ids: null ids sort last, and different texts with the same id are
    distinguished by their hash.
    """
    text_hash = F.hash("text").bitwiseAND(2**31 - 1)
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        when(isnull("doc_id"), bitwise_not(text_hash))
        .otherwise(text_hash)
        .alias("variant"),
    ]


def document_id() -> Column:
    """Recover the original `doc_id` from the `document_key` columns."""
    return when(col("variant") >= 0, col("doc")).alias("doc_id")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
