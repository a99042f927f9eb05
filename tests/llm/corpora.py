"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "doc variant word fields row key size count group node left right rank chains prints n_words "
    "set_id component_id score predicted lang_pred draw shard slot kinds tokens digest turns toxic"
).split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(num_partitions)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(c) for c in CLASHING_NAMES if c not in df.columns)
    )


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), vocabulary=20
        )
    return words


def edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows covering null, blank and long texts, special characters, duplicates and null IDs."""
    long_text = " ".join(random_words(random.Random(0), 60_000))
    texts = [
        None,
        "",
        " \t\n",
        "x" * 70_000,
        long_text,
        "Ä\u00a0ä\x00 😀\x1c b\x0bc",
        "a " * 500,
    ]
    duplicate_row = (first_id - 1, " ".join(random_words(random.Random(1), 30)))
    null_id_row = (None, duplicate_row[1] + " and more")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        null_id_row,
        (None, None),
    ]
