"""Schemas and readers for the corpus preparation input tables."""

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or directory) with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, one row per document."""
    return read_corpus_table(spark, data_dir, "documents")
