"""Queries that apply the corpus operators to full tables, replacing long outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from bonusgrid.llm import byte_bpe
from bonusgrid.llm.columns import in_fold
from bonusgrid.llm.decontamination import find_contamination
from bonusgrid.llm.jaccard_join import JaccardJoin
from bonusgrid.llm.language_id import identify_language, train_language_model
from bonusgrid.llm.pseudonyms import pseudonymise, get_session_secret
from bonusgrid.llm.repeats import remove_repeats
from bonusgrid.llm.sharding import assign_shards, shard_for_key
from bonusgrid.llm.tables import read_corpus_table, read_documents
from bonusgrid.llm.toxicity import score_toxicity, train_toxicity
from bonusgrid.llm.vector_duplicates import link_vectors

NUM_SHARDS = 24
ID_BYTES = 8
# The fold held out from each classifier's training data, as (fold index, number of folds).
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (1, 3)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the numeric identifiers, dates and email local parts in each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymise(docs, get_session_secret(spark)).withColumn(
        "n_replaced", size("kinds")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    text = coalesce("text", lit(""))
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_metadata, "doc_id", NUM_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity classifier's training labels, excluding the holdout fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    model = byte_bpe.serialise_model(byte_bpe.read_vocabulary())
    return byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text digest."""
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near duplicates within its label, and whether it is the one to keep."""
    return link_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return JaccardJoin(read_documents(spark, data_dir)).components()
