"""Pipeline that cleans raw documents and converts them to training tokens.

Each stage reads the previous stage's output and writes its own as Parquet to the cluster's shared
storage, so losing an executor recomputes at most part of one stage. A run with an explicit working
directory can also be stopped and resumed after its last completed stage.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT [--work FOLDER]
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from bonusgrid.llm import byte_bpe
from bonusgrid.llm.decontamination import drop_contaminated
from bonusgrid.llm.jaccard_join import drop_near_duplicates
from bonusgrid.llm.pseudonyms import pseudonymise, get_session_secret
from bonusgrid.llm.queries import training_labels
from bonusgrid.llm.tables import read_corpus_table, read_documents
from bonusgrid.llm.toxicity import drop_toxic, train_toxicity
from bonusgrid.session import build_session
from bonusgrid.sources.files import Location
from bonusgrid.sources.workspace import new_scratch_path

ARROW_BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size, as both the JVM and Python retain the largest batch's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled subset. Null text is kept."""
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Rows with no words or a null id are kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Null text is kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in `text` and update `n_chars` for changed rows. No rows are dropped."""
    pseudonymised_df = pseudonymise(
        docs.select(struct("*").alias("row"), "text"), get_session_secret(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(size("kinds") > 0, F.length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", length)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `tokens` and a `lossless` round-trip flag.

    Null text produces no tokens.
    """
    use_small_batches(spark)
    model = byte_bpe.serialise_model(byte_bpe.read_vocabulary())
    tokenised_df = byte_bpe.round_trip(docs, model)
    lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return tokenised_df.select(
        "doc_id", "n_tokens", "tokens", lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline and return the tokens of the documents in `sf_dir` that pass every stage.

    Stages with complete output in `work_dir` are skipped, so each corpus and each secret needs
    its own working directory. Every stage attempt writes a new Parquet directory, which is
    complete once Spark has written the `_SUCCESS` marker. Nothing is overwritten or deleted.
    """
    base_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, transform in STAGES:
        stage_dir = Location(spark, f"{base_dir}/{name}")
        attempts = (stage_dir / attempt for attempt in stage_dir.names())
        output = next(
            (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
        )
        if output is None:
            output = stage_dir / f"attempt-{uuid.uuid4().hex}"
            transform(spark, docs, sf_dir).write.parquet(output.uri)
        docs = spark.read.parquet(output.uri)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    parser.add_argument(
        "--work", help="a shared folder for the stages; name it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.work).write.parquet(
        arguments.output
    )
