"""Tests for the corpus pipeline, using one synthetic case per stage."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from bonusgrid.llm.pseudonyms import SECRET_CONFIG_KEY
from bonusgrid.llm.tables import TABLES
from bonusgrid.sources.workspace import stage
from tests.comparison import collect_row_counts
from tests.llm.corpora import (
    make_df,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)


@pytest.fixture(autouse=True)
def secret(spark):
    spark.conf.set(SECRET_CONFIG_KEY, "made up for the test")
    yield
    spark.conf.unset(SECRET_CONFIG_KEY)


def store(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        make_df(spark, rows, TABLES[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(12)
    texts = {doc_id: " ".join(random_words(rng, 60)) for doc_id in range(100)}
    toxic_ids = range(0, 100, 8)
    near_duplicate_id = 2
    contaminated_id = 3
    pii_id = 4
    texts |= {doc_id: f"{texts[doc_id]} idiot" for doc_id in toxic_ids}
    texts[near_duplicate_id] = texts[1] + " again"
    texts[pii_id] = "born on May 1, 1990"
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in texts]
    data_dir = store(
        spark, tmp_path, labels=labels, benchmark=[(0, texts[contaminated_id][:150])]
    )
    rows = [
        (*row, None, None, 0) for row in [*texts.items(), *edge_case_documents(1000)]
    ]
    docs = with_clashing_columns(make_df(spark, rows, TABLES["documents"]))

    expected = Counter((row[0], "mine") for row in rows)
    dropped_ids_by_stage = [toxic_ids, [near_duplicate_id, 999], [contaminated_id], []]
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        output_df = stage(transform(spark, docs, data_dir))
        expected -= Counter((doc_id, "mine") for doc_id in dropped_ids)
        assert output_df.dtypes == docs.dtypes
        assert collect_row_counts(output_df, "doc_id", "score") == expected
        docs = output_df
    (pseudonymised_row,) = docs.filter("n_chars > 0").collect()
    assert pseudonymised_row.text != texts[pii_id] and pseudonymised_row.n_chars == len(
        pseudonymised_row.text
    )
    tokenised_rows = collect_row_counts(
        corpus_pipeline.tokenise(spark, docs, data_dir), "doc_id", "lossless"
    )
    assert tokenised_rows == Counter(
        (doc_id, True) for doc_id, _ in expected.elements()
    )


def test_resumed_run_skips_completed_stages(spark, tmp_path, monkeypatch, stopped_at):
    rows = [(doc_id, "text", None, None, 4) for doc_id in range(4)]
    data_dir = store(spark, tmp_path, documents=rows)
    work_dir = f"{tmp_path}/work"
    started_stages = []

    def make_drop_stage(doc_id):
        def drop_document(spark, docs, sf_dir):
            started_stages.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", drop_document

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    with stopped_at(DataFrameWriter, "parquet", call=2):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir, work_dir)
    ) == Counter(rows[3:])
    assert started_stages == [0, 1, 1, 2]


def test_stage_output_is_plain_parquet_and_reused_only_with_success_marker(
    spark, tmp_path, monkeypatch
):
    rows = [(doc_id, "text", None, None, 4) for doc_id in range(4)]
    data_dir = store(spark, tmp_path, documents=rows)
    work_dir = tmp_path / "work"

    def run_with_filter(condition):
        stages = [("kept", lambda spark, docs, sf_dir: docs.filter(condition))]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_row_counts(corpus_pipeline.run(spark, data_dir, str(work_dir)))

    assert run_with_filter("doc_id < 1") == Counter(rows[:1])
    (success_marker,) = work_dir.rglob("_SUCCESS")
    success_marker.unlink()
    assert run_with_filter("doc_id < 3") == Counter(rows[:3])
    assert run_with_filter("false") == Counter(rows[:3])
    assert collect_row_counts(
        spark.read.parquet(str(success_marker.parent))
    ) == Counter(rows[:1])
    assert not list(work_dir.rglob("*.json"))


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    data_dir = store(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
