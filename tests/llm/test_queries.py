"""Validate full-table queries on sample data against brute-force results or held-out labels."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from bonusgrid.llm import queries, queries_sql
from bonusgrid.llm.tables import TABLES, read_corpus_table, read_documents
from tests.comparison import assert_matches_sql, collect_row_counts
from tests.llm import plain
from tests.llm.corpora import make_df
from tests.llm.test_byte_bpe import pack_token_ids, make_ranked_encoding


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return stored_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables with null, blank, short and duplicate texts, and invalid vectors."""
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [
        None,
        "",
        " \t\n",
        "A b",
        "a B",
        "Ä\u00a0ä\x1c b\x0bc",
        "a " * 45,
        "a " * 45 + "Z.",
    ]
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0],
        [9, 1],
        [1, 0, 0],
    ]
    labelled_vectors = [
        (vector, label) for vector in vectors for label in (1, 1, 2, None, None)
    ]
    tables = {
        "documents": [(i, text, None, None, None) for i, text in enumerate(texts * 2)],
        "benchmark": [*enumerate(texts, 5), (8, texts[3])],
        "embeddings": [(i, *row) for i, row in enumerate(labelled_vectors)],
    }
    for name, schema in TABLES.items():
        arrow_table = make_df(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.documents_without_repeats, queries_sql.DOCUMENTS_WITHOUT_REPEATS),
        (queries.vector_duplicate_groups, queries_sql.VECTOR_DUPLICATE_GROUPS),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["overlap", "repeats", "vectors", "near duplicates"],
)
def test_query_matches_reference_sql(request, spark, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches_sql(query(spark, data_dir), data_dir, statement, TABLES)


def test_repeated_span_removal_matches_brute_force(spark, sample_dir, texts):
    expected = Counter(
        (doc_id, num_words, len(removed_positions), plain.sha256(deduplicated_text))
        for doc_id, num_words, removed_positions, deduplicated_text in plain.remove_repeated_spans(
            texts
        )
    )
    assert (
        collect_row_counts(queries.documents_without_repeats(spark, sample_dir))
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, texts):
    expected = Counter(plain.duplicate_groups(texts))
    assert (
        collect_row_counts(queries.near_duplicate_groups(spark, sample_dir)) == expected
    )


def test_benchmark_overlap_matches_brute_force(spark, sample_dir, texts):
    items = stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = Counter(
        (
            doc_id,
            num_words,
            len(matched_positions),
            len(item_ids),
            plain.sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, num_words, matched_positions, item_ids, is_contaminated in plain.contamination(
            texts, items
        )
    )
    assert collect_row_counts(queries.benchmark_overlap(spark, sample_dir)) == expected


def test_token_round_trip_matches_tiktoken(spark, sample_dir, texts):
    encoding = make_ranked_encoding()
    expected = Counter()
    for doc_id, text in texts:
        token_ids = encoding.encode_ordinary(text or "")
        expected[
            doc_id,
            len(token_ids),
            plain.sha256(pack_token_ids(token_ids)),
            plain.sha256(text or ""),
        ] += 1
    assert collect_row_counts(queries.token_round_trip(spark, sample_dir)) == expected


def test_shards_cover_all_documents_with_contiguous_slots(spark, sample_dir, texts):
    assignments = queries.document_shards(spark, sample_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = {
        (doc_id, len(data) + 8, zlib.crc32(data), "key") for doc_id, data in encoded
    }
    assert {tuple(row[:4]) for row in assignments} == expected
    shard_sizes = Counter(row.shard for row in assignments)
    expected_slots = {
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    }
    assert {(row.shard, row.slot) for row in assignments} == expected_slots
    assert all(row.grown_shard in (row.shard, 24) for row in assignments)


def test_pseudonymisation_changes_only_documents_with_pii(spark, sample_dir, texts):
    with pytest.warns(UserWarning, match="not set"):
        results = queries.pseudonymised_documents(spark, sample_dir).collect()
    originals = dict(texts)
    assert all(
        (row.text != originals[row.doc_id]) == (row.n_replaced > 0) for row in results
    )
    assert {pii_type for row in results for pii_type in row.kinds} == {
        "card",
        "email",
        "ipv4",
        "phone",
    }


def test_toxicity_error_rates_on_held_out_labels(spark, sample_dir):
    predictions_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(labelled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_documents(spark, sample_dir).dropna(), "doc_id"
    )
    (accuracy,) = labelled_df.agg(
        avg((col("lang_pred") == col("lang")).cast("int"))
    ).first()
    assert accuracy > 0.97
