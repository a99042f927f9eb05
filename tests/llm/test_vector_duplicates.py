import math
from collections import Counter

import numpy as np
import pytest

from bonusgrid.llm import vector_duplicates
from bonusgrid.llm.vector_duplicates import link_vectors
from tests.comparison import collect_row_counts
from tests.llm import plain
from tests.llm.corpora import make_df, with_clashing_columns


def vectors(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(make_df(spark, rows, schema))


def brute_force_duplicates(rows) -> list[tuple]:
    ids, matrix, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    roots = plain.connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    counts = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return [
        (vec_id, count - 1, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, count in counts
    ]


@pytest.mark.usefixtures("quiet_and_busy_keys")
def test_pairs_chains_and_clusters_larger_than_window_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_duplicates, "VECTORS_PER_BLOCK", 100)
    rng, points = np.random.default_rng(8), []
    for size, noise in (
        [(2, 0.14)] * 150 + [(1, 0)] * 200 + [(250, 0.1), (60, 0.14), (40, 0)]
    ):
        points += list(rng.normal(size=32) + noise * rng.normal(size=(size, 32)))
    points += [
        np.r_[math.cos(step / 6), math.sin(step / 6), np.zeros(30)]
        for step in range(15)
    ]
    ids = rng.permutation(len(points)).tolist()
    rows = [
        (n, point.tolist(), int(n % 10 == 0))
        for n, point in zip(ids, points, strict=True)
    ]
    result = link_vectors(vectors(spark, rows), window=16, recall=0.99999)
    assert collect_row_counts(result) == Counter(brute_force_duplicates(rows))


@pytest.mark.usefixtures("quiet_and_busy_keys")
def test_links_in_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(9)
    dense_cluster = 1 + 0.22 * rng.normal(size=(3_000, 64))
    near_duplicates = dense_cluster[0] + 0.05 * rng.normal(size=(300, 64))
    points = np.vstack([dense_cluster, near_duplicates, rng.normal(size=(700, 64))])
    rows = [(n, point.tolist(), int(n % 10 == 0)) for n, point in enumerate(points)]
    assert collect_row_counts(link_vectors(vectors(spark, rows))) == Counter(
        brute_force_duplicates(rows)
    )


@pytest.mark.usefixtures("quiet_and_busy_keys")
def test_links_duplicate_rows_but_not_invalid_or_mismatched_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [1.0, 2.0], 2), (24, [-1.0, -2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(31, [1.0, 2.0], 1)] * 2 + [
        (30, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert collect_row_counts(link_vectors(vectors(spark, rows))) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(vectors(spark, [])).isEmpty()
