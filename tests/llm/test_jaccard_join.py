import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bonusgrid.llm import jaccard_join
from bonusgrid.llm.jaccard_join import JaccardJoin
from bonusgrid.llm.signatures import (
    ShingleSets,
    min_shared_signatures,
    generate_signatures,
)
from tests.comparison import collect_row_counts
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.floats(0, 1),
    st.integers(),
)
def test_sets_at_threshold_share_minimum_signature_count(
    overlap, threshold_pct, split_ratio, salt
):
    num_unshared = overlap * 100 // threshold_pct - overlap
    words = [f"{salt}-{i}" for i in range(overlap + num_unshared)]
    split_index = round(split_ratio * num_unshared)
    shingle_sets = ShingleSets(
        pa.array(
            [" ".join(words[: overlap + split_index]), " ".join(words[split_index:])]
        ),
        1,
    )
    band = int(shingle_sets.sizes.min()).bit_length() - 1
    signatures_by_band = {
        band_id: arrays
        for band_id, *arrays in generate_signatures(
            shingle_sets, np.ones(2, bool), threshold_pct
        )
    }
    hashes, row_indices = signatures_by_band[band]
    assert len(
        np.intersect1d(hashes[row_indices == 0], hashes[row_indices == 1])
    ) >= min_shared_signatures(band)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with small and large near-duplicate clusters.

    It also includes a long chain of overlapping documents, shared boilerplate and very short texts.
    """
    rng = random.Random(3)
    texts = []
    for length, num_copies in [
        (5, 3),
        (9, 4),
        (20, 40),
        (36, 5),
        (68, 8),
        (130, 120),
        (400, 6),
    ]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 20))
            for _ in range(num_copies)
        ]
    chain = random_words(rng, 400)
    boilerplate = random_words(rng, 44)
    texts += [chain[start : start + 64] for start in range(0, 330, 6)]
    texts += [boilerplate + random_words(rng, rng.randrange(3, 30)) for _ in range(80)]
    texts += [
        ["Hi"],
        ["hi"],
        ["hi", "hi"],
        ["Ä"],
        ["ä"],
        ["a", "b"],
        ["b", "a"],
        ["a"] * 5,
    ]
    doc_ids = rng.sample(range(-20, 900), len(texts))
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts, strict=True)
    ]
    return rows + edge_case_documents(1000)


@pytest.mark.usefixtures("quiet_and_busy_keys")
def test_components_and_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD_MEMBERS_PER_TASK", 25)
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(documents(spark, rows))
    assert collect_row_counts(join.components()) == Counter(
        plain.duplicate_groups(rows)
    )
    representatives = {row.representative for row in join.copies().collect()}
    expected = plain.similar_pairs(
        [row for row in set(rows) if row[0] in representatives]
    )
    assert collect_row_counts(join.pairs(), "left_id", "right_id") == Counter(expected)


def test_threshold_is_inclusive_and_rows_with_same_id_share_component(spark):
    rows = [(1, "a b"), (2, "a b c d"), (3, "c d e"), (4, "x y"), (2, "x y"), (5, "")]
    components_df = JaccardJoin(
        documents(spark, rows), percent=50, shingle_words=1
    ).components()
    expected = [(1, 2, 1), (2, 4, 1), (3, 3, 3), (4, 2, 1), (2, 2, 1), (5, 0, 5)]
    assert collect_row_counts(components_df) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
