import random
from collections import Counter

import pytest

from bonusgrid.llm.repeats import remove_repeats
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)


def outcome(spark, rows, **options) -> Counter:
    def validate_and_normalise(row):
        removed_positions = tuple(
            pos for span in row.repeats for pos in range(span.start, span.stop)
        )
        assert len(removed_positions) == row.n_removed
        assert all(
            a.stop < b.start for a, b in zip(row.repeats, row.repeats[1:], strict=False)
        )
        return (
            row.doc_id,
            row.n_words,
            removed_positions,
            " ".join(plain.split_on_whitespace(row.text)),
        )

    return Counter(
        map(
            validate_and_normalise,
            remove_repeats(documents(spark, rows), **options).collect(),
        )
    )


@pytest.mark.usefixtures("quiet_and_busy_keys")
def test_matches_brute_force_on_edited_passages_and_edge_cases(spark):
    rng = random.Random(1)
    passages = [random_words(rng, length) for length in (10, 19, 20, 21, 60, 700)] + [
        ["a", "b"] * 40
    ]
    rows = []
    for doc_id in rng.sample(range(-50, 500), 150):
        passages.append(apply_random_edits(rng, rng.choice(passages), rng.randrange(3)))
        words = (
            random_words(rng, rng.randrange(30))
            + passages[-1]
            + rng.choice([[], *passages])
        )
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += edge_case_documents(1000)
    assert outcome(spark, rows) == Counter(plain.remove_repeated_spans(rows))


@pytest.mark.parametrize(("window", "anchor"), [(9, 2), (4, 4)])
def test_matches_brute_force_when_anchors_occur_in_many_contexts(spark, window, anchor):
    rng = random.Random(2)
    rows = [
        (i, " ".join(random_words(rng, rng.randrange(80), vocabulary=3)))
        for i in range(60)
    ]
    expected = Counter(plain.remove_repeated_spans(rows, window))
    assert outcome(spark, rows, window=window, anchor=anchor) == expected


def test_preserves_remaining_whitespace_and_breaks_ties_for_duplicate_ids(spark):
    rows = [(1, "a b c"), (2, "x\n\na b  c\ty"), (3, None), (4, "p q r"), (4, "p q r ")]
    result = remove_repeats(documents(spark, rows), window=3, anchor=2).collect()
    texts = {row.doc_id: row.text for row in result if row.doc_id < 4}
    assert texts == {1: "a b c", 2: "x\n\n\ty", 3: None}
    assert sorted(row.n_removed for row in result if row.doc_id == 4) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert not outcome(spark, [])
