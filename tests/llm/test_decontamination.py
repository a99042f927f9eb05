import random
from collections import Counter

import pytest

from bonusgrid.llm import decontamination
from bonusgrid.llm.decontamination import drop_contaminated, find_contamination
from bonusgrid.operators import placement
from tests.comparison import collect_row_counts
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_df,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, items, "item_id long, text string"))


def outcome(spark, rows, items) -> Counter:
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert all(row.n_hit == len(row.hit_words) for row in results)
    return Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in results
    )


@pytest.mark.parametrize("benchmark_is_huge", [False, True])
def test_matches_brute_force_across_item_lengths(spark, monkeypatch, benchmark_is_huge):
    if benchmark_is_huge:
        monkeypatch.setattr(decontamination, "BITMAP_WORDS", 1)
        monkeypatch.setattr(placement, "BROADCAST_BYTES", -1)
    rng = random.Random(4)
    passages = [random_words(rng, length) for length in [*range(1, 17), 40, 90]]
    passages += [["a"] * 15, ["Ä", "ß"]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[17],
        (50, items[17][1]),
        (51, None),
        (52, "?!"),
        (None, "nameless item"),
    ]
    rows = [(-1, "A nameless item."), (-2, "ä ß")]
    for doc_id in range(200):
        excerpt = apply_random_edits(rng, rng.choice(passages), rng.randrange(3))[
            rng.randrange(2) :
        ]
        words = (
            random_words(rng, rng.randrange(3) * 100)
            + excerpt
            + rng.choice([[], *passages])
        )
        rows.append(
            (doc_id, rng.choice([" ", ", ", "_\n"]).join(words).replace("w1", "W1"))
        )
    rows += edge_case_documents(1000)
    assert outcome(spark, rows, items) == Counter(plain.contamination(rows, items))


def test_drops_rows_at_five_percent_overlap_and_keeps_clean_rows_with_same_id(spark):
    rows = [(1, "leak" + " x" * 19), (2, "leak" + " x" * 20), (1, "x")]
    rows += [(None, "leak"), (None, None)]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, "Leak!")]))
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        [rows[1], rows[2], rows[4]]
    )


def test_handles_empty_tables(spark):
    assert not outcome(spark, [], [(0, "item")])
    assert outcome(spark, [(1, "a b")], []) == Counter([(1, 2, (), (), False)])
