"""The insults and their obfuscated variants are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from bonusgrid.llm.deobfuscation import Deobfuscator
from bonusgrid.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparison import collect_row_counts
from tests.llm.corpora import documents, make_df, edge_case_documents

BENIGN_WORDS = (
    "you are a good friend and we will see all the little people soon i think".split()
)
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "1 0 5 e r": "loser",
    "looooserrr": "loser",
    "w0rth1e$$$$": "worthless",
    "st*pid": "stupid",
}


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, label_rows = random.Random(11), [], []
    for doc_id in range(400):
        words = rng.choices(BENIGN_WORDS, k=12) + [rng.choice(INSULTS)] * (
            doc_id % 4 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        label_rows.append((doc_id, int(doc_id % 4 == 0)))
    rows += [rows[0], (None, "good"), (500, None), (501, "")]
    label_rows += [label_rows[0], (4, 0), (1, None), (None, 1), (500, 0), (999, 1)]
    return train_toxicity(documents(spark, rows), labels(spark, label_rows))


def test_deobfuscator_restores_words_and_preserves_plain_text(model):
    deobfuscator = Deobfuscator(model.surprise)
    restored = deobfuscator(
        pa.array([f"you {variant}, friend" for variant in OBFUSCATIONS])
    )
    assert restored.to_pylist() == [
        f"you {word}, friend" for word in OBFUSCATIONS.values()
    ]
    plain = ["all good! see you in 2024...", "i think a friend\nis é", ""]
    assert deobfuscator(pa.array([*plain, "gooood", None])).to_pylist() == [
        *plain,
        "good",
        "",
    ]


def test_insults_split_by_repeated_separators_are_restored_and_detected(spark, model):
    # These obfuscations are synthetic.
    cases = {
        "s. t. u. p. i. d": "stupid",
        "i  d  i  o  t": "idiot",
        "1 - 0 - 5 - e - r": "loser",
        "s  t u   p  i d": "stupid",
        "l..o.s...e..r": "loser",
        ("_" * 40).join("idiot"): "idiot",
    }
    texts = [f"you {variant}, friend" for variant in cases]
    restored = Deobfuscator(model.surprise)(pa.array(texts))
    assert restored.to_pylist() == [f"you {word}, friend" for word in cases.values()]
    assert drop_toxic(documents(spark, list(enumerate(texts))), model).isEmpty()


def test_word_boundaries_masked_vowels_and_double_letters_are_not_dropped(model):
    deobfuscator = Deobfuscator(model.surprise)
    # These obfuscations are synthetic.
    cases = {"y o u  i d i o t": "you  idiot", "a   l o s e r": "a   loser"}
    assert deobfuscator(pa.array(list(cases))).to_pylist() == list(cases.values())
    assert len(deobfuscator.decode("g**d")) == 4
    plain = ["a looser friend", "i... a friend", "see  you -- soon", "a. ", " b. ", "c"]
    assert deobfuscator(pa.array(plain)).to_pylist() == plain


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    rows = [
        (n, "you are good " * 5_000 + variant) for n, variant in enumerate(OBFUSCATIONS)
    ]
    scored = (
        score_toxicity(documents(spark, rows), model)
        .select("score", "predicted")
        .collect()
    )
    assert all(0.9 < row.score <= 1 and row.predicted == 1 for row in scored)


def test_drop_toxic_keeps_clean_and_edge_case_rows_with_all_columns(spark, model):
    clean = [(1, "we will see you soon"), *edge_case_documents(10)]
    docs = documents(spark, [*clean, (1, "you idiot"), (None, "l0ser")])
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert collect_row_counts(filtered, "doc_id", "text", "score") == Counter(
        (*row, "mine") for row in clean
    )
    assert score_toxicity(documents(spark, [(1, None)]), model).first().score < 0.05


def test_common_word_sharing_a_prefix_with_insults_is_not_flagged(spark):
    rng, rows, label_rows = random.Random(13), [], []
    for doc_id in range(400):
        toxic = doc_id % 4 == 0
        insult = "scum" + "".join(rng.sample("bdgklnrt", 3))
        words = (
            rng.choices(BENIGN_WORDS, k=12)
            + [insult] * toxic
            + ["scumble"] * (doc_id % 20 == 1)
        )
        rows.append((doc_id, " ".join(words)))
        label_rows.append((doc_id, int(toxic)))
    model = train_toxicity(documents(spark, rows), labels(spark, label_rows))
    unseen = documents(spark, [(1, "we scumble"), (2, "you scumface")])
    scored = score_toxicity(unseen, model)
    assert collect_row_counts(scored, "doc_id", "predicted") == Counter(
        [(1, 0), (2, 1)]
    )


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    empty_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert (
        score_toxicity(documents(spark, [(1, "1diot")]), empty_model).first().predicted
        == 0
    )


def test_training_without_toxic_labels_yields_no_cues(spark):
    docs = documents(spark, [(1, "you are good"), (2, None)])
    model = train_toxicity(docs, labels(spark, [(1, 0), (2, 0)]))
    assert not model.lexicon.cues.size and drop_toxic(docs, model).count() == 2
