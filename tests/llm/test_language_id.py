import random

import pytest

from bonusgrid.llm.language_id import identify_language, train_language_model
from tests.llm.corpora import documents, make_df, with_clashing_columns

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ak": ["ak", "it", "om"],
    "ru": ["да", "не", "ло"],
}


def generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (generate_text(rng, lang, rng.randrange(1, 20)), lang)
        for lang in list(SYLLABLES) * 60
    ]
    rows += [rows[0]] * 100 + [(None, "xx"), ("123", "yy"), ("kati", None)]
    return train_language_model(
        make_labelled_df(spark, rows), texts_per_language=40, landmarks=30
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(10)
    labels = list(SYLLABLES) * 20
    rows = [
        (i, generate_text(rng, lang, 3 if i else 30_000).upper())
        for i, lang in enumerate(labels)
    ]
    predictions = identify_language(documents(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == labels
    assert all(0.5 < row.score <= 1 and row.size == "mine" for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", "12 ?! ²😀", "." * 300_000 + " дало", "дало", "дало", "中"]
    predictions = identify_language(
        documents(spark, [(None, text) for text in texts]), model
    ).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in predictions[3:6]] == ["ru"] * 3
    assert predictions[6].lang_pred in SYLLABLES


def test_handles_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_language(documents(spark, [(1, "kati")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
