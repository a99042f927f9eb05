"""All conversations here are made up for the tests."""

import json
import random

import pytest
from pyspark.sql.functions import array_repeat, col, lit, struct

from bonusgrid.llm.chat_layouts import Turn, normalise_turns, find_unknown_layouts
from bonusgrid.llm.chat_template import (
    format_chats,
    collect_turns,
    extract_loss_text,
    parse_turns,
)
from tests.llm.corpora import make_df, with_clashing_columns

EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"content": "q", "role": "user"},
    {"role": "assistant", "content": "a", "rating": 1},
]
POSTS = [
    {"author": {"role": role}, "content": {"text": text}} for role, text in EXCHANGE
]
SHAREGPT_MESSAGES = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
RECORDS = [
    (
        {"messages": MESSAGES, "meta": {"prompt": "x", "odd: <name`>": [1]}},
        "messages",
        EXCHANGE,
    ),
    (
        {"system": "s", "conversations": SHAREGPT_MESSAGES},
        "speakers",
        [("system", "s"), *EXCHANGE],
    ),
    ({"thread": {"posts": POSTS}}, "thread", EXCHANGE),
    ({"instruction": "q", "input": "", "output": "a"}, "instruction", EXCHANGE),
    (
        {"output": "a", "input": "r", "instruction": "q"},
        "instruction",
        [("user", "q\n\nr"), ("assistant", "a")],
    ),
    ({"prompt": "q", "completion": "a"}, "completion", EXCHANGE),
    ({"prompt": "q", "response": None}, "response", [("user", "q"), ("assistant", "")]),
    ({"question": "q", "answer": 4}, "question", [("user", "q"), ("assistant", "4")]),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    ({"prompt": "q", "completion": "a", "response": "b"}, None, None),
    ({"log": [{"by": {"name": "q"}}]}, None, None),
    ({"messages": []}, None, None),
]


def pairs(turns):
    return turns and list(map(tuple, turns))


def test_detects_each_layout_regardless_of_extra_fields(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        "{broken",
        "[1]",
    ]
    records_df = with_clashing_columns(
        make_df(spark, [(text,) for text in texts], "record string")
    )
    actual = [
        (row.layout, pairs(row.turns)) for row in normalise_turns(records_df).collect()
    ]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 4
    )
    report = {
        tuple(paths or ()): count
        for paths, count in find_unknown_layouts(records_df).collect()
    }
    assert report["log", "log[].by", "log[].by.name"] == 1


def test_rejects_layouts_with_identical_paths(spark):
    layouts = {name: [Turn(name, ("text",))] for name in ("user", "assistant")}
    with pytest.raises(ValueError, match="told apart"):
        normalise_turns(make_df(spark, [], "record string"), layouts=layouts)


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(make_df(spark, rows, schema))


def test_renders_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "ü")]
    (chat,) = format_chats(collect_turns(make_turns_df(spark, rows))).collect()
    assert chat.formatted == (
        "<|im_start|>user\nü<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    ((start, length),) = chat.loss_spans
    assert chat.formatted.encode()[start : start + length].decode() == "é<\\|im_end|>"


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(7)
    fragments = [*"<|\\\n\r😀", "$1", "<|im_end|>", "<|im_start|>assistant\n", "<\\|"]
    roles = ["user", "assistant", "assistant", "a b+%\n<|im_end|>", ""]

    def generate_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [[generate_turn() for _ in range(rng.randrange(1, 6))] for _ in range(300)]
    chats.append(
        [
            ("assistant", "<" + "\\" * 200_000 + "|"),
            *(generate_turn() for _ in range(2_000)),
        ]
    )
    rows = [
        (conv_id, pos, *turn)
        for conv_id, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    formatted = col("formatted")
    parsed_df = format_chats(
        with_clashing_columns(collect_turns(make_turns_df(spark, rows)))
    ).select(
        "conv_id",
        formatted,
        parse_turns(formatted),
        extract_loss_text(formatted, col("loss_spans")),
    )
    for conv_id, text, turns, loss_text in parsed_df.collect():
        assert pairs(turns) == chats[conv_id]
        assert loss_text == "".join(
            content for role, content in chats[conv_id] if role == "assistant"
        )
        assert text.count("<|") == 2 * len(turns)


def test_loss_span_offsets_are_correct_across_turn_counts(spark):
    turn_counts = [*range(35), 100_000]
    turn = struct(lit("assistant").alias("role"), lit("é").alias("text"))
    chats_df = make_df(spark, [(count,) for count in turn_counts], "n int")
    header_bytes = len("<|im_start|>assistant\n")
    turn_bytes = len("<|im_start|>assistant\n..<|im_end|>\n")
    formatted_df = format_chats(
        chats_df.withColumn("turns", array_repeat(turn, col("n")))
    )
    for count, offsets in formatted_df.select("n", "loss_spans.start").collect():
        assert offsets == list(range(header_bytes, count * turn_bytes, turn_bytes))


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    chats = collect_turns(
        make_turns_df(spark, [*rows, (None, 0, "user", "c")])
    ).collect()
    assert {chat.conv_id: pairs(chat.turns) for chat in chats} == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
        None: [("user", "c")],
    }


def test_null_turns_return_nulls_and_empty_input_returns_no_rows(spark):
    null_chat = format_chats(
        normalise_turns(make_df(spark, [(None,)], "record string"))
    ).first()
    assert (null_chat.formatted, null_chat.loss_spans) == (None, None)
    assert format_chats(collect_turns(make_turns_df(spark, []))).isEmpty()
