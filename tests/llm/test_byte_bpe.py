import random
import struct
from collections import Counter

import pytest
import tiktoken

from bonusgrid.llm import byte_bpe
from tests.llm.corpora import documents, edge_case_documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b\x00",
    *"'sa1²é|ß中😀▁.€",
    *["  ", "\n\n", "'ll", "'S", " the", "ing", "2024", "e\u0301"],
    *["<unk>", "<|endoftext|>", "\ufffd"],
]


def make_ranked_encoding() -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_vocabulary())}
    return tiktoken.Encoding(
        "ranked",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture(scope="module")
def model() -> bytes:
    return byte_bpe.serialise_model(byte_bpe.read_vocabulary())


def in_two_steps(docs, model):
    return byte_bpe.decode(byte_bpe.encode(docs, model), model)


@pytest.mark.parametrize("round_trip", [in_two_steps, byte_bpe.round_trip])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, model, round_trip):
    rng = random.Random(5)
    encoding = make_ranked_encoding()
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5_000)
    ]
    tokens = [token.decode(errors="ignore") for token in byte_bpe.read_vocabulary()]
    rows = [*enumerate([*texts, "\n".join(tokens)]), *edge_case_documents(10_000)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = encoding.encode_ordinary(text or "")
        expected[
            doc_id,
            len(token_ids),
            pack_token_ids(token_ids),
            (text or "").encode(),
            "mine",
        ] += 1
    result_df = round_trip(documents(spark, rows), model)
    actual = result_df.select(
        "doc_id", "n_tokens", "tokens", "decoded", "size"
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_empty_input_returns_no_rows(spark, model):
    assert in_two_steps(documents(spark, []), model).collect() == []


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_vocabulary(str(tmp_path / "ranks"))
