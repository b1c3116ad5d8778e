import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from edgeframe.llm import tokens
from edgeframe.llm.tokens import CachedWordEncoder, tokenize, resolve_tokenizer_path
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    get_reference_token_ids,
    generate_text,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [*"ab sS'.,-_1\n\t\r\x0b\x1f\x7f", "'re", "  "]
TEXT_FRAGMENTS += "\x85\xa0é×ΣİŊ\u0301\u0338\u2003\u3000中\U0001f600<"


@cache
def definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def encode_texts(encoder: CachedWordEncoder, texts: list[str]) -> list[list[int]]:
    sliced = pa.array(["before", *texts])[1:]
    return [unpack_token_ids(ids) for ids in encoder.encode(sliced, 7).to_pylist()]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 150_000)
    rng = random.Random(0)
    encoder = CachedWordEncoder(definition(name))
    assert encoder._encodes_by_word
    assert encode_texts(encoder, ["", ""]) == [[7], [7]]
    for _ in range(4):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(1500)
        ]
        texts += [generate_text(rng, 2000), *(text or "" for text in EDGE_CASE_TEXTS)]
        assert encode_texts(encoder, texts) == get_reference_token_ids(name, texts, 7)
    assert encode_texts(encoder, [""]) == [[7]]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(definition(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(random.Random(1), 200)
    assert encode_texts(CachedWordEncoder(tokenizer.to_str()), [text]) == [
        [*tokenizer.encode(text).ids, 7]
    ]


def test_invalid_utf8_does_not_fail_job(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'6120FF62' AS string) AS text")
    (row,) = tokenize(docs, resolve_tokenizer_path(BYTE_BPE), 7).collect()
    assert [unpack_token_ids(row.ids)] == get_reference_token_ids(
        BYTE_BPE, ["a \ufffdb"], 7
    )
