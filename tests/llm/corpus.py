"""Small test corpora. All texts are synthetic."""

import random
import re

import numpy as np
from tokenizers import Tokenizer

from edgeframe.llm.tokens import resolve_tokenizer_path
from edgeframe.plans.checkpoints import materialize
from edgeframe.sources.tables import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_SYLLABLES = "an be cho di el fa gu hé in jo ka lu mo nä or pi".split()
_STOP_WORDS = "the of and to a in is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "no\xa0break\u2003spaces \u3000here \x85now \x1c",
    "ÉCOLE École İ ΣΟΦΟΣ e\u0301 \u0301x 中文 \U0001f600 \ufeff \x00 end",
    "it's we'll 'quoted' <|endoftext|> a</w> b\n\n\nc \n d   e\r\nF.",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    words, is_sentence_start = [], True
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudo_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 6, 4])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def make_document_rows(texts, sources=("web",)) -> list[tuple]:
    """Build ``DOCUMENT_SCHEMA`` rows with ids starting at 0 and sources assigned round-robin."""
    return [
        (i, text, "en", sources[i % len(sources)], None if text is None else len(text))
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with unusual and very long texts, nulls, duplicate rows and ids, and extreme ids."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 70_000),
        *(generate_text(rng, rng.randint(5, 900)) for _ in range(40)),
    ]
    rows = make_document_rows(texts, ("web", "books", None, "web", ""))
    return [
        *rows,
        rows[20],
        (21, generate_text(rng, 50), None, "web", None),
        (None, generate_text(rng, 60), "en", "web", 1),
        (None, rows[22][1], "en", "books", 1),
        (None, None, None, None, None),
        (-(2**63), generate_text(rng, 30), "de", "web", 0),
        (2**63 - 1, rows[23][1], "de", "\U0001f600", 0),
    ]


def create_parquet_df(spark, rows, schema: str):
    """Create a Parquet-backed DataFrame, as constant folding of literal tables can hide plan bugs."""
    return materialize(literal_table(spark, rows, schema))


def documents(spark, rows):
    return create_parquet_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal names, plus an unhashable map column."""
    column_names = "key row size score keep ids length start offset bucket first group n_copies".split()
    column_exprs = [
        f"'{name}' AS `{name}`"
        for name in [*column_names, "a.b", "print", "origin", "secrets"]
    ]
    return df.selectExpr("*", *column_exprs, "map(1, 2) AS signals")


def get_reference_token_ids(name: str, texts, eos_token_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer library and append ``eos_token_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_token_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def create_embedding_df(spark, rows):
    """Create a ``(vec_id, embedding)`` DataFrame with double-precision embeddings."""
    embedding_rows = [
        (i, None if vector is None else list(vector)) for i, vector in rows
    ]
    return create_parquet_df(
        spark, embedding_rows, "vec_id long, embedding array<double>"
    )


def make_invalid_vectors(first_id: int, dims: int) -> list[tuple]:
    padding = [1.0] * (dims - 1)
    vectors = [
        None,
        [],
        [0.0] * dims,
        [None, *padding],
        [np.nan, *padding],
        [-np.inf, *padding],
    ]
    return list(enumerate(vectors, first_id))


def compute_cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
