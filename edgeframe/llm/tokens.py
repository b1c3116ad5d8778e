"""Tokenization of whole texts using a tokenizer file from the ``tokenizers`` library.

About 90% of words repeat a recent word, and a BPE tokenizer that pre-tokenizes text into words
encodes each one independently of its context. Texts are therefore split at word boundaries, only
words missing from the executor's cache are passed to the library, and the token IDs are assembled
with array operations.
"""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgeframe.llm.texts import from_bytes_and_offsets, map_texts, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_MAX_REMEMBERED_BYTES = 48 * 1024 * 1024
# Represents a word's leading space in byte-level vocabularies.
_SPACE_MARK = "Ġ"
# Covers every kind of split point. If splitting changes its token IDs, texts are encoded unsplit.
_PROBE = "In the U.S. it's  one of the 12 345 x-rays (a.k.a. e_mail),\nself.Név\n\nEnd.\n x1 \t!"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_size(path: str) -> int:
    """Return the tokenizer's largest token ID plus one."""
    return max(Tokenizer.from_file(path).get_vocab().values()) + 1


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Tokenize each row's text and return ``(doc_id, ids)``, preserving row order.

    ``ids`` holds the token IDs followed by ``end_id``, packed as ``ID_TYPE``. Null text is treated
    as empty, and invalid UTF-8 is replaced with U+FFFD. No other special tokens are added, and
    special token strings in the input are encoded as ordinary text. The file at ``path`` is read on
    the driver and broadcast, so executors do not need a local copy.
    """
    encode = shared_encoder(docs.sparkSession, path, end_id)
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(texts, encode, "ids binary")


def shared_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Broadcast the tokenizer and return the batch encoding function used by :func:`tokenize`."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values, so storing the encoder here keeps its cache across tasks.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachedWordEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, end_id)

    return encode


def count_token_ids(ids: str | Column) -> Column:
    """Count the token IDs in each value of a binary column."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")


class CachedWordEncoder:
    """A tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as a binary value holding its token IDs followed by ``end_id``."""
        if self._encodes_by_word:
            words, word_offsets = _pretokenize(texts)
            words = words.dictionary_encode()
            id_lists = self._ids_of(words.dictionary).take(words.indices)
        else:
            id_lists = self._encode_each(texts.to_pylist())
            word_offsets = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[word_offsets]
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return from_bytes_and_offsets(
            ids, (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize, pa.binary()
        )

    @cached_property
    def _encodes_by_word(self) -> bool:
        words, _ = _pretokenize(pa.array([_PROBE]))
        return (
            self._encode_each(words.to_pylist()).values
            == self._encode_each([_PROBE]).values
        )

    @cached_property
    def _word_marks(self) -> tuple[np.ndarray, bool]:
        """A mask of word-boundary token IDs, and whether they mark word ends rather than starts."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(_SPACE_MARK)
            )
        return is_boundary, bool(suffix)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._words, words)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(miss_indices), r"^ \pL+$")
        )
        alpha_indices = miss_indices[is_alpha]
        other_indices = miss_indices[~is_alpha]
        encoded = []
        for indices, encode in (
            (alpha_indices, self._encode_joined),
            (other_indices, self._encode_each),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch = words.take(indices[start : start + _WORDS_PER_CALL])
                encoded.append(encode(batch.to_pylist()))
        unordered_ids = pa.concat_arrays(
            [self._ids.filter(matches.is_valid()), *encoded]
        )
        ids = unordered_ids.take(
            np.argsort(np.concatenate([hit_indices, alpha_indices, other_indices]))
        )

        # Reset a full cache to the current words so that it adapts to the corpus.
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        else:
            self._words = pa.concat_arrays(
                [self._words, words.take(alpha_indices), words.take(other_indices)]
            )
            self._ids = pa.concat_arrays([self._ids, *encoded])
        return ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _encode_joined(self, words: list[str]) -> pa.ListArray:
        """Encode space-prefixed alphabetic words as one string, which halves the encoding time."""
        ids = self._encode_each(["".join(words)]).values
        is_boundary, marks_word_ends = self._word_marks
        boundaries = np.flatnonzero(is_boundary[ids.to_numpy()])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if marks_word_ends
            else np.append(boundaries, len(ids))
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them.

    Splits occur between an ASCII letter and a following ASCII non-letter, and before a space or
    line feed whose next character in the same text is known not to be whitespace.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    # UTF-8 lead bytes 0xC3 to 0xE0 cover U+00C0 to U+0FFF, a range with no whitespace.
    is_non_space = (data > 0x20) & (data < 0x7F) | (data >= 0xC3) & (data <= 0xE0)
    is_non_space[offsets[offsets < len(data)]] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[:-2] |= (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_non_space[1:]
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return from_bytes_and_offsets(data, split_offsets, pa.string()), np.searchsorted(
        split_offsets, offsets
    )
