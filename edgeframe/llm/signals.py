"""Text quality signals that distinguish prose from menus, all-caps text, symbols and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeframe.llm.texts import get_bytes_and_offsets

# Each class gives one signal: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_SHORT_WORD_BYTES = 3

SIGNALS = [
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "vocabulary_growth",
    "commonest_word",
    "stuttered_words",
    "repeated_word_pairs",
    "repeated_lines",
]


def text_signals(texts: pa.Array) -> pa.ListArray:
    """Compute :data:`SIGNALS` over each full text. Values are finite, and zero for empty texts."""
    signals = _compute_byte_signals(texts) | _compute_word_signals(texts)
    text_idx, line_codes, _ = _flatten_and_encode(pc.split_pattern(texts, "\n"))
    signals["repeated_lines"] = _mean_per_text(
        _count_repeats(text_idx, line_codes, len(texts))[0], text_idx
    )
    values = np.column_stack([signals[name] for name in SIGNALS]).astype(np.float32)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(SIGNALS), values.ravel()
    )


def _compute_byte_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * 256, sizes)
    bins += data
    counts = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        name: counts[:, list(class_bytes)].sum(1) / np.maximum(sizes, 1)
        for name, class_bytes in _BYTE_CLASSES.items()
    }


def _compute_word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    text_idx, word_codes, lengths = _flatten_and_encode(
        pc.ascii_split_whitespace(texts)
    )
    n_words = np.bincount(text_idx, minlength=n)
    n_repeats, max_counts = _count_repeats(text_idx, word_codes, n)
    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    left = word_codes[bigram_ends - 1]
    right = word_codes[bigram_ends]
    bigrams = left * (word_codes.max(initial=0) + 1) + right
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(
            _mean_per_text(np.bincount(text_idx, lengths, n), text_idx)
        ),
        "short_words": _mean_per_text(
            np.bincount(text_idx, lengths <= _SHORT_WORD_BYTES, n), text_idx
        ),
        "vocabulary_growth": np.log1p(n_words - n_repeats)
        / np.log1p(np.maximum(n_words, 1)),
        "commonest_word": _mean_per_text(np.maximum(max_counts - 1, 0), text_idx),
        "stuttered_words": _mean_per_text(
            np.bincount(text_idx[bigram_ends], left == right, n), text_idx
        ),
        "repeated_word_pairs": _mean_per_text(
            _count_repeats(text_idx[bigram_ends], bigrams, n)[0], text_idx
        ),
    }


def _flatten_and_encode(
    lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent list index, dictionary code and byte length of each non-empty string."""
    values = lists.flatten()
    lengths = pc.binary_length(values).to_numpy()
    codes = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    non_empty = lengths > 0
    return (
        lists.value_parent_indices().to_numpy()[non_empty],
        codes[non_empty],
        lengths[non_empty],
    )


def _count_repeats(
    text_idx: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate codes and the count of its most frequent code."""
    base = codes.max(initial=0) + 1
    keys, counts = np.unique(text_idx * base + codes, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys // base, counts)
    return np.bincount(keys // base, counts - 1, n_texts), max_counts


def _mean_per_text(totals: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.bincount(text_idx, minlength=len(totals)), 1)
