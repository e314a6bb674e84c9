"""Split texts into passages and compute a vector of surface features for each passage."""

import string

import numpy as np
import pyarrow as pa

from shelfgauge.llm import arrays
from shelfgauge.llm.words import Words

# Byte-level character classes. Class 0 covers unlisted ASCII; the last class covers non-ASCII bytes.
_CHAR_CLASSES = (
    " ",
    "\t\n\v\f\r",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_SPACE_CLASS = 1
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 48

N_FEATURES = _N_CHAR_CLASSES**2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


def _build_char_class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[0x80:] = _N_CHAR_CLASSES - 1
    for class_id, chars in enumerate(_CHAR_CLASSES, start=1):
        table[list(chars.encode())] = class_id
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def passage_features(texts: pa.Array, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``max_words`` words; a text without words
    yields one empty passage. The features are the relative frequencies of character-class bigrams,
    word lengths and hashed words, three repetition metrics, and the passage length.
    """
    words = Words.of(texts)
    n_passages = np.maximum(1, -(-words.counts // max_words))
    text_idx = np.repeat(np.arange(len(texts)), n_passages)
    pos = arrays.concat_ranges(0, n_passages)
    word_offsets = (
        words.offsets[text_idx] + pos * words.counts[text_idx] // n_passages[text_idx]
    )
    byte_offsets = words.byte_offsets[text_idx]
    byte_offsets[pos > 0] = words.starts[word_offsets[pos > 0]]
    n_words = np.diff(word_offsets, append=len(words.starts))
    n_bytes = np.diff(byte_offsets, append=len(words.content))

    classes = _CHAR_CLASS_TABLE[words.content]
    class_bigrams = np.insert(classes, 0, _SPACE_CLASS)[:-1] * _N_CHAR_CLASSES + classes
    length_bins = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    hashes = words.hashes()
    prev_hashes = np.where(
        arrays.concat_ranges(0, n_words) > 0, np.roll(hashes, 1), np.uint64(0)
    )
    features = [
        _category_fractions(class_bigrams, _N_CHAR_CLASSES**2, n_bytes),
        _category_fractions(length_bins, _MAX_WORD_LENGTH, n_words),
        _category_fractions(
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64), _WORD_BUCKETS, n_words
        ),
        _category_fractions(hashes == prev_hashes, 2, n_words)[:, 1],
        _duplicate_fraction(hashes, n_words),
        _duplicate_fraction(arrays.hash_pairs(prev_hashes, hashes), n_words),
        n_words / max_words,
    ]
    return np.sqrt(np.column_stack(features)), n_passages


def _category_fractions(
    categories: np.ndarray, n_categories: int, counts: np.ndarray
) -> np.ndarray:
    """Return the fraction of each category within consecutive groups of ``counts`` items."""
    bins = np.repeat(np.arange(len(counts)) * n_categories, counts) + categories
    histograms = np.bincount(bins, minlength=len(counts) * n_categories).reshape(
        -1, n_categories
    )
    return histograms / np.maximum(counts, 1)[:, None]


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of hashes that duplicate an earlier one within each consecutive group."""
    group_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((group_ids << np.uint64(32)) | (hashes >> np.uint64(32)))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[1:] = keys[1:] == keys[:-1]
    return _category_fractions(is_duplicate, 2, counts)[:, 1]
