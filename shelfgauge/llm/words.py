"""Vectorized word tokenization of Arrow text arrays, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgauge.llm import arrays

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``content`` holds the texts, each followed by one space, at ``byte_offsets``. Word ``i`` is
    ``content[starts[i]:ends[i]]``, and ``offsets`` holds the index of each text's first word.
    """

    content: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, treating nulls as empty strings."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        content, byte_offsets = arrays.flatten_strings(padded)
        in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            content, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        u64_view = np.ndarray(len(self.content), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        pos = np.repeat(self.starts, n_chunks) + 8 * arrays.concat_ranges(0, n_chunks)
        chunks = (
            u64_view[pos]
            & _PREFIX_BYTE_MASKS[np.minimum(np.repeat(self.ends, n_chunks) - pos, 8)]
        )
        return arrays.hash_pairs(
            arrays.hash_sequences(arrays.mix64(chunks), n_chunks), lengths
        )
