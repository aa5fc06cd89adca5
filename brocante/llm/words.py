"""Vectorized word and character tokenization of text batches into flat arrays.

Words are identified by a 64-bit hash of their bytes, so the collision probability for any two
given words is 2**-64.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brocante.llm.arrays import (
    sizes_to_row_indices,
    concat_ranges,
    hash_rows,
    hash_int64,
    sizes_to_offsets,
)

_SPACE = ord(" ")
_CASE_AND_WHITESPACE_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's start offset in ``data`` and byte length, and the word ``counts`` per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace and lowercase ASCII letters."""
        return cls._split(texts, _CASE_AND_WHITESPACE_TABLE)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Split into case-folded runs of Unicode letters and digits."""
        lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls._split(
            pc.replace_substring_regex(lowered, _NON_ASCII_SYMBOL_PATTERN, " "),
            _PUNCTUATION_TO_SPACE_TABLE,
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> Words:
        # Trailing padding makes it safe to read eight bytes from the start of any word.
        joined = b" ".join([b"", *encode_utf8(texts), b" " * 8]).translate(translation)
        data = np.frombuffer(joined, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE)) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            starts,
            ends - starts,
            np.diff(starts.searchsorted(text_ends), prepend=0),
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks."""
        hashes = hash_int64(self._piece(self.starts, self.lengths) + self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._piece(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            hash_int64(chunk_hashes - offsets), sizes_to_offsets(extra_chunks)
        )
        return hashes

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word, up to a maximum of eight."""
        return self._piece(self.starts, np.minimum(self.lengths, prefix_length))

    def _piece(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return hash_int64(int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``width``-word shingle. Shorter non-empty texts yield one shingle."""
    padded_sizes = np.maximum(counts, width)
    padded = np.zeros(padded_sizes.sum() + width, np.int64)
    padded[concat_ranges(sizes_to_offsets(padded_sizes), counts)] = hashes
    window_hashes = hash_rows(
        *[padded[offset : offset - width] for offset in range(width)]
    )
    sizes = np.where(counts > 0, padded_sizes - width + 1, 0)
    return (
        sizes_to_row_indices(sizes),
        window_hashes[concat_ranges(sizes_to_offsets(padded_sizes), sizes)],
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def encode_characters(
    texts: pa.Array, encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and encoded value of each character, padding every text with a space on both sides."""
    joined = "".join(f" {text} " for text in texts.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return (
        sizes_to_row_indices(pc.utf8_length(texts).to_numpy() + 2),
        lookup[code_points],
    )
