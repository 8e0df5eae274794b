"""Word-splitting rules and vectorized word operations on text batches, avoiding a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    octet_length,
    replace,
    split,
    translate,
    when,
)

from orderloom.llm.arrays import (
    group_offsets,
    to_binary_array,
    group_indices,
    concat_ranges,
    mix64,
)

# Lookup tables that flag word bytes: anything but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def split_on_whitespace(text: Column) -> Column:
    """Split text into an array of words as defined by :data:`NON_SPACE`."""
    # Splitting on a literal space uses Java's fast path, whereas a regex character class does not.
    for char in string.whitespace.replace(" ", ""):
        text = replace(text, lit(char), lit(" "))
    return array_remove(split(coalesce(text, lit("")), " "), "")


def extract_alphanumeric_words(text: Column) -> Column:
    """Split text into an array of words as defined by :data:`ALPHANUMERIC`."""
    return array_remove(split(coalesce(text, lit("")), r"[\P{Alnum}&&\p{ASCII}]"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    ``data`` holds the UTF-8 bytes of each text followed by a newline, and ``text_edges`` holds the texts' byte offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``edges[t]`` to ``edges[t + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        lines = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.text_edges = group_offsets(pc.binary_length(lines).to_numpy())
        self.content = (
            lines.buffers()[2].to_pybytes()[: self.text_edges[-1]]
            if len(texts)
            else b""
        )
        self.data = np.frombuffer(self.content, np.uint8)
        self.in_word = np.frombuffer(self.content.translate(alphabet), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.sizes = self.ends - self.starts
        self.edges = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.edges)
        self.text_of = group_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return to_binary_array(self.data[self.in_word], self.sizes, pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data), "<u8", self.content + bytes(8), strides=(1,)
        )
        hash_sums = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        long_word_idx = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[word_idx] - offsets, 8)]
        )
        np.add.at(hash_sums, word_idx, mix64(mix64(tails) + offsets.view(np.uint64)))
        return hash_sums + self.sizes.view(np.uint64) * _HASH_BASE

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(self.edges[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, start: np.ndarray, end: np.ndarray) -> map:
        """Return the words in each range ``[start, end)``, joined by single spaces, as UTF-8 bytes."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        joined = self.data[keep_mask]
        offsets = group_offsets(self.sizes + 1)
        joined[offsets[1:] - 1] = ord(" ")
        start_offsets = offsets[start]
        slices = map(
            slice,
            memoryview(start_offsets),
            memoryview(np.maximum(offsets[end] - 1, start_offsets)),
        )
        return map(joined.tobytes().__getitem__, slices)


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any range of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((self._sums[end] - self._sums[start]) * self._inverses[start])

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` words across the batch."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return mix64(window_sums * self._inverses[: len(window_sums)])
