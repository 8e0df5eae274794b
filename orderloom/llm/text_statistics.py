"""Language-agnostic document statistics that distinguish prose from markup, lists, all-caps text and repetition."""

import string

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import first_occurrence_mask, group_sums
from orderloom.llm.words import ALPHANUMERIC, NON_SPACE, RollingHash, WordBatch

# Byte classes whose relative frequencies are computed for each text.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "commas": b",;",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-:",
    "markup": b"<>[]{}|=/\\_",
    "symbols": b"#$%&*+@^`~",
    "controls": bytes(byte for byte in range(32) if chr(byte) not in string.whitespace),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "bare_symbols",
    "punctuated_words",
    "echoed_words",
    "repeated_words",
    "repeated_triples",
    "word_length",
    "byte_entropy",
    "log_words",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text, with zeros for null or empty text. Ratios are square-rooted."""
    words = WordBatch(texts, NON_SPACE)
    n_words = np.maximum(words.counts, 1)
    histogram = np.zeros((len(texts), 256))
    for row, (start, end) in enumerate(
        zip(words.text_edges[:-1], words.text_edges[1:] - 1, strict=True)
    ):
        histogram[row] = np.bincount(words.data[start:end], minlength=256) / max(
            end - start, 1
        )

    hashes = words.hashes()
    is_alnum = np.frombuffer(ALPHANUMERIC, bool)
    starts_with_alnum = is_alnum[words.data[words.starts]]
    ends_with_alnum = is_alnum[words.data[words.ends - 1]]
    equals_next_word, is_repeated_trigram = np.zeros((2, len(words)), bool)
    bigrams = words.run_starts(2)
    trigrams = words.run_starts(3)
    equals_next_word[bigrams] = hashes[bigrams] == hashes[bigrams + 1]
    is_repeated_trigram[trigrams] = ~first_occurrence_mask(
        RollingHash(hashes).sliding(3)[trigrams], words.text_of[trigrams]
    )
    word_flags = (
        words.sizes <= 3,
        words.sizes >= 16,
        ~starts_with_alnum & ~ends_with_alnum,
        starts_with_alnum & ~ends_with_alnum,
        equals_next_word,
        ~first_occurrence_mask(hashes, words.text_of),
        is_repeated_trigram,
    )
    ratios = [
        histogram[:, list(byte_class)].sum(axis=1)
        for byte_class in _BYTE_CLASSES.values()
    ]
    ratios += [group_sums(flags, words.edges) / n_words for flags in word_flags]
    word_length = np.log1p(group_sums(words.sizes, words.edges) / n_words)
    entropy = -(histogram * np.log2(np.where(histogram > 0, histogram, 1))).sum(axis=1)
    return np.column_stack(
        [*np.sqrt(ratios), word_length, entropy, np.log1p(words.counts)]
    ).astype(np.float32)
