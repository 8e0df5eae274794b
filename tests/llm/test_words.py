import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from orderloom.llm import words as library
from orderloom.llm.frames import bounded_sample
from orderloom.llm.words import ALPHANUMERIC, NON_SPACE, RollingHash, WordBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    ascii_lower,
    create_documents_df,
    spaced,
)

TEXTS = st.lists(st.none() | st.text("ab \n\x0b\x00.é😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_batch_tokenization_matches_regex_reference(texts):
    for alphabet, tokenize in ((NON_SPACE, spaced), (ALPHANUMERIC, alphanumeric)):
        words, expected = WordBatch(pa.array(["sliced off", *texts])[1:], alphabet), [
            tokenize(text) for text in texts
        ]
        assert words.strings().to_pylist() == [
            token for tokens in expected for token in tokens
        ]
        assert list(words.phrases(words.edges[:-1], words.edges[1:])) == [
            " ".join(tokens).encode() for tokens in expected
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = WordBatch(pa.array(texts, pa.string()), NON_SPACE)
    starts = words.run_starts(ngram_size)
    rolling_hash = RollingHash(words.hashes())
    ngram_hashes = rolling_hash.sliding(ngram_size)[starts]
    ngrams = list(words.phrases(starts, starts + ngram_size))
    assert (
        len(set(ngram_hashes))
        == len(set(ngrams))
        == len(set(zip(ngram_hashes, ngrams)))
    )
    assert np.array_equal(
        ngram_hashes, rolling_hash.between(starts, starts + ngram_size)
    )


def test_long_word_hashes_depend_on_full_content_and_order():
    a, b = "a" * 8, "b" * 8
    long_words = [
        a + a + b,
        a + b + a,
        b + a + a,
        a * 500,
        a * 500 + "\x00",
        a * 499 + b,
    ]
    assert len(set(WordBatch(pa.array(long_words), NON_SPACE).hashes())) == len(
        long_words
    )


def test_column_functions_match_regex_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(300)))]
    text_col = col("text")
    lowercase_col = library.ascii_lower(text_col)
    actual_df = create_documents_df(spark, enumerate(texts)).select(
        library.split_on_whitespace(text_col),
        library.extract_alphanumeric_words(lowercase_col),
        coalesce(lowercase_col, lit("")),
    )
    assert list(map(tuple, actual_df.collect())) == [
        (spaced(t), alphanumeric(t), ascii_lower(t)) for t in texts
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sorted(
            bounded_sample(spark.range(0, 1000, 1, num_partitions), 1000, 100).collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second and 70 <= len(first) <= 100
