import random

import pytest

from orderloom.llm.substrings import (
    mark_duplicate_substrings,
    remove_duplicate_substrings,
)
from tests.llm.brute_force import deduplicate_passages
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    spaced,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, rows, min_words):
    actual = []
    for doc_id, text, duplicates in mark_duplicate_substrings(
        create_documents_df(spark, rows), min_words
    ).collect():
        words, removed_positions = spaced(text), {
            pos for start, end in duplicates.spans for pos in range(start, end)
        }
        assert (duplicates.n_words, duplicates.n_removed) == (
            len(words),
            len(removed_positions),
        )
        assert spaced(duplicates.kept_text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert all(
            span.end < next_span.start
            for span, next_span in zip(duplicates.spans, duplicates.spans[1:])
        )
        assert removed_positions or duplicates.kept_text == text
        actual.append((doc_id, text, spaced(duplicates.kept_text)))
    assert_same_rows(
        actual,
        [
            (*row, retained_words)
            for row, retained_words in zip(
                rows, deduplicate_passages(rows, min_words), strict=True
            )
        ],
    )


@pytest.mark.parametrize(
    ("length", "vocabulary"), [(1, range(3000)), (5, range(5)), (12, range(2))]
)
def test_handles_small_vocabularies_with_high_frequency_anchors(
    spark, length, vocabulary
):
    rng = random.Random(length)
    texts = [
        " ".join(map(str, rng.choices(vocabulary, k=rng.randint(0, 80))))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [(rng.choice([None, *range(-40, 40)]), text) for text in texts], length
    )


def test_handles_duplicates_edits_shared_passages_and_periodic_texts(spark):
    rng = random.Random(0)
    source_words = generate_text(rng, 400).split()
    long_text = generate_text(rng, 20_000)

    def make_text_with_excerpt(start, length):
        return " ".join(
            [
                generate_text(rng, rng.randint(0, 30)),
                *source_words[start : start + length],
                generate_text(rng, 9),
            ]
        )

    texts = [
        make_text_with_excerpt(rng.randrange(300), rng.choice([25, 49, 50, 51, 90]))
        for _ in range(80)
    ]
    texts += [
        " ".join(word if rng.random() > 0.015 else "edit" for word in source_words)
        for _ in range(20)
    ]
    texts += [
        long_text,
        f"Before {long_text.replace(' ', chr(9))} after",
        long_text.upper(),
    ]
    texts += [
        "la " * 49,
        "la " * 60,
        "so " + "la " * 3000,
        "la di " * 200,
        "di la " * 40 + "so " + "di la " * 40,
    ]
    texts += [f"{generate_text(rng, 60)} " * 3]
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    assert_matches_brute_force(
        spark, [*rows, *rows[70:90], (None, long_text), (100, long_text[:2000])], 50
    )


def test_removal_preserves_whitespace_and_other_columns(spark):
    texts = [
        "a b c",
        "x\n\ny a\tb c  z ",
        "a b c\nlast",
        " first\na b c\n",
        " a b c ",
        "A b c",
        "",
        None,
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(create_documents_df(spark, enumerate(texts))),
        min_words=3,
    )
    expected = [
        (0, "a b c"),
        (1, "x\n\ny z "),
        (2, "last"),
        (3, " first"),
        (5, "A b c"),
        (6, ""),
        (7, None),
    ]
    assert_same_rows(
        deduplicated_df, [(*row, *CONFLICTING_COLUMNS) for row in expected]
    )
