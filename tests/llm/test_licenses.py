import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.license_templates import TEMPLATES, LICENSE_TEXTS, LicenseTemplate
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    alphanumeric,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan

SEQUENCES = st.lists(st.text("abc", max_size=10), max_size=4)


@settings(deadline=None)
@given(SEQUENCES, st.text("abcd", max_size=16))
def test_matching_statistics_return_longest_matching_suffix_lengths(sequences, text):
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in sequence for sequence in sequences)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(sequences).matching_statistics(text)
    ] == expected


@settings(deadline=None)
@given(SEQUENCES, st.text("abcd", max_size=16), st.integers(1, 3))
def test_finds_all_maximal_matches(sequences, text, min_length):
    expected = [
        (sequence_index, text_start, sequence_start, length)
        for sequence_index, sequence in enumerate(sequences)
        for text_start in range(len(text))
        for sequence_start in range(len(sequence))
        for length in range(
            min_length, min(len(text) - text_start, len(sequence) - sequence_start) + 1
        )
        if text[text_start : text_start + length]
        == sequence[sequence_start : sequence_start + length]
        and f"<{text}"[text_start] != f"[{sequence}"[sequence_start]
        and f"{text}>"[text_start + length] != f"{sequence}]"[sequence_start + length]
    ]
    assert (
        sorted(SuffixAutomaton(sequences).maximal_matches(text, min_length)) == expected
    )


def get_non_verbatim_matches(row) -> list:
    return [match for match in row.licenses if not TEMPLATES[match.template].verbatim]


def test_distinguishes_similar_licenses_at_end_of_long_document(spark):
    filler = generate_text(random.Random(0), 30_000)
    rows = [
        (doc_id, f"{filler}\n# " + text.upper().replace("\n", "\n# "))
        for doc_id, (_, text, _) in enumerate(LICENSE_TEXTS)
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    for row, template in zip(scanned_df.collect(), LICENSE_TEXTS, strict=True):
        [match] = get_non_verbatim_matches(row)
        assert (match.label, match.coverage) == (template.label, 1)
        assert (match.start, match.end) == (len(alphanumeric(filler)), row.n_words)
    assert "Exchange" not in get_final_plan(scanned_df)


def test_detects_edited_and_concatenated_licenses(spark):
    mit = LICENSE_TEXTS[0].text
    isc = LICENSE_TEXTS[1].text
    # The company name is fictional.
    edited_mit = mit.replace(
        "the authors or copyright\nholders", "Example Widgets Ltd"
    ).replace("sublicense,", "")
    rows = scan_licenses(
        create_documents_df(spark, enumerate([edited_mit, mit + isc + mit, mit[:200]]))
    ).collect()
    assert [
        [match.label for match in get_non_verbatim_matches(row)] for row in rows
    ] == [["mit"], ["mit", "isc", "mit"], []]
    [match], num_words = get_non_verbatim_matches(rows[0]), len(alphanumeric(mit))
    assert len(match.template_spans) == 3 and match.coverage == pytest.approx(
        (num_words - 6) / num_words
    )


def test_chains_matches_only_in_order_and_within_max_gap(spark):
    texts = ["a b c x x f g h", "f g h a b c", "a b c x x x f g h", "a b c d c d e f"]
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)),
        [LicenseTemplate("own", "a b c d e f g h")],
        max_gap_words=2,
    )
    spans = [
        [list(map(tuple, match.template_spans)) for match in row.licenses]
        for row in scanned_df.collect()
    ]
    assert spans == [[[(0, 3), (5, 8)]], [], [], [[(0, 4), (4, 6)]]]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "...")])
