import random

import pytest

from orderloom.llm.decontamination import drop_contaminated, mark_contamination
from orderloom.tables import create_local_dataframe
from tests.llm.brute_force import find_ngram_overlaps
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    alphanumeric,
    create_documents_df,
    make_edge_case_rows,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize("length", [2, 10])
def test_overlaps_match_brute_force_with_auto_broadcast_disabled(spark, length):
    rng = random.Random(length)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "É"]) + rng.choice([" ", ", ", "_"])
            for _ in range(num_words)
        )

    benchmark_rows = [(i // 2, make_text(rng.randint(7, 14))) for i in range(16)]
    benchmark_rows += [(20, "one"), (21, "İk οδοσ"), (22, "İk ΟΔΟΣ")]
    benchmark_rows += [
        (None, "d"),
        (23, None),
        (24, "..."),
        benchmark_rows[0],
        (100, benchmark_rows[0][1]),
    ]
    rows = [
        *((rng.randrange(100), make_text(rng.randint(0, 50))) for _ in range(150)),
        (200, make_text(20_000)),
    ]
    rows += [*rows[:20], *make_edge_case_rows(300)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked_df = mark_contamination(
            create_documents_df(spark, rows),
            create_local_dataframe(spark, benchmark_rows, SCHEMAS["benchmark"]),
            length,
        )
        actual = marked_df.collect()
    assert not uses_python_worker(marked_df)
    assert_same_rows((row[:2] for row in actual), rows)
    for row, (hit_positions, item_ids) in zip(
        actual,
        find_ngram_overlaps([row.text for row in actual], benchmark_rows, length),
        strict=True,
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(alphanumeric(row.text)),
            len(hit_positions),
            sorted(item_ids),
        )
        assert [
            pos for start, end in row.hit_spans for pos in range(start, end)
        ] == sorted(hit_positions)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.hit_spans, row.hit_spans[1:])
        )


@pytest.mark.parametrize(
    ("containment", "kept"), [(1.0, [1, 2, 3, 4, 5]), (0.625, [2, 3, 4, 5])]
)
def test_drops_only_contaminated_rows(spark, containment, kept):
    texts = ["x A b c d e f g h i j", "a b c d X f g h i j", "a b X d e f X h i j"]
    texts += ["j i h g f e d c b a", "a b c d e", None]
    benchmark_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(1, "a b c d e f g h i j")], SCHEMAS["benchmark"]
        )
    )
    corpus_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    actual_df = drop_contaminated(corpus_df, benchmark_df, min_containment=containment)
    assert_same_rows(
        actual_df, [(doc_id, texts[doc_id], *CONFLICTING_COLUMNS) for doc_id in kept]
    )


def test_empty_benchmark_drops_no_rows(spark):
    rows = make_edge_case_rows(0)
    assert_same_rows(
        drop_contaminated(
            create_documents_df(spark, rows),
            create_local_dataframe(spark, [], SCHEMAS["benchmark"]),
        ),
        rows,
    )
