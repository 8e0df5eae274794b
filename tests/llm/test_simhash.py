import random

import pytest

from orderloom.llm.simhash import drop_near_duplicates, link_fingerprints
from orderloom.tables import create_local_dataframe
from tests.llm.brute_force import cluster_by_hamming_distance
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_text,
    find_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, bit_positions=range(64)
) -> int:
    return (
        (value ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))) + 2**63
    ) % 2**64 - 2**63


def get_components_and_edge_count(
    spark, fingerprints, *args, **kwargs
) -> tuple[list[int], int]:
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, *args, **kwargs).collect()
    index_by_fingerprint = {v: i for i, v in enumerate(fingerprints)}
    return find_component_ids(
        fingerprints,
        ((index_by_fingerprint[src], index_by_fingerprint[dst]) for src, dst in edges),
    ), len(edges)


@pytest.mark.parametrize(("segments", "distance"), [(3, 4), (2, 4), (4, 7), (1, 0)])
def test_clusters_match_brute_force_at_hamming_distance_boundary(
    spark, segments, distance
):
    rng = random.Random(segments)
    centers = [rng.randrange(-(2**63), 2**63) for _ in range(400)]
    fingerprints = list(
        {
            *centers,
            *(
                flip_random_bits(rng, center, distance + rng.choice([0, 0, 1]))
                for center in centers
            ),
        }
    )
    assert get_components_and_edge_count(spark, fingerprints, segments, distance)[
        0
    ] == cluster_by_hamming_distance(fingerprints, fingerprints, distance)


def test_splits_dense_cluster_into_blocks_without_emitting_all_pairs(spark):
    rng = random.Random(0)
    dense_cluster = {
        flip_random_bits(rng, 12345, rng.randint(0, 3), range(20)) for _ in range(3000)
    }
    fingerprints = list(
        dense_cluster
        | {
            flip_random_bits(rng, 12345, rng.randint(6, 9), range(30))
            for _ in range(300)
        }
    )
    component_ids, edge_count = get_components_and_edge_count(
        spark, fingerprints, 3, block_size=100
    )
    assert component_ids == cluster_by_hamming_distance(fingerprints, fingerprints, 4)
    assert edge_count < 20 * len(fingerprints)


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(1)
    a, b, c, d = (generate_text(rng, 3000) for _ in range(4))
    rows = [
        (5, a),
        (3, f"{a} more"),
        (None, a),
        (7, b),
        (7, b),
        (8, b),
        (None, c),
        (None, c),
        (7, d),
    ]
    rows += [(2, None), (1, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(3, f"{a} more"), (7, b), (None, c), (7, d), (1, "")]
        ],
    )
