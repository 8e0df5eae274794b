import math

import numpy as np

from orderloom.llm import embeddings
from orderloom.llm.embeddings import cluster_embeddings
from orderloom.tables import create_local_dataframe
from tests.llm.brute_force import cluster_by_cosine_similarity
from tests.llm.support import SCHEMAS, with_conflicting_columns
from tests.support import assert_same_rows


def make_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return rng.uniform(0.1, 10) * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def run_embedding_groups(spark, rows, **options):
    return cluster_embeddings(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, SCHEMAS["embeddings"])
        ),
        **options,
    )


def make_pairs_near_threshold() -> list[tuple]:
    rng, vectors = np.random.default_rng(0), []
    for i in range(300):
        center = rng.normal(size=24)
        vectors += [
            (center, i % 2),
            (
                make_vector_with_similarity(rng, center, 0.9801 if i % 3 else 0.9799),
                i % 2,
            ),
        ]
    return [
        (vec_id, vector.tolist(), label)
        for vec_id, (vector, label) in enumerate(vectors)
    ]


def test_near_threshold_pairs_chains_and_edge_cases_match_brute_force(spark):
    rows = make_pairs_near_threshold()
    rows += [
        (2000 - step, [math.cos(0.15 * step), math.sin(0.15 * step)], 0)
        for step in range(30)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows += [(3000 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        rows[2],
        (None, *rows[2][1:]),
        (4000, rows[2][1], None),
        (4001, rows[2][1], None),
        (4002, rows[2][1], 9),
    ]
    rows += [(None, [1e30, 0.0, 0.0], 0), (None, [1e-30, -0.0, 0.0], 0)]
    assert_same_rows(
        run_embedding_groups(spark, rows), cluster_by_cosine_similarity(rows, 0.98)
    )


def test_dense_cluster_exceeding_window_and_chunk_size_keeps_all_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "WAVE_BYTES", 500_000)
    rng = np.random.default_rng(1)
    center = rng.normal(size=16)
    vectors = [
        *(
            make_vector_with_similarity(rng, center, rng.uniform(0.975, 1))
            for _ in range(300)
        ),
        *rng.normal(size=(200, 16)),
    ]
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate([*vectors, *[center] * 100])
    ]
    assert_same_rows(
        run_embedding_groups(spark, rows, window=4, chunk_rows=64, miss_rate=1e-7),
        cluster_by_cosine_similarity(rows, 0.98),
    )


def test_window_search_finds_edges_across_runs_without_double_counting(spark):
    rows = make_pairs_near_threshold()
    assert_same_rows(
        run_embedding_groups(spark, rows, window=len(rows), miss_rate=0.1),
        cluster_by_cosine_similarity(rows, 0.98),
    )


def test_shuffles_only_vectors_with_similar_sketches(spark, monkeypatch):
    shuffled_nodes = set()
    original_tiles = embeddings._tiles

    def spy_on_tiles(cells, crowded):
        if "embedding" in cells.columns:
            shuffled_nodes.update(row.node for row in cells.select("node").collect())
        return original_tiles(cells, crowded)

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    rng = np.random.default_rng(2)
    dissimilar_vectors = rng.normal(size=(400, 128))
    vectors = [
        *dissimilar_vectors,
        *(
            make_vector_with_similarity(rng, vector, 0.9801)
            for vector in dissimilar_vectors[:10]
        ),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    assert_same_rows(
        run_embedding_groups(spark, rows), cluster_by_cosine_similarity(rows, 0.98)
    )
    assert len(shuffled_nodes) == 20
