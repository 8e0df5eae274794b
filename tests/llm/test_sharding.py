from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from orderloom.llm.sharding import (
    Exchange,
    sample_without_replacement,
    shard_rows,
    shard_table,
    write_shards,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, settings


@hypothesis_settings(deadline=None)
@given(st.integers(0, 200), st.integers(1, 9), st.integers(1, 30))
def test_count_matrix_sums_match_partition_and_segment_sizes(
    num_rows, num_shards, partition_rows
):
    exchange = Exchange(num_rows, num_shards, partition_rows, seed=0)
    matrix = np.array(
        [exchange.counts(partition) for partition in range(exchange.partitions)]
    )
    assert matrix.min() >= 0 and np.array_equal(
        matrix.sum(axis=0), exchange.segment_sizes().ravel()
    )
    assert matrix.sum(axis=1).tolist() == [
        min(partition_rows, num_rows - start)
        for start in range(0, num_rows or 1, partition_rows)
    ]
    assert (
        np.ptp(exchange.segment_sizes().sum(axis=1)) <= 1
        and exchange.segment_sizes().max() <= partition_rows
    )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_have_hypergeometric_moments(scale):
    rng = np.random.default_rng(0)
    sizes = np.array([5, 3, 0, 2]) * scale
    sample_size = 6 * scale
    samples = np.array(
        [sample_without_replacement(rng, sizes, sample_size) for _ in range(3000)]
    )
    proportions = sizes / sizes.sum()
    assert samples.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.04)
    expected_variances = (
        sample_size
        * proportions
        * (1 - proportions)
        * (sizes.sum() - sample_size)
        / (sizes.sum() - 1)
    )
    assert samples.var(axis=0) == pytest.approx(expected_variances, rel=0.1)


def test_shard_assignments_are_uniformly_distributed():
    assignment_counts = Counter(
        tuple(Exchange(6, 2, 2, seed).targets(pa.array(range(6))).field("shard"))
        for seed in range(2000)
    )
    # Chi-squared test: with 19 degrees of freedom, the critical value at p = 0.001 is about 44.
    assert (
        len(assignment_counts) == 20
        and sum((count - 100) ** 2 / 100 for count in assignment_counts.values()) < 44
    )


def test_randomizes_rows_in_one_shuffle_independent_of_input_splits(spark, tmp_path):
    for file_index, ids in enumerate([range(4000), range(0), range(4000, 5003)]):
        pq.write_table(
            pa.table({"id": pa.array(ids, pa.int64())}),
            tmp_path / f"{file_index} %.parquet",
            row_group_size=300,
        )
    sharded_df = shard_table(spark, str(tmp_path), 5, min_partition_rows=100)
    assert get_final_plan(sharded_df).count("Exchange hashpartitioning") == 1
    ids, shards, slots = np.array(sorted(sharded_df.collect())).T
    assert ids.tolist() == list(range(5003))
    assert [sorted(slots[shards == shard]) for shard in range(5)] == [
        list(range(n)) for n in [1001] * 3 + [1000] * 2
    ]
    assert np.abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert np.mean(np.diff(ids[np.lexsort([slots, shards])]) > 0) == pytest.approx(
        0.5, abs=0.02
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert_same_rows(
            shard_table(spark, str(tmp_path), 5, min_partition_rows=100), sharded_df
        )
    assert set(
        shard_table(spark, str(tmp_path), 5, seed=1, min_partition_rows=100).collect()
    ) != set(sharded_df.collect())


def test_handles_edge_cases_with_more_shards_than_rows(spark):
    rows = make_edge_case_rows(0)
    actual = shard_rows(
        with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
            "*", "'old' AS shard"
        ),
        100,
    ).collect()
    assert_same_rows(
        (row[:-2] for row in actual), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    assert sorted(row[-2:] for row in actual) == [
        (shard, 0) for shard in range(len(rows))
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(shard_rows(spark.range(300), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
