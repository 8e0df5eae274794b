"""Uniform shuffling into exactly sized shards, using a hypergeometric communication matrix (after Gustedt, 2003).

Rows are split into equal logical partitions by their position in the input files. Shards are split into segments of
about the same size, so no task has to sort a whole shard. The number of rows each partition sends to each segment is
sampled from the exact distribution under a uniform permutation. Each partition permutes its rows to assign them to
segments, a single shuffle exchanges them, and each segment permutes the rows it receives.

Random seeds derive from logical positions and never from Spark's input splits, so task retries are deterministic.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, xxhash64

from orderloom.llm.arrays import group_offsets, to_struct_array
from orderloom.llm.frames import apply_arrow_udf, temp_column_name
from orderloom.operators.joins import broadcast_if_small
from orderloom.sources.scratch import scratch_folder
from orderloom.tables import create_local_dataframe

MIN_PARTITION_ROWS = 1024

_FILE_ENTRY_BYTES = 256


def shard_table(
    spark: SparkSession,
    path: str,
    num_shards: int,
    seed: int = 0,
    min_partition_rows: int = MIN_PARTITION_ROWS,
) -> DataFrame:
    """Assign each row of a Parquet table a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores row content, so nulls and
    duplicates are treated like any other row. The result is deterministic for the same files and seed.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    table = spark.read.parquet(path)
    metadata = table.metadataColumn("_metadata")
    # Collects one row per file, comparable to the file listing already held on the driver.
    file_counts = sorted(table.groupBy(metadata["file_path"]).count().collect())
    offsets = group_offsets(
        np.array([count for _, count in file_counts], np.int64)
    ).tolist()
    file_col, index_col, offset_col, target_col = (temp_column_name() for _ in range(4))
    offsets_df = create_local_dataframe(
        spark,
        zip((name for name, _ in file_counts), offsets),
        f"{file_col} string, {offset_col} long",
    )
    indexed = table.select(
        "*",
        metadata["file_path"].alias(file_col),
        metadata["row_index"].alias(index_col),
    )
    with_offsets = indexed.join(
        broadcast_if_small(offsets_df, len(file_counts) * _FILE_ENTRY_BYTES), file_col
    )

    position = col(offset_col) + col(index_col)
    exchange = Exchange(
        offsets[-1], num_shards, max(min_partition_rows, math.isqrt(offsets[-1])), seed
    )
    assigned = with_offsets.withColumn(
        target_col,
        apply_arrow_udf(
            spark, exchange.targets, "shard int, first_slot long", position
        ),
    )
    rank = row_number().over(
        Window.partitionBy(target_col).orderBy(xxhash64(lit(seed), position), position)
    )
    sharded = assigned.withColumns(
        {
            "shard": col(f"{target_col}.shard"),
            "slot": col(f"{target_col}.first_slot") + rank - 1,
        }
    )
    return sharded.drop(file_col, index_col, offset_col, target_col)


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Apply :func:`shard_table` to any DataFrame, writing it out first so row positions are stable across retries."""
    scratch_path = scratch_folder(df.sparkSession, "unsharded").path
    df.write.parquet(scratch_path)
    return shard_table(df.sparkSession, scratch_path, num_shards, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new table partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


@dataclass
class Exchange:
    """The communication matrix, sampled lazily: each task computes only the rows for the partitions it reads.

    With a partition size of about the square root of the row count, a matrix row is no longer than a partition.
    """

    rows: int
    shards: int
    partition_rows: int
    seed: int
    _last: dict[int, np.ndarray] = field(default_factory=dict, init=False, repr=False)

    @property
    def partitions(self) -> int:
        return max(1, math.ceil(self.rows / self.partition_rows))

    def segment_sizes(self) -> np.ndarray:
        """Return the row count of each segment, as an array of shape (shards, segments per shard)."""
        shard_sizes = (self.rows + np.arange(self.shards)[::-1]) // self.shards
        segments_per_shard = math.ceil(self.partitions / self.shards)
        return (
            shard_sizes[:, None] + np.arange(segments_per_shard)
        ) // segments_per_shard

    def counts(self, partition: int) -> np.ndarray:
        """Sample how many rows a partition sends to each segment, by bisecting the partition range and its slots."""
        low = 0
        high = self.partitions
        slots = self.segment_sizes().ravel()
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_slots = sample_without_replacement(
                rng, slots, (middle - low) * self.partition_rows
            )
            low, high, slots = (
                (low, middle, lower_slots)
                if partition < middle
                else (middle, high, slots - lower_slots)
            )
        return slots

    def targets(self, positions: pa.Array) -> pa.StructArray:
        """Map each global row position to its target segment, identified by ``shard`` and ``first_slot``."""
        partition_ids, local_indices = np.divmod(
            positions.to_numpy(), self.partition_rows
        )
        segments = np.zeros(len(positions), np.int64)
        for partition in np.unique(partition_ids).tolist():
            if partition not in self._last:
                counts = self.counts(partition)
                rng = np.random.default_rng([self.seed, partition, partition + 1])
                self._last = {
                    partition: rng.permutation(
                        np.repeat(np.arange(len(counts)), counts)
                    )
                }
            segments[partition_ids == partition] = self._last[partition][
                local_indices[partition_ids == partition]
            ]
        sizes = self.segment_sizes()
        first_slots = (np.cumsum(sizes, axis=1) - sizes).ravel()
        return to_struct_array(
            shard=(segments // sizes.shape[1]).astype(np.int32),
            first_slot=first_slots[segments],
        )


def sample_without_replacement(
    rng: np.random.Generator, sizes: np.ndarray, count: int
) -> np.ndarray:
    """Sample ``count`` items from groups of ``sizes`` (multivariate hypergeometric), without NumPy's 10^9 limit.

    Each item is selected with equal probability, and any surplus or shortfall is corrected the same way. Every step
    treats items symmetrically, so the result is uniform over all subsets of that size.
    """
    sampled, total = np.zeros_like(sizes), sizes.sum()
    while shortfall := count - (num_sampled := sampled.sum()):
        if shortfall > 0:
            sampled += rng.binomial(sizes - sampled, shortfall / (total - num_sampled))
        else:
            sampled -= rng.binomial(sampled, -shortfall / num_sampled)
    return sampled
