"""SimHash near-deduplication, with exact Hamming search by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments such that the sum of (radius + 1) over all segments exceeds the maximum
distance. Two matching fingerprints must then be within the radius in at least one segment, so probing each segment's
table with the small Hamming ball around that segment's value finds every match.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    min_by,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from orderloom.llm.arrays import group_offsets, concat_ranges
from orderloom.llm.frames import (
    Batches,
    apply_arrow_udf,
    document_key,
    filter_by_key,
    map_batches,
    assign_component_ids,
)
from orderloom.llm.words import NON_SPACE, WordBatch
from orderloom.operators.components import local_connected_components
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable, freeing_shuffles, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 512

_BITS = 64
_SEED = 42


def simhash_fingerprint(
    spark: SparkSession, text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a long with the bits set in more than half of the text's XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one shingle.
    A text that is null or has no words gets the fingerprint 0.
    """
    return apply_arrow_udf(
        spark, partial(_compute_fingerprints, shingle_words), "long", text
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest ``doc_id`` in
    the row's connected component, or null if all its ids are null. Texts without words are clustered like any other.
    """
    return _cluster_documents(documents, shingle_words, max_distance).selectExpr(
        "key.id AS doc_id", "fingerprint", "component_id.key.id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each :func:`cluster_by_simhash` cluster, unchanged.

    Ties between rows with the same id are broken by content hash.
    """
    by_key = _cluster_documents(documents, shingle_words, max_distance).groupBy(
        "key", expr("key = component_id.key AS stays")
    )
    duplicate_keys = by_key.count().filter("count > 1 OR NOT stays")
    table = ScratchTable(
        duplicate_keys, "duplicates", keys=count("*"), repeated=count_if("stays")
    )
    unique_rows = filter_by_key(
        documents, table.rows, table.measured["keys"], "left_anti"
    )
    if not table.measured["repeated"]:
        return unique_rows
    tied_rows = filter_by_key(
        documents, table.rows.filter("stays"), table.measured["repeated"], "left_semi"
    )
    canonical_row = min_by(struct("*"), xxhash64(to_json(struct("*"))))
    return unique_rows.union(
        tied_rows.groupBy(document_key())
        .agg(canonical_row.alias("row"))
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    num_segments: int,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints that give the same components as all matching pairs.

    Buckets are split into blocks of at most about ``block_size``, and the Hamming ball is probed once per block. Each
    block pair is then a bounded unit of work for any task, regardless of bucket skew, and emits at most one edge per
    fingerprint instead of every matching pair.
    """
    masks, hamming_balls = _build_segments(num_segments, max_distance)
    blocks = materialize(_build_blocks(fingerprints, masks, block_size), "blocks")
    flip_mask = explode(array(*map(_long_array_literal, hamming_balls))[col("segment")])
    probes = (
        blocks.withColumn("flip", flip_mask)
        .withColumn("wanted", expr("value ^ flip"))
        .filter("wanted >= value")
    )
    # Bits set in all members of one block and none of the other bound the distance from below (exact for singletons).
    lower_bound = "bit_count(probe.all_have & ~entry.some_have | entry.all_have & ~probe.some_have)"
    join_condition = expr(
        f"probe.segment = entry.segment AND wanted = entry.value AND {lower_bound} <= {max_distance}"
        " AND (flip <> 0 OR probe.block < entry.block OR probe.block = entry.block AND size(probe.members) > 1)"
    )
    candidates = probes.alias("probe").join(blocks.alias("entry"), join_condition)
    pairs = candidates.selectExpr(
        "probe.members AS left", "entry.members AS right"
    ).repartition("left", "right")
    return map_batches(
        pairs, partial(_verify_candidates, max_distance), "a long, b long"
    )


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    spark = documents.sparkSession
    fingerprint = simhash_fingerprint(spark, shingle_words=shingle_words).alias(
        "fingerprint"
    )
    with freeing_shuffles(spark):
        fingerprints = materialize(
            documents.select(document_key().alias("key"), fingerprint), "fingerprints"
        )
        min_key = expr("min(struct(key.id IS NULL AS lacks_id, key)) AS first_id")
        distinct = ScratchTable(
            fingerprints.groupBy("fingerprint").agg(min_key),
            "distinct",
            rows=count("*"),
        )
        # Segments of about log2(rows) bits give about one entry per bucket. Exceeding the cap would reduce radii to 0.
        num_segments = min(
            math.ceil(_BITS / math.log2(distinct.measured["rows"] + 2)),
            max_distance // 2 + 1,
        )
        edges = link_fingerprints(distinct.rows, num_segments, max_distance)
        components = assign_component_ids(
            distinct.rows.withColumnRenamed("fingerprint", "node"), edges
        )
    return lookup_join(
        fingerprints,
        components.selectExpr("node AS fingerprint", "component_id"),
        "fingerprint",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts), NON_SPACE)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.edges[:-1], counts)
    shingles = words.phrases(starts, starts + np.repeat(lengths, counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )

    has_words = counts > 0
    nonzero_counts = counts[counts > 0]
    offsets = group_offsets(nonzero_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    # Each sum counts two bit positions at once, in its lower and upper 32 bits.
    for bit in range(_BITS // 2):
        packed_counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, offsets)
        for position, bit_counts in (
            (bit, packed_counts & 0xFFFFFFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[has_words] |= (2 * bit_counts > nonzero_counts).astype(
                np.uint64
            ) << position
    return pa.array(fingerprints.view(np.int64))


def _build_segments(
    num_segments: int, max_distance: int
) -> tuple[list[int], list[list[int]]]:
    """Return each segment's bit mask and the XOR masks of its Hamming ball. Larger radii get slightly more bits."""
    if not 1 <= num_segments <= max_distance + 1:
        raise ValueError(
            f"a distance of {max_distance} cannot be shared among {num_segments} segments"
        )
    radii = [(max_distance - index) // num_segments for index in range(num_segments)]
    cumulative_weights = group_offsets(np.array(radii) + 4)
    boundaries = (cumulative_weights * _BITS // cumulative_weights[-1]).tolist()
    segment_bits = [
        [1 << bit for bit in range(low, high)]
        for low, high in zip(boundaries, boundaries[1:])
    ]
    hamming_balls = [
        [
            sum(flipped)
            for size in range(radius + 1)
            for flipped in combinations(bits, size)
        ]
        for bits, radius in zip(segment_bits, radii, strict=True)
    ]
    return [sum(bits) for bits in segment_bits], hamming_balls


def _build_blocks(
    fingerprints: DataFrame, masks: list[int], block_size: int
) -> DataFrame:
    entries = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks))
    ).selectExpr(
        "fingerprint", "struct(pos AS segment, fingerprint & col AS value) AS bucket"
    )
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(expr(f"ceil(count(*) / {block_size}) AS blocks"))
        .filter("blocks > 1")
    )
    block = expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block")
    return (
        lookup_join(entries, skewed_buckets, "bucket")
        .groupBy("bucket.segment", "bucket.value", block)
        .agg(
            collect_list("fingerprint").alias("members"),
            bit_and("fingerprint").alias("all_have"),
            bit_or("fingerprint").alias("some_have"),
        )
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        edges = []
        for left, right in zip(
            *(side.to_numpy(zero_copy_only=False) for side in batch.columns),
            strict=True,
        ):
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            pairs = left[rows], right[columns]
            edges.append(
                local_connected_components(*pairs)
                if len(rows) > len(left) + len(right)
                else pairs
            )
        a, b = local_connected_components(*np.concatenate(edges, axis=1))
        yield pa.record_batch({"a": a, "b": b})


def _long_array_literal(values: list[int]) -> Column:
    signed = np.array(values, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{value}L' for value in signed)})")
