"""Embedding near-deduplication by multi-pass random-hyperplane LSH (after Charikar, 2002).

In each pass, a vector's key is the sign bits of its projections onto random hyperplane normals. Vectors are sorted by
key and compared within a sliding window. Keys that share a prefix of about log2(rows) bits form a run (an LSH bucket).
Runs longer than the window, such as large near-duplicate clusters, are compared in full, so the probability of finding
a link depends only on its angle and the number of passes can be derived from the target miss rate.

The sort is partitioned into cells by a shorter key prefix. A cell too large for one task is salted into chunks, and
each pair of chunks forms a tile. Links within a run are never emitted individually: the first pass in which two vectors
share a run counts their link and emits only a spanning forest. The few cross-run links are emitted and deduplicated.

Vectors are wide and most have no near-duplicate, so the passes first run on compact sketches of extra hyperplane bits.
A full vector is then shuffled only for the passes in which its sketch was close to a neighbour's.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from orderloom.llm.arrays import to_matrix, to_list_array
from orderloom.llm.frames import (
    Batches,
    apply_arrow_udf,
    map_batches,
    assign_component_ids,
)
from orderloom.operators.components import local_connected_components
from orderloom.operators.joins import (
    broadcast_if_small,
    prefilter_by_join_keys,
    lookup_join,
)
from orderloom.sources.scratch import ScratchTable, freeing_shuffles, materialize
from orderloom.tables import union_all

SIMILARITY_THRESHOLD = 0.98
WINDOW_SIZE = 32
MISS_RATE = 1e-4
CHUNK_ROWS = 2048
# Byte budget for a wave (passes that share a shuffle), so that a large table needs disk for only one pass at a time.
WAVE_BYTES = 2**30

_KEY_BITS = 48
_SKETCH_KEYS = 3
# Fraction of the miss rate reserved for true links that the sketch prefilter rejects.
_SKETCH_MISS_RATE = 1e-3
_RUNS_PER_CELL_BITS = 6
_BLOCK_ROWS = 128
_SKETCH_ROW_BYTES = 128
_CELL_BYTES = 64
_LINKS_SCHEMA = "a long, b long, links long, is_listed boolean"


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    window: int = WINDOW_SIZE,
    miss_rate: float = MISS_RATE,
    chunk_rows: int = CHUNK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning only ``vec_id``, ``n_links`` and ``component_id`` for each row.

    The input needs ``vec_id``, ``embedding`` and ``label``. Two rows are linked if their labels and dimensions match
    and their double-precision cosine similarity is at least ``threshold``. There are no false positives, and each true
    link is missed with probability below ``miss_rate``. ``n_links`` counts the other directly linked rows, including
    exact duplicates. ``component_id`` is the smallest non-null id in the row's connected component, including its own.
    A row is never linked if its label is null, or if its vector is null, zero or has a null or non-finite element.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and window >= 1):
        raise ValueError(
            "threshold and miss rate must lie between 0 and 1, and the window must be positive"
        )
    is_valid = "label IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('Infinity'))"
    rows = vectors.selectExpr(
        "vec_id", f"if({is_valid}, struct(label, embedding), NULL) AS point"
    )
    deduplicated = rows.groupBy("point").agg(
        count("point").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = deduplicated.filter("copies > 0").withColumn(
        "node", monotonically_increasing_id()
    )
    with freeing_shuffles(vectors.sparkSession):
        points = ScratchTable(nodes, "vectors", rows=count("*"))
        search = _Search.plan(
            points.measured["rows"], threshold, window, miss_rate, chunk_rows, seed
        )
        edges = _find_links(points, search)
        components = assign_component_ids(points.rows.select("node", "first_id"), edges)

    deduplicated_edges = (
        edges.filter("is_listed").distinct().unionByName(edges.filter("NOT is_listed"))
    )
    counts = deduplicated_edges.groupBy(col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    clusters = (
        points.rows.drop("first_id")
        .join(lookup_join(components, counts, "node"), "node")
        .filter("links > 0 OR copies > 1")
    )
    return lookup_join(rows, clusters, "point").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


@dataclass(frozen=True)
class _Search:
    threshold: float
    window: int
    chunk_rows: int
    seed: int
    run_bits: int
    passes: int
    sketch_distance: int

    @classmethod
    def plan(
        cls,
        rows: int,
        threshold: float,
        window: int,
        miss_rate: float,
        chunk_rows: int,
        seed: int,
    ) -> "_Search":
        run_bits = max(1, (2 * rows // window).bit_length())
        flip_prob = math.acos(threshold) / math.pi
        pass_miss_prob = 1 - (1 - flip_prob) ** run_bits
        passes = (
            math.ceil(math.log(miss_rate * (1 - _SKETCH_MISS_RATE), pass_miss_prob))
            if pass_miss_prob
            else 1
        )
        sketch_distance = _max_bit_flips(
            _SKETCH_KEYS * _KEY_BITS, flip_prob, miss_rate * _SKETCH_MISS_RATE
        )
        return cls(
            threshold, window, chunk_rows, seed, run_bits, passes, sketch_distance
        )

    def keys(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's LSH key for every pass, followed by its sketch keys."""
        dimensions = vectors.value_lengths().to_numpy()
        num_keys = self.passes + _SKETCH_KEYS
        keys = np.zeros((len(vectors), num_keys), np.int64)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            normalized = _normalize_vectors(vectors.filter(mask), dimension)
            rng = np.random.default_rng(self.seed)
            for key_index in range(num_keys):
                sign_bits = normalized @ rng.standard_normal((dimension, _KEY_BITS)) > 0
                keys[mask, key_index] = sign_bits @ (1 << np.arange(_KEY_BITS))
        return to_list_array(keys.ravel(), np.full(len(vectors), num_keys))

    def screen(self, batches: Batches) -> Batches:
        """Yield ``node`` and ``pass`` for rows whose sketch is within the Hamming distance limit of a neighbour's."""
        for tiles in _rebatch_by_tile(batches):
            sketches = np.ascontiguousarray(to_matrix(tiles["sketch"], _SKETCH_KEYS).T)
            is_candidate = np.zeros(len(tiles), bool)
            for left, right, are_neighbours in self._neighbours(tiles):
                distances = sum(
                    np.bitwise_count(keys[left, None] ^ keys[right])
                    for keys in sketches
                )
                is_close = are_neighbours & (distances <= self.sketch_distance)
                is_candidate[left] |= is_close.any(axis=1)
                is_candidate[right] |= is_close.any(axis=0)
            yield tiles.select(["node", "pass"]).filter(is_candidate)

    def compare(self, batches: Batches) -> Batches:
        """Yield edges from node ``a`` to node ``b``, each with a ``links`` count to add to the total for ``a``."""
        for tiles in _rebatch_by_tile(batches):
            nodes = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            empty_edges = np.zeros((2, 0), np.int64)
            counts = np.zeros(len(tiles), np.int64)
            forests = [empty_edges]
            cross_run_edges = [empty_edges]
            for start, in_run, across_runs in self._links(tiles):
                left, right = (slice(start, start + size) for size in in_run.shape)
                counts[left] += in_run @ copies[right]
                counts[right] += copies[left] @ in_run
                forests.append(
                    start + np.array(local_connected_components(*np.nonzero(in_run)))
                )
                cross_run_edges.append(start + np.array(np.nonzero(across_runs)))
            members, roots = local_connected_components(*np.hstack(forests))
            a, b = np.hstack([*cross_run_edges, np.hstack(cross_run_edges)[::-1]])
            yield pa.record_batch(
                {
                    "a": nodes[np.append(members, a)],
                    "b": nodes[np.append(roots, b)],
                    "links": np.append(counts[members], copies[b]),
                    "is_listed": np.repeat([False, True], [len(members), len(a)]),
                }
            )

    def _links(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each block's offset and two masks relative to it: links counted in this pass, and cross-run links."""
        normalized = _normalize_vectors(
            tiles["embedding"], tiles["dimension"][0].as_py()
        )
        runs = to_matrix(tiles["runs"], self.passes)
        pass_ids = tiles["pass"].to_numpy()
        by_pass = np.ascontiguousarray(runs.T)
        for left, right, are_neighbours in self._neighbours(tiles):
            linked = are_neighbours & (
                normalized[left] @ normalized[right].T >= self.threshold
            )
            if linked.any():
                first_shared_pass = np.full(linked.shape, -1, np.int32)
                for pass_id in reversed(range(self.passes)):
                    np.putmask(
                        first_shared_pass,
                        by_pass[pass_id, left, None] == by_pass[pass_id, right],
                        pass_id,
                    )
                yield left.start, linked & (
                    first_shared_pass == pass_ids[left, None]
                ), linked & (first_shared_pass < 0)

    def _neighbours(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each block's row slice, the slice its windows and runs span, and a mask of the pairs to compare."""
        tile, key, chunk = (tiles[name].to_numpy() for name in ("tile", "key", "chunk"))
        index = np.arange(len(tiles))
        is_tile_boundary = np.diff(tile) != 0
        run_ends = _group_ends(
            is_tile_boundary | (np.diff(key >> _KEY_BITS - self.run_bits) != 0)
        )
        scan_ends = np.minimum(
            _group_ends(is_tile_boundary), np.maximum(run_ends, index + self.window + 1)
        )
        for start in range(0, len(tiles), _BLOCK_ROWS):
            left = slice(start, start + _BLOCK_ROWS)
            right = slice(start, scan_ends[left].max())
            in_range = (index[left, None] < index[right]) & (
                index[right] < scan_ends[left, None]
            )
            yield left, right, in_range & (
                (chunk[left, None] != chunk[right]) | (chunk[right] < 0)
            )


def _max_bit_flips(bits: int, flip_prob: float, tail_prob: float) -> int:
    """Return the smallest ``k`` with ``P(X > k) <= tail_prob``, where ``X ~ Binomial(bits, flip_prob)``."""
    pmf = [
        math.comb(bits, flips) * flip_prob**flips * (1 - flip_prob) ** (bits - flips)
        for flips in range(bits + 1)
    ]
    return next(
        flips for flips in range(bits + 1) if sum(pmf[flips + 1 :]) <= tail_prob
    )


def _find_links(points: ScratchTable, search: _Search) -> DataFrame:
    keys = apply_arrow_udf(
        points.rows.sparkSession, search.keys, "array<long>", "embedding"
    )
    vectors = points.rows.selectExpr(
        "node",
        "copies",
        "point.*",
        "size(point.embedding) AS dimension",
        "xxhash64(point.embedding) AS draw",
    )
    with ScratchTable(vectors.withColumn("keys", keys), "keys") as keyed:
        sketches = keyed.rows.selectExpr(
            "* EXCEPT (copies, embedding)",
            f"slice(keys, {search.passes + 1}, {_SKETCH_KEYS}) AS sketch",
            f"sequence(0, {search.passes - 1}) AS passes",
        )
        pass_bytes = points.measured["rows"] * _SKETCH_ROW_BYTES
        sketch_matches = _run_passes(
            sketches, pass_bytes, search, search.screen, "node long, pass int"
        )
        passes = sketch_matches.groupBy("node").agg(collect_set("pass").alias("passes"))
        with ScratchTable(passes, "passes", rows=count("*")) as node_passes:
            prefiltered = prefilter_by_join_keys(
                keyed.rows, node_passes.rows, ["node"], node_passes.measured["rows"]
            )
            num_values = F.sum(col("dimension") + search.passes)
            candidates = ScratchTable(
                prefiltered.join(node_passes.rows, "node"),
                "candidates",
                numbers=num_values,
            )
    with candidates:
        runs = f"transform(slice(keys, 1, {search.passes}), key -> shiftright(key, {_KEY_BITS - search.run_bits}))"
        pass_bytes = 8 * (candidates.measured["numbers"] or 0)
        return _run_passes(
            candidates.rows.withColumn("runs", expr(runs)),
            pass_bytes,
            search,
            search.compare,
            _LINKS_SCHEMA,
        )


def _run_passes(
    rows: DataFrame,
    pass_bytes: int,
    search: _Search,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the sorted tiles of every pass. A row is included only in the passes listed in ``passes``."""
    cell_shift = _KEY_BITS - max(0, search.run_bits - _RUNS_PER_CELL_BITS)
    exploded = rows.withColumn("pass", explode("passes")).selectExpr(
        "* EXCEPT (keys, passes)",
        "keys[pass] AS key",
        f"xxhash64(pass, label, dimension, shiftright(keys[pass], {cell_shift})) AS cell",
    )
    results = []
    passes_per_wave = max(1, WAVE_BYTES // max(pass_bytes, 1))
    for first_pass in range(0, search.passes, passes_per_wave):
        cells = exploded.filter(
            col("pass").between(first_pass, first_pass + passes_per_wave - 1)
        )
        chunk_counts = cells.groupBy("cell").agg(
            expr(f"ceil(count(*) / {search.chunk_rows}) AS chunks")
        )
        with ScratchTable(
            chunk_counts.filter("chunks > 1"), "cells", rows=count("*")
        ) as skewed_cells:
            tiles = _tiles(
                cells,
                broadcast_if_small(
                    skewed_cells.rows, skewed_cells.measured["rows"] * _CELL_BYTES
                ),
            )
            results.append(materialize(map_batches(tiles, func, schema), "wave"))
    return union_all(results)


def _tiles(cells: DataFrame, crowded: DataFrame) -> DataFrame:
    """Salt skewed cells, then repartition by tile and sort. ``chunk`` is -1 where a tile pairs a chunk with itself."""
    salted = lookup_join(cells, crowded, "cell").selectExpr(
        "*",
        "pmod(draw, coalesce(chunks, 1)) AS own",
        "explode(sequence(0, coalesce(chunks, 1) - 1)) AS other",
    )
    tiled = salted.selectExpr(
        "* EXCEPT (label, cell, chunks, own, other)",
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
        "if(own = other, -1, own) AS chunk",
    )
    return tiled.repartition("tile").sortWithinPartitions(
        "dimension", "tile", "key", "draw"
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch sorted rows so that each batch has a single vector dimension and no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile = rows["tile"].to_numpy()
        offsets = [
            0,
            *(np.flatnonzero(np.diff(rows["dimension"].to_numpy())) + 1),
            np.argmax(tile == tile[-1]),
        ]
        yield from (
            rows[start:end] for start, end in zip(offsets, offsets[1:]) if start < end
        )
        pending = [rows[offsets[-1] :]]
    yield from pending


def _group_ends(is_boundary: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's group, given a mask of the boundaries between adjacent rows."""
    ends = np.flatnonzero(np.append(is_boundary, True)) + 1
    return np.repeat(ends, np.diff(ends, prepend=0))


def _normalize_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    matrix = to_matrix(vectors, dimension).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
