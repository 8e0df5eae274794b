"""Seed-and-extend substring deduplication: passages found in an earlier document are removed from later ones.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor for every minimum-length window: its word n-gram
   with the smallest hash. Identical windows get identical anchors, and adjacent windows usually share one, so about one
   word in sixteen starts an anchor.
2. A seed pairs a later occurrence of an anchor with its first occurrence. A passage in a million documents therefore
   produces a million seeds rather than one for every pair of documents.
3. The words around each seed are fetched from both documents, and the seed is extended both ways to a maximal match.
4. Two later documents may match where the first one differs. If a frequent anchor's seed does not extend over one of
   its windows, that whole window becomes its own seed. No match is missed, and no anchor's occurrences are collected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from orderloom.llm.arrays import (
    to_binary_array,
    coverage_mask,
    first_occurrence_mask,
    group_sums,
    to_list_array,
    concat_ranges,
    to_struct_array,
    find_runs,
)
from orderloom.llm.frames import (
    Batches,
    join_as_struct,
    apply_arrow_udf,
    document_key,
    map_batches,
    temp_column_name,
)
from orderloom.llm.words import NON_SPACE, RollingHash, WordBatch, split_on_whitespace
from orderloom.operators.joins import prefilter_by_join_keys, lookup_join
from orderloom.sources.scratch import ScratchTable, freeing_shuffles, materialize

MIN_WORDS = 50

_KEY_SCHEMA = "key struct<id:long, text_hash:long>"
# Seeds on the same diagonal within this many words are extended together, which bounds the excerpt size.
_STRETCH_WORDS = 512
# Source excerpts are aligned to multiples of this, which bounds their count however many documents copy the source.
_GRID_WORDS = 32


def mark_duplicate_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS, output_col: str = "repeats"
) -> DataFrame:
    """Add a struct ``output_col`` with ``kept_text``, ``n_words``, ``n_removed`` and the removed word ranges ``spans``.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it is part of
    ``min_words`` consecutive words that also occur in the original text of a document with a smaller ``doc_id``. Spans
    are maximal and half-open. Retained text preserves its whitespace, so null or duplicate-free text is unchanged.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    with freeing_shuffles(spark):
        matched = join_as_struct(
            documents,
            document_key(),
            _find_matches(texts, min_words),
            matches_col := temp_column_name(),
        )
    schema = "kept_text string, n_words long, n_removed long, spans array<struct<start:long, end:long>>"
    result = apply_arrow_udf(
        spark,
        partial(_remove_matched_spans, min_words),
        schema,
        "text",
        f"{matches_col}.matches",
    )
    return matched.withColumn(output_col, result).drop(matches_col)


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`mark_duplicate_substrings` from ``text``, and drop fully duplicated rows."""
    result = col(result_col := temp_column_name())
    marked = mark_duplicate_substrings(documents, min_words, result_col)
    remaining = marked.filter(
        (result.n_removed == 0) | (result.n_removed < result.n_words)
    )
    return remaining.withColumn("text", result.kept_text).drop(result_col)


def _find_matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Return, for each document ``key``, its ``matches`` with earlier documents as word ranges."""
    anchors = map_batches(
        texts,
        partial(_winnow, min_words),
        f"{_KEY_SCHEMA}, anchor long, position int, first int, last int",
    )
    with ScratchTable(anchors, "anchors") as table:
        seed_ranges = ScratchTable(
            _stretches(_find_seed_matches(table.rows), min_words), "stretches"
        )
    with seed_ranges, _extract_excerpts(texts, seed_ranges.rows) as excerpts:
        sources = (
            excerpts.rows.filter("seeds IS NULL")
            .groupBy("source")
            .agg(F.first("excerpt").alias("source_excerpt"))
        )
        pairs = lookup_join(
            excerpts.rows.filter("seeds IS NOT NULL"), sources, "source", "inner"
        ).selectExpr("* EXCEPT (source)", "source.key.id < key.id AS is_later")
        extended = map_batches(
            pairs,
            partial(_extend, min_words),
            f"{_KEY_SCHEMA}, start long, end long, window binary",
        )
        candidates = ScratchTable(extended, "matches")
    with candidates:
        windows = candidates.rows.filter("window IS NOT NULL")
        id_bounds = windows.groupBy("window").agg(
            F.min("key.id").alias("first_id"), F.max("key.id").alias("last_id")
        )
        duplicates = lookup_join(
            windows, id_bounds.filter("first_id < last_id"), "window", "inner"
        ).filter("first_id < key.id")
        matches = candidates.rows.filter("window IS NULL").unionByName(
            duplicates.select(candidates.rows.columns)
        )
        return materialize(
            matches.groupBy("key").agg(
                expr("collect_set(struct(start, end)) AS matches")
            ),
            "repeats",
        )


def _winnow(min_words: int, batches: Batches) -> Batches:
    """Yield each ``anchor``, its ``position``, and the starts of the ``first`` and ``last`` windows that select it."""
    anchor_words = max(1, 2 * min_words // 5)
    for batch in batches:
        words = WordBatch(batch["text"], NON_SPACE)
        windows = words.run_starts(min_words)
        if not len(windows):
            continue
        hashes = RollingHash(words.hashes())
        anchors = hashes.sliding(anchor_words)
        selected = _sliding_argmin(anchors, min_words - anchor_words + 1)[windows]
        changes = np.flatnonzero(np.diff(selected, prepend=-1, append=-1))
        positions = {
            "position": selected[changes[:-1]],
            "first": windows[changes[:-1]],
            "last": windows[changes[1:] - 1],
        }
        text_ids = words.text_of[positions["position"]]
        # Deduplicate windows within each text; otherwise a long run of one repeated word would skew the join.
        is_first = first_occurrence_mask(
            hashes.between(positions["first"], positions["last"] + min_words), text_ids
        )
        columns = {
            name: (position - words.edges[text_ids]).astype(np.int32)
            for name, position in positions.items()
        }
        output = {
            "key": batch["key"].take(text_ids),
            "anchor": anchors[positions["position"]].view(np.int64),
            **columns,
        }
        yield pa.record_batch(output).filter(is_first)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    anchor_stats = anchors.groupBy("anchor").agg(
        expr("min(struct(key, position)) AS origin"),
        expr("max(key.id) AS last_id"),
        expr("count(*) > 2 AS crowded"),
    )
    shared_anchors = anchor_stats.filter("origin.key.id < last_id")
    return lookup_join(anchors, shared_anchors, "anchor", "inner").filter(
        "struct(key, position) <> origin"
    )


def _stretches(seeds: DataFrame, min_words: int) -> DataFrame:
    """Group nearby ``seeds`` into word ranges covering their windows, each aligned to a ``source`` at word ``lead``."""
    diagonal = (
        "key",
        col("origin.key").alias("source_key"),
        expr("origin.position - position AS shift"),
    )
    seed_ranges = seeds.groupBy(
        *diagonal, expr(f"origin.position DIV {_STRETCH_WORDS}")
    ).agg(
        F.min("first").alias("start"),
        (F.max("last") + min_words).alias("end"),
        expr("collect_set(struct(position, first, last, crowded)) AS seeds"),
    )
    source_start = f"int(greatest(start + shift, 0) DIV {_GRID_WORDS}) * {_GRID_WORDS}"
    source_end = f"int(ceil((end + shift) / {_GRID_WORDS})) * {_GRID_WORDS}"
    source = f"struct(source_key AS key, {source_start} AS start, {source_end} AS end) AS source"
    return seed_ranges.selectExpr(
        "key",
        "start",
        "end",
        source,
        f"start + shift - {source_start} AS lead",
        "seeds",
    )


def _extract_excerpts(texts: DataFrame, seed_ranges: DataFrame) -> ScratchTable:
    """Extract the text of all seed ranges and their sources in a single join. Source rows have null ``seeds``."""
    sources = seed_ranges.select("source").distinct().select("source.*", "source")
    by_key = seed_ranges.unionByName(sources, allowMissingColumns=True).groupBy("key")
    requested_ranges = by_key.agg(
        expr("collect_list(struct(start, end, source, lead, seeds)) AS wanted")
    )
    with ScratchTable(requested_ranges, "wanted", rows=count("*")) as table:
        joined = lookup_join(
            prefilter_by_join_keys(texts, table.rows, ["key"], table.measured["rows"]),
            table.rows,
            "key",
            "inner",
        )
        exploded = joined.withColumn(
            "words", split_on_whitespace(col("text"))
        ).selectExpr("key", "words", "inline(wanted)")
        excerpt = "array_join(slice(words, start + 1, end - start), ' ') AS excerpt"
        return ScratchTable(
            exploded.selectExpr("key", "start", "source", "lead", "seeds", excerpt),
            "excerpts",
        )


def _extend(min_words: int, batches: Batches) -> Batches:
    """Extend seeds to matches of at least ``min_words``, and emit a 128-bit hash for each unresolved ``window``."""
    for batch in batches:
        target = WordBatch(batch["excerpt"], NON_SPACE)
        source = WordBatch(batch["source_excerpt"], NON_SPACE)
        row_ids = target.text_of
        source_positions = concat_ranges(batch["lead"].to_numpy(), target.counts)
        in_bounds = (source_positions >= 0) & (
            source_positions < source.counts[row_ids]
        )
        aligned_words = source.strings().take(
            np.where(in_bounds, source_positions + source.edges[row_ids], 0)
        )
        is_equal = in_bounds & pc.equal(target.strings(), aligned_words).to_numpy(
            zero_copy_only=False
        )

        batch_offsets = target.edges[:-1] - batch["start"].to_numpy()
        *seed_positions, is_frequent = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["seeds"].flatten().flatten()
        )
        position, first, last = seed_positions + np.repeat(
            batch_offsets, batch["seeds"].value_lengths().to_numpy()
        )
        # Extend each seed left and right to the nearest mismatch.
        starts, ends = find_runs(is_equal, row_ids)
        seeded_runs = np.unique(
            np.searchsorted(starts, position[is_equal[position]], "right") - 1
        )
        seeded_runs = seeded_runs[ends[seeded_runs] - starts[seeded_runs] >= min_words]
        starts = starts[seeded_runs]
        ends = ends[seeded_runs]

        is_matched = coverage_mask(starts, ends - min_words + 1, len(target))
        unmatched = np.flatnonzero(
            coverage_mask(first[is_frequent], last[is_frequent] + 1, len(target))
            & ~is_matched
        )
        window_hashes = pa.array(
            map(
                xxhash.xxh3_128_digest, target.phrases(unmatched, unmatched + min_words)
            ),
            pa.binary(),
        )
        is_later = batch["is_later"].to_numpy(zero_copy_only=False)[row_ids[starts]]
        starts = np.append(starts[is_later], unmatched)
        ends = np.append(ends[is_later], unmatched + min_words)
        window_hashes = pa.concat_arrays(
            [pa.nulls(is_later.sum(), pa.binary()), window_hashes]
        )
        shift = batch_offsets[row_ids[starts]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids[starts]),
                "start": starts - shift,
                "end": ends - shift,
                "window": window_hashes,
            }
        )


def _remove_matched_spans(
    min_words: int, texts: pa.Array, matches: pa.ListArray
) -> pa.StructArray:
    words = WordBatch(texts, NON_SPACE)
    is_removed = _duplicate_word_mask(words, matches, min_words)
    starts, ends = find_runs(is_removed, words.text_of)
    text_ids = words.text_of[starts]

    # Remove each span's trailing whitespace too, or its leading whitespace if the span ends the text.
    line_feeds = words.text_edges[1:] - 1
    is_tail = ends == words.edges[text_ids + 1]
    prefix_ends = np.where(
        starts == words.edges[text_ids],
        words.text_edges[text_ids],
        words.ends[starts - 1],
    )
    cut_starts = np.where(is_tail, prefix_ends, words.starts[starts])
    cut_ends = np.where(
        is_tail, line_feeds[text_ids], words.starts.take(ends, mode="clip")
    )
    boundaries = np.sort(
        np.concatenate([cut_starts, cut_ends, line_feeds, line_feeds + 1])
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, prepend=0))
    ]
    sizes = (
        np.diff(words.text_edges)
        - 1
        - np.bincount(text_ids, cut_ends - cut_starts, len(texts)).astype(np.int64)
    )

    spans = to_struct_array(
        start=starts - words.edges[text_ids], end=ends - words.edges[text_ids]
    )
    return to_struct_array(
        kept_text=pc.if_else(
            texts.is_valid(), to_binary_array(retained_bytes, sizes, pa.string()), None
        ),
        n_words=words.counts,
        n_removed=group_sums(is_removed, words.edges),
        spans=to_list_array(spans, np.bincount(text_ids, minlength=len(texts))),
    )


def _duplicate_word_mask(
    words: WordBatch, matches: pa.ListArray, min_words: int
) -> np.ndarray:
    """Return a mask of the words in matched windows, including identical windows elsewhere in the same text."""
    counts = matches.value_lengths().fill_null(0).to_numpy()
    if not counts.any():
        return np.zeros(len(words), bool)
    starts, ends = (
        field.to_numpy() + np.repeat(words.edges[:-1], counts)
        for field in matches.flatten().flatten()
    )
    windows = concat_ranges(
        words.edges[:-1], np.where(counts > 0, words.counts - min_words + 1, 0)
    )
    hashes = RollingHash(words.hashes()).between(windows, windows + min_words)
    _, group_ids = np.unique(
        hashes + words.text_of[windows].view(np.uint64), return_inverse=True
    )
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[
        group_ids[coverage_mask(starts, ends - min_words + 1, len(words))[windows]]
    ] = True
    duplicate_starts = windows[is_duplicate[group_ids]]
    return coverage_mask(duplicate_starts, duplicate_starts + min_words, len(words))
