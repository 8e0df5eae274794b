"""Benchmark decontamination using a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008). Runs entirely in the JVM.

Each benchmark window is a set of shingles. A match that may miss ``n`` of them must contain at least one of any
``n + 1``, so only the ``n + 1`` rarest in the corpus are used as join keys. A matching shingle determines the window's
candidate start position. If the window fits in the document there, it is verified against the aligned words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    join_as_struct,
    document_key,
    filter_by_key,
    temp_column_name,
)
from orderloom.llm.words import extract_alphanumeric_words, ascii_lower
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable, freeing_shuffles

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# The bitmap filter has at most 2^20 rows of two longs regardless of benchmark size, so it is safe to broadcast.
_BITMAP_SLOT_EXPR = "shiftrightunsigned(token, 44)"
_BITMAP_BIT_EXPR = "shiftleft(1L, int(token & 63))"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add ``n_words`` and columns describing each document's overlap with benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is ``window_words``
    consecutive words of an item, or an entire shorter item. It matches where a document contains at least the fraction
    ``min_containment`` of its shingles at the same offsets; the default requires an exact match. ``hit_spans`` holds
    the merged half-open word ranges of the matches, ``n_hit`` their word count, and ``item_ids`` the sorted distinct
    ids of the matched items.

    Items without words never match. Items with a null id contribute hits but are omitted from ``item_ids``.
    """
    hits = _find_contamination_hits(
        documents, benchmark, window_words, min_containment
    ).rows
    # Count words before the join, so the text column is not shuffled unless the caller selects it.
    with_word_counts = documents.withColumn(
        "n_words", F.size(extract_alphanumeric_words(col("text"))).cast("long")
    )
    hit_struct = col(temp_column := temp_column_name())
    defaults = {"n_hit": lit(0), "hit_spans": array(), "item_ids": array()}
    columns = {
        column: coalesce(hit_struct[column], default)
        for column, default in defaults.items()
    }
    return (
        join_as_struct(with_word_counts, document_key(), hits, temp_column)
        .withColumns(columns)
        .drop(temp_column)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop rows that match a benchmark window (see :func:`mark_contamination`), leaving the rest unchanged."""
    hits = _find_contamination_hits(documents, benchmark, window_words, min_containment)
    return filter_by_key(documents, hits.rows, hits.measured["rows"], "left_anti")


def _find_contamination_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
) -> ScratchTable:
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a window needs at least one word, and a containment above 0 and up to 1"
        )
    words = extract_alphanumeric_words(ascii_lower(col("text"))).alias("words")
    tokenized_docs = documents.select(document_key().alias("key"), words)
    with (
        freeing_shuffles(documents.sparkSession),
        ScratchTable(
            _windows(benchmark.select("item_id", words), window_words),
            "windows",
            sizes=collect_set(least(F.size("window"), lit(SHINGLE_WORDS))),
        ) as windows,
    ):
        shingles = _explode_shingles(
            tokenized_docs, sorted(windows.measured["sizes"]) or [SHINGLE_WORDS]
        )
        with ScratchTable(
            _build_prefix_index(windows.rows, shingles, min_containment), "prefixes"
        ) as prefix_index:
            occurrences = ScratchTable(
                _find_occurrences(shingles, prefix_index.rows, window_words),
                "occurrences",
            )
        with occurrences:
            matched_windows = lookup_join(
                occurrences.rows.select("key", "window").distinct(),
                windows.rows,
                "window",
                "inner",
            )
            matched_items = matched_windows.groupBy("key").agg(
                sort_array(collect_set("item_id")).alias("item_ids")
            )
            return ScratchTable(
                _merge_hit_spans(occurrences.rows).join(matched_items, "key"),
                "hits",
                rows=count("*"),
            )


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    starts = explode(
        sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    )
    exploded = items.filter("size(words) > 0").withColumn("start", starts)
    return exploded.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    ).distinct()


def _hash_shingle(words_column: str, position_column: str, size: Column) -> Column:
    """Hash the shingle of ``size`` words at the given position. Relies on ``xxhash64`` skipping nulls."""
    return xxhash64(
        *(
            when(size > offset, get(words_column, col(position_column) + offset))
            for offset in range(SHINGLE_WORDS)
        )
    )


def _explode_shingles(tokenized_docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per position and shingle size. Rows share their document's ``words`` array until shuffled."""
    # Emit the key from the generator so that Spark does not rehash the text for every exploded row.
    positions = tokenized_docs.select(
        "words",
        posexplode(array_repeat("key", F.size("words"))).alias("position", "key"),
    )
    size = lit(sizes[0]) if len(sizes) == 1 else explode(array(*map(lit, sizes)))
    return positions.withColumn("size", size).withColumn(
        "token", _hash_shingle("words", "position", col("size"))
    )


def _prefilter_shingles(shingles: DataFrame, target_tokens: DataFrame) -> DataFrame:
    """Filter shingles map-side to those whose ``token`` is in ``target_tokens``, allowing some false positives."""
    bitmap = target_tokens.groupBy(expr(f"{_BITMAP_SLOT_EXPR} AS slot")).agg(
        expr(f"bit_or({_BITMAP_BIT_EXPR}) AS bits")
    )
    return shingles.join(
        broadcast(bitmap),
        expr(f"slot = {_BITMAP_SLOT_EXPR} AND bits & {_BITMAP_BIT_EXPR} <> 0"),
        "left_semi",
    )


def _build_prefix_index(
    windows: DataFrame, shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Return each distinct window's join tokens, with their ``offset`` and the allowed ``missing`` shingle count."""
    window_shingles = (
        windows.select("window")
        .distinct()
        .withColumn("shingles", greatest(F.size("window") - SHINGLE_WORDS + 1, lit(1)))
        .withColumn("missing", floor(col("shingles") * (1 - min_containment) + 1e-9))
        .withColumn("offset", explode(sequence(lit(0), col("shingles") - 1)))
        .withColumn("token", _hash_shingle("window", "offset", F.size("window")))
    )
    frequencies = (
        _prefilter_shingles(shingles, window_shingles).groupBy("token").count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    ranked = lookup_join(window_shingles, frequencies, "token").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= missing + 1 AND count > 0").select(
        "token", "window", "offset", "missing"
    )


def _find_occurrences(
    shingles: DataFrame, prefix_index: DataFrame, window_words: int
) -> DataFrame:
    """Return distinct (``key``, ``window``, ``start``) matches. Candidate rows hold only their context words."""
    context_start = f"greatest(position - {window_words - 1}, 0)"
    candidates = _prefilter_shingles(shingles, prefix_index).selectExpr(
        "key",
        "token",
        "position",
        "size(words) AS n_words",
        f"slice(words, {context_start} + 1, {2 * window_words - 1}) AS context",
    )
    mismatch_count = (
        f"size(filter(sequence(1, greatest(size(window) - {SHINGLE_WORDS - 1}, 1)),"
        f" at -> slice(in_place, at, {SHINGLE_WORDS}) <> slice(window, at, {SHINGLE_WORDS})))"
    )
    return (
        candidates.join(prefix_index, "token")
        .withColumn("start", expr("position - offset"))
        .filter("start >= 0 AND start + size(window) <= n_words")
        .withColumn(
            "in_place",
            expr(
                f"slice(context, greatest(start - {context_start}, 0) + 1, size(window))"
            ),
        )
        .filter(f"in_place = window OR missing > 0 AND {mismatch_count} <= missing")
        .select("key", "window", "start")
        .distinct()
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    ranges = occurrences.groupBy("key", "start").agg(
        expr("start + max(size(window)) AS end")
    )
    by_start = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = ranges.withColumn("opens", col("start") > previous_max_end)
    with_span_ids = with_start_flags.withColumn(
        "span", count_if("opens").over(by_start)
    )
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        expr("sum(end - start) AS n_hit"),
        expr("sort_array(collect_list(struct(start, end))) AS hit_spans"),
    )
