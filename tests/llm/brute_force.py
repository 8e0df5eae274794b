"""Brute-force reference implementations of the corpus operators in plain Python."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.support import alphanumeric, ascii_lower, find_component_ids, spaced


def deduplicate_passages(rows: Sequence[tuple], ngram_size: int) -> list[list[str]]:
    """For each (id, text) row, return the words not covered by an n-gram that also occurs under a smaller ID."""

    def get_ngrams(doc_id: int | None, words: list[str]) -> list[str]:
        return [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
            if doc_id is not None
        ]

    min_id_by_ngram, deduplicated = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, spaced(text)):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, spaced(text)))
            if min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [
                word
                for i, word in enumerate(spaced(text))
                if i not in duplicate_positions
            ]
        )
    return deduplicated


def simhash(text: str | None) -> int:
    words = spaced(ascii_lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def cluster_by_hamming_distance(
    ids: Sequence[int | None], fingerprints: Sequence[int], max_distance: int
) -> list[int | None]:
    pairs = combinations(enumerate(fingerprints), 2)
    return find_component_ids(
        ids,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if ((x ^ y) % 2**64).bit_count() <= max_distance
        ),
    )


def find_ngram_overlaps(
    texts: Sequence[str | None], items: Sequence[tuple], ngram_size: int
) -> list[tuple[set[int], set[int]]]:
    """For each text, return the matched word positions and the non-null IDs of the overlapping benchmark items."""
    item_ids_by_ngram, overlaps = {}, []
    for item_id, text in items:
        words = alphanumeric(text)
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[i : i + ngram_size]), set()).add(
                item_id
            )
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(alphanumeric, texts):
        matched_positions, matched_item_ids = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= ids - {None}
        overlaps.append((matched_positions, matched_item_ids))
    return overlaps


def cluster_by_cosine_similarity(
    rows: Sequence[tuple], threshold: float
) -> list[tuple]:
    """For each (id, vector, label) row, return its ID, neighbor count and connected component ID."""
    valid_vectors = {
        index: (np.array(vector, np.float32).astype(float), (label, len(vector)))
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (x, block_key)), (b, (y, other_block_key)) in combinations(
            valid_vectors.items(), 2
        )
        if block_key == other_block_key
        and x @ y >= threshold * (x @ x * (y @ y)) ** 0.5
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, degrees, find_component_ids(ids, edges), strict=True))
