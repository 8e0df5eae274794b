"""Licence detection by matching text against a suffix automaton of the templates and chaining long matches."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.arrays import concat_ranges, to_struct_array, find_runs
from orderloom.llm.frames import apply_arrow_udf, with_struct_fields
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate
from orderloom.llm.suffix_automaton import SuffixAutomaton
from orderloom.llm.words import ALPHANUMERIC, RollingHash, WordBatch

_FINDINGS_SCHEMA = (
    "array<struct<template:int, label:string, start:long, end:long, coverage:double,"
    " template_spans:array<struct<start:int, end:int>>>>"
)
_PREFILTER_BITS = 22


class _Match(NamedTuple):
    start: int
    template_start: int
    length: int


class _Finding(NamedTuple):
    template: int
    label: str
    start: int
    end: int
    coverage: float
    template_spans: list[tuple[int, int]]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.5,
    min_match_words: int = 3,
    max_gap_words: int = 30,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the findings in each full text ordered by position. Requires no shuffle.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each finding has the
    ``template`` index and ``label``, the half-open word range from ``start`` to ``end``, the matched ``template_spans``
    and ``coverage``, the fraction of the template matched. A text with no words gets an empty list.

    Every occurrence of a verbatim template is reported. For other templates, matches of at least ``min_match_words``
    are chained across gaps of up to ``max_gap_words`` in the text, such as filled-in names, and reported if they reach
    ``min_coverage``. If two such findings mostly overlap, the better match is kept, with ties broken by template
    order.
    """
    scanner = _LicenseScanner(templates, min_coverage, min_match_words, max_gap_words)
    schema = f"n_words long, licenses {_FINDINGS_SCHEMA}"
    return with_struct_fields(
        documents, apply_arrow_udf(documents.sparkSession, scanner.scan, schema, "text")
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_coverage: float,
        min_match_words: int,
        max_gap_words: int,
    ):
        words = WordBatch(
            pc.ascii_lower(
                pa.array([template.text for template in templates], pa.string())
            ),
            ALPHANUMERIC,
        )
        self._min_match = int(words.counts.min(initial=min_match_words))
        if self._min_match < 1:
            raise ValueError("templates and matches need at least one word")
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._min_coverage = min_coverage
        self._max_gap = max_gap_words
        self._automaton = SuffixAutomaton(
            _slice_tokens(words, *bounds)
            for bounds in zip(words.edges, words.edges[1:])
        )
        self._openings = self._slots(words)[words.run_starts(self._min_match)]
        self._findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(pc.ascii_lower(texts), ALPHANUMERIC)
        matches: dict[int, dict[int, list[_Match]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for span_start, span_end in zip(*self._stretches(words), strict=True):
            row = words.text_of[span_start]
            offset = int(span_start - words.edges[row])
            for template_id, start, *rest in self._automaton.maximal_matches(
                _slice_tokens(words, span_start, span_end), self._min_match
            ):
                matches[row][template_id].append(_Match(offset + start, *rest))
        findings = [
            self._findings(matches[row]) if row in matches else []
            for row in range(len(texts))
        ]
        return to_struct_array(
            n_words=words.counts, licenses=pa.array(findings, self._findings_type)
        )

    def _stretches(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges that pass the n-gram hash prefilter. The automaton can safely skip all others."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self._openings] = True
        starts = np.flatnonzero(prefilter[self._slots(words)])
        may_match = np.zeros(len(words), bool)
        may_match[concat_ranges(starts, np.full(len(starts), self._min_match))] = True
        return find_runs(may_match, words.text_of)

    def _slots(self, words: WordBatch) -> np.ndarray:
        return (
            RollingHash(words.hashes()).sliding(self._min_match) >> 64 - _PREFILTER_BITS
        ).view(np.int64)

    def _findings(self, matches_by_template: dict[int, list[_Match]]) -> list[_Finding]:
        findings, candidates = [], []
        for template_id, matches in matches_by_template.items():
            size, (label, _, verbatim) = (
                self._sizes[template_id],
                self._templates[template_id],
            )
            full_matches = ([match] for match in matches if match.length == size)
            for chain in (
                full_matches
                if verbatim
                else _chain_matches(sorted(matches), self._max_gap, size)
            ):
                num_matched = sum(match.length for match in chain)
                spans = [
                    (match.template_start, match.template_start + match.length)
                    for match in chain
                ]
                end = chain[-1].start + chain[-1].length
                finding = _Finding(
                    template_id, label, chain[0].start, end, num_matched / size, spans
                )
                if verbatim:
                    findings.append(finding)
                elif finding.coverage >= self._min_coverage:
                    candidates.append((size - 2 * num_matched, finding))
        covered_positions: set[int] = set()
        for _, finding in sorted(candidates):
            positions = range(finding.start, finding.end)
            if 2 * len(covered_positions.intersection(positions)) < len(positions):
                covered_positions.update(positions)
                findings.append(finding)
        return sorted(findings, key=lambda finding: (finding.start, finding.template))


def _chain_matches(
    matches: list[_Match], max_gap: int, template_size: int
) -> Iterator[list[_Match]]:
    """Yield disjoint chains of sorted matches that advance in both text and template, highest coverage first."""
    scores: list[int] = []
    backpointers: list[tuple[int, int]] = []
    for index, match in enumerate(matches):
        score, backpointer = match.length, (-1, 0)
        for prev_index in range(index - 1, -1, -1):
            prev_match = matches[prev_index]
            if match.start - prev_match.start > template_size + max_gap:
                break
            gap = match.start - prev_match.start - prev_match.length
            overlap = max(
                0,
                -gap,
                prev_match.template_start + prev_match.length - match.template_start,
            )
            if (
                gap <= max_gap
                and overlap < match.length
                and scores[prev_index] + match.length - overlap > score
            ):
                score = scores[prev_index] + match.length - overlap
                backpointer = (prev_index, overlap)
        scores.append(score)
        backpointers.append(backpointer)

    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            (start, template_start, length), (index, overlap) = (
                matches[index],
                backpointers[index],
            )
            chain.append(
                _Match(start + overlap, template_start + overlap, length - overlap)
            )
        if chain:
            yield chain[::-1]


def _slice_tokens(words: WordBatch, span_start: int, span_end: int) -> list[bytes]:
    return [
        words.content[start:stop]
        for start, stop in zip(
            words.starts[span_start:span_end], words.ends[span_start:span_end]
        )
    ]
