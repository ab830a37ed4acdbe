"""License detection by aligning documents with templates using patience diff.

Runs in a single pass with no shuffle. A word-count prefilter discards texts and windows with too
few of a template's words to reach the minimum coverage; the remaining candidates are aligned.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from siteyield.llm.license_templates import TEMPLATES, Template
from siteyield.llm.patience import align
from siteyield.llm.tasks import Columns, id_column, map_texts, text_column
from siteyield.llm.words import split_normalized_words

# Maximum ratio of match length to template length, allowing for names, dates and comment markers.
MAX_SPAN_RATIO = 1.5

_FINDINGS_SCHEMA = """doc_id long,
    licenses array<struct<license: string, coverage: double, start: long, end: long>>"""


class _CompiledTemplate(NamedTuple):
    """A template as word hashes, with the minimum number of aligned words required for a match."""

    license: str
    words: list[int]
    key_words: frozenset[int]
    n_needed: int


class _Match(NamedTuple):
    """A template match. Sorts best first by ``misfit``: missing plus inserted minus aligned words."""

    misfit: int
    license: str
    coverage: float
    first: int
    last: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``licenses`` found in its full text, ordered by offset.

    Each finding has the ``license``, the ``coverage`` of the template's words, and ``start`` and
    exclusive ``end`` offsets in code points. Matching ignores case, punctuation and line breaks.
    Where findings overlap, the best match is kept, with ties broken by license name. A null or
    empty text has no findings. Input rows are not deduplicated.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie above 0 and at most at 1")
    compiled_templates = [
        _compile_template(template, min_coverage) for template in templates
    ]
    texts = documents.select(id_column(), text_column())
    return map_texts(texts, partial(_scan, compiled_templates), _FINDINGS_SCHEMA)


def _compile_template(template: Template, min_coverage: float) -> _CompiledTemplate:
    words, key_words = (
        split_normalized_words(pa.array([text])).hashes().tolist()
        for text in (template.text, template.key_words)
    )
    if not words or not set(key_words) <= set(words):
        raise ValueError(
            f"a template of {template.license} is empty or lacks its key words"
        )
    n_needed = math.ceil(round(min_coverage * len(words), 9))
    return _CompiledTemplate(template.license, words, frozenset(key_words), n_needed)


def _scan(wordings: Sequence[_CompiledTemplate], block: pa.RecordBatch) -> Columns:
    words = split_normalized_words(block["text"])
    hashes, offsets = words.hashes(), words.bounds
    template_words = {word for template in wordings for word in template.words}
    vocabulary = pd.Index(np.fromiter(template_words, np.uint64))
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary.tolist())}
    word_ids = vocabulary.get_indexer(hashes)
    positions = np.flatnonzero(word_ids >= 0)
    word_ids = word_ids[positions]
    rows = np.searchsorted(offsets, positions, side="right") - 1
    present_ids = set(np.unique(word_ids).tolist())

    matches_by_row = defaultdict(list)
    for template in wordings:
        if all(word_to_id[word] in present_ids for word in template.key_words):
            in_template = np.zeros(len(vocabulary), bool)
            in_template[[word_to_id[word] for word in template.words]] = True
            hits = np.flatnonzero(in_template[word_ids])
            for row, match in _find_matches(
                template, hashes, positions[hits], rows[hits], offsets
            ):
                matches_by_row[row].append(match)

    findings = [[] for _ in range(block.num_rows)]
    for row, matches in matches_by_row.items():
        findings[row] = [
            (match.license, match.coverage, *words.span(row, match.first, match.last))
            for match in _remove_overlaps(matches)
        ]
    return block["doc_id"], findings


def _find_matches(
    template: _CompiledTemplate,
    hashes: np.ndarray,
    hits: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple[int, _Match]]:
    """Yield (row, match) pairs from left to right, given the positions of the template's words."""
    window_size = math.ceil(MAX_SPAN_RATIO * len(template.words))
    earliest_ends = hits[template.n_needed - 1 :]
    candidates = np.flatnonzero(
        earliest_ends - hits[: len(earliest_ends)] < window_size
    )
    if len(candidates):
        candidates = candidates[
            _candidate_window_mask(
                template, hashes[hits], hits, hits[candidates], window_size
            )
        ]
    resume_at = 0
    for start, row in zip(
        hits[candidates].tolist(), rows[candidates].tolist(), strict=True
    ):
        if start < resume_at:
            continue
        text_hashes = hashes[: offsets[row + 1]]
        if match := _match(template, text_hashes, start, window_size):
            # The first matching window may truncate the passage, so realign from the match start.
            match = min(
                match, _match(template, text_hashes, match.first, window_size) or match
            )
            resume_at = match.last + 1
            yield row, match


def _candidate_window_mask(
    template: _CompiledTemplate,
    hit_hashes: np.ndarray,
    hits: np.ndarray,
    starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a mask of the windows with all keywords and enough template words, in any order."""
    n_matchable = np.zeros(len(starts), np.int64)
    has_key_words = np.ones(len(starts), bool)
    for word, n_in_template in Counter(template.words).items():
        positions = hits[hit_hashes == word]
        n_in_window = np.searchsorted(
            positions, starts + window_size
        ) - np.searchsorted(positions, starts)
        n_matchable += np.minimum(n_in_window, n_in_template)
        if word in template.key_words:
            has_key_words &= n_in_window > 0
    return has_key_words & (n_matchable >= template.n_needed)


def _match(
    template: _CompiledTemplate, hashes: np.ndarray, start: int, window_size: int
) -> _Match | None:
    window = hashes[start : start + window_size].tolist()
    aligned = [position for position, _ in align(window, template.words)]
    if len(aligned) < template.n_needed or template.key_words - {
        window[i] for i in aligned
    }:
        return None
    n_missing = len(template.words) - len(aligned)
    n_inserted = aligned[-1] - aligned[0] + 1 - len(aligned)
    coverage = len(aligned) / len(template.words)
    first = start + aligned[0]
    last = start + aligned[-1]
    return _Match(
        n_missing + n_inserted - len(aligned), template.license, coverage, first, last
    )


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(matches):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
