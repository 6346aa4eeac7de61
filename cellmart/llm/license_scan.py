"""Detect license texts and notices using winnowed fingerprints and banded alignment.

Each template is fingerprinted by taking the minimum hash in every window of its word trigrams (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Every trigram of a document is looked up in an inverted index of these
fingerprints. If enough of a template's fingerprints match, the template is aligned with the document word by word,
extending from a shared fingerprint in both directions within a fixed band. No shuffle is required.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellmart.llm.blocks import as_bytes, map_texts
from cellmart.llm.license_templates import TEMPLATES, Template
from cellmart.llm.words import (
    NON_ALPHANUMERIC,
    hash_ngrams,
    split_words,
    find_word_offsets,
)

# Any five consecutive words shared by a text and a template contain one of the template's fingerprints.
_RUN_WORDS, _WINDOW = 3, 3

# Minimum fraction of a template's fingerprints that must match for it to be an alignment candidate.
_CANDIDATE_SHARE = 0.1

# Per-word alignment scores, and the maximum drift in words from the seed fingerprint's diagonal.
_MATCH, _MISMATCH, _GAP, _BAND = 2, -1, -1, 24

_FILTER_BITS = 20
_MAX_TEMPLATE_CHARS = 16 << 20


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's minimum hash, rightmost on ties. Short inputs form a single window."""
    window = min(window, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def extend_alignment(
    template: Sequence[int], text: Sequence[int], band: int = _BAND
) -> tuple[int, int, int]:
    """Return (score, matched words, text words consumed) for the best prefix alignment of two sequences."""
    unreachable = (-math.inf, 0)
    prev_row = {col: (col * _GAP, 0) for col in range(min(band, len(text)) + 1)}
    best = (0, 0, 0)
    for row, word in enumerate(template, 1):
        curr_row, left = {}, unreachable
        for col in range(max(row - band, 0), min(row + band, len(text)) + 1):
            score, matched = prev_row.get(col - 1, unreachable)
            diagonal = (
                (score + _MATCH, matched + 1)
                if col and text[col - 1] == word
                else (score + _MISMATCH, matched)
            )
            score, matched = max(left, prev_row.get(col, unreachable))
            curr_row[col] = left = max(diagonal, (score + _GAP, matched))
            if left[0] > best[0]:
                best = (*left, col)
        prev_row = curr_row
    return best


def _replace_unicode_symbols(texts: pa.Array) -> list[bytes]:
    """Replace curly quotes, dashes and similar symbols with spaces so they split words like their ASCII forms."""
    return as_bytes(
        pc.replace_substring_regex(texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " ")
    )


def _hash_words(text: str) -> np.ndarray:
    return split_words(
        _replace_unicode_symbols(pa.array([text])), NON_ALPHANUMERIC
    ).hashes()


@dataclass(frozen=True)
class _Alignment:
    template: int
    score: int
    coverage: float
    first: int
    end: int


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = []
        self._phrases = []
        self._least_fingerprints = []
        self._index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_idx, template in enumerate(templates):
            word_hashes = _hash_words(template.text)
            ngrams = hash_ngrams(word_hashes, _RUN_WORDS)
            fingerprint_offsets = winnow(ngrams, _WINDOW).tolist()
            for offset in fingerprint_offsets:
                self._index[int(ngrams[offset])].append((template_idx, offset))
            self._words.append(word_hashes.tolist())
            self._phrases.append(
                [
                    _hash_words(phrase).tobytes()
                    for phrase in re.findall(r"\[([^]]*)]", template.text)
                ]
            )
            self._least_fingerprints.append(_CANDIDATE_SHARE * len(fingerprint_offsets))
        # Prefilter on the leading hash bits to reject most n-grams before the index lookup.
        self._may_be_indexed = np.zeros(1 << _FILTER_BITS, np.bool_)
        self._may_be_indexed[
            [fingerprint >> (64 - _FILTER_BITS) for fingerprint in self._index]
        ] = True

    def __call__(self, block: pa.Array) -> Iterator[list[tuple]]:
        texts = _replace_unicode_symbols(block)
        words = split_words(texts, NON_ALPHANUMERIC)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        ngrams = hash_ngrams(hashes, _RUN_WORDS)
        hits = np.flatnonzero(
            self._may_be_indexed[ngrams >> np.uint64(64 - _FILTER_BITS)]
        )

        seeds: list[dict[int, list[tuple[int, int]]]] = [
            defaultdict(list) for _ in texts
        ]
        for position, text_idx, ngram in zip(
            hits.tolist(), words.texts_of(hits), ngrams[hits].tolist(), strict=True
        ):
            if position + _RUN_WORDS <= bounds[text_idx + 1]:
                for template_idx, offset in self._index.get(ngram, ()):
                    seeds[text_idx][template_idx].append(
                        (position - bounds[text_idx], offset)
                    )

        for text_idx, text in enumerate(texts):
            text_hashes = hashes[bounds[text_idx] : bounds[text_idx + 1]]
            matches = [
                match
                for candidate in seeds[text_idx].items()
                for match in self._align(text_hashes, *candidate)
            ]
            yield self._report(text, matches) if matches else []

    def _has_phrases(self, template_idx: int, word_hashes: np.ndarray) -> bool:
        return all(
            phrase in word_hashes.tobytes() for phrase in self._phrases[template_idx]
        )

    def _align(
        self, text: np.ndarray, template_idx: int, seeds: list[tuple[int, int]]
    ) -> Iterator[_Alignment]:
        """Yield each occurrence of a template, given the (text position, template offset) of shared fingerprints."""
        if (
            len({offset for _, offset in seeds})
            < self._least_fingerprints[template_idx]
        ):
            return
        template = self._words[template_idx]
        end_by_diagonal = {}
        for pos, offset in seeds:
            low = max(pos - offset - _BAND, 0)
            high = pos - offset + len(template) + _BAND
            if pos < end_by_diagonal.get(pos - offset, 0) or not self._has_phrases(
                template_idx, text[low:high]
            ):
                continue
            backward = extend_alignment(
                template[:offset][::-1], text[low:pos][::-1].tolist()
            )
            forward = extend_alignment(template[offset:], text[pos:high].tolist())
            start = pos - backward[2]
            end = pos + forward[2]
            coverage = (backward[1] + forward[1]) / len(template)
            end_by_diagonal[pos - offset] = end
            if coverage >= self._min_coverage and self._has_phrases(
                template_idx, text[start:end]
            ):
                yield _Alignment(
                    template_idx, backward[0] + forward[0], coverage, start, end
                )

    def _report(self, text: bytes, candidates: list[_Alignment]) -> list[tuple]:
        """Keep the best of any overlapping alignments and return the matches with spans in code points."""
        starts, ends = find_word_offsets(text, NON_ALPHANUMERIC)
        continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        covered = np.zeros(len(starts), np.bool_)
        matches = []
        for match in sorted(
            candidates,
            key=lambda match: (
                -match.score,
                -match.coverage,
                match.template,
                match.first,
            ),
        ):
            if not covered[match.first : match.end].any():
                covered[match.first : match.end] = True
                span = np.array([starts[match.first], ends[match.end - 1]])
                start, end = (span - np.searchsorted(continuation_bytes, span)).tolist()
                template = self._templates[match.template]
                matches.append(
                    (start, end, template.license, template.form, match.coverage)
                )
        return sorted(matches)


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add or replace a ``license_matches`` column listing the licenses detected in each document.

    Each match has a ``start`` and exclusive ``end`` in code points, a ``license``, a ``form`` and a ``coverage``:
    the fraction of template words matched in order, which must be at least ``min_coverage``. Matching ignores
    ASCII case, punctuation and line breaks. Texts are never truncated, and matches are sorted by start.
    Overlaps resolve to the best alignment, with ties going to the earlier template. Null and empty texts have
    no matches. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            "the templates are too large to be sent to every task; scan with a part at a time"
        )
    if any(len(_hash_words(template.text)) < _RUN_WORDS for template in templates):
        raise ValueError(f"a template needs at least {_RUN_WORDS} words")
    scanner_factory = functools.partial(_LicenseScanner, tuple(templates), min_coverage)
    match_schema = "struct<start: long, end: long, license: string, form: string, coverage: double>"
    return documents.withColumn(
        "license_matches", map_texts(text, scanner_factory, f"array<{match_schema}>")
    )
