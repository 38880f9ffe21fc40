"""Detect license texts and notices in documents with fuzzy matching.

Each template's word n-grams are winnowed (Schleimer et al., 2003) into an inverted index that is shipped to every
task. Each document n-gram is looked up in the index, and hits that agree on the template's start offset form a
candidate. A banded local alignment (Smith and Waterman, 1981) around those hits then gives the template's coverage
and the span of the match. Words are runs of letters and digits; case and punctuation are ignored.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyweave.llm.batches import WordBatch, annotate, flatten_to_bytes, split_words
from tallyweave.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    RESTRICTED,
    TEMPLATES,
    Template,
)
from tallyweave.llm.text_statistics import STOP_WORDS

# Cap the index size because it is shipped to every task.
MAX_TEMPLATE_WORDS = 500_000

# (minimum template length in words, n-gram size, winnowing window). Short templates use smaller n-grams because
# a few edits would break all of their trigrams.
_WINNOWING_PARAMS = ((48, 3, 4), (24, 3, 2), (6, 2, 1), (3, 1, 1))

# Minimum fraction of a template's fingerprints that a candidate must hit. At least one hit is always required.
_MIN_HIT_RATIO = 0.12

_WORDS_PER_ALIGNMENT = 1 << 20

# Context window searched for excluded phrases around a match, limited to the same sentence and line.
_WORDS_BEFORE, _WORDS_AFTER = 2, 4
_SENTENCE_BOUNDARY_RE = re.compile(rb"[.;!?]\S*\s|\n")

# Detects when the last word of a match is part of a longer name, such as "MIT-CMU" or "version 2.1".
_NAME_CONTINUATION_RE = re.compile(rb"-[A-Za-z0-9]|\.[1-9]")

# "All rights reserved" is treated as copyright boilerplate if a license follows within this many words.
_COPYRIGHT_WORDS = 40
FORMALITY = "formality"

# Each alignment cell is bit-packed into one integer. From high to low bits: score, matched word count, start index.
_FIELD_BITS = 20
_SCORE_UNIT = 1 << 2 * _FIELD_BITS
_MATCH_SCORE = 2 * _SCORE_UNIT + (1 << _FIELD_BITS)

_RESULT_SCHEMA = """licenses array<struct<license: string, category: string, form: string,
    coverage: double, n_added: bigint, start: bigint, end: bigint, matched_text: string>>"""
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "n_added": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "matched_text": pa.string(),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 16,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with the matches in each document's full text, ordered by position. Does not shuffle.

    Each match has the template's ``license``, ``category`` and ``form``; ``coverage``, the fraction of template
    words matched in order (at least ``min_coverage``); ``n_added``, the number of unmatched words in the span;
    ``start`` and exclusive ``end`` as zero-based code point offsets; and the ``matched_text``. The alignment may
    deviate from the index hits by ``band`` words. A single insertion or gap may span up to ``band`` words or a
    quarter of the template, whichever is larger.

    A match must contain its required words and, unless it is restricted, must not end inside a longer name. An
    excluded phrase rejects the match and any shorter match of the same license nested in it. Remaining overlaps are
    resolved by alignment score, then coverage, then template order. A "+" after a version means "or later". An
    "All rights reserved" shortly before a license is categorized as ``formality`` rather than ``restricted``.

    Null and empty texts produce an empty list, and results for long texts are not truncated. Rows are scanned
    independently, including duplicates. An existing ``licenses`` column is overwritten.
    """
    if not 0 < min_coverage <= 1 or not 0 <= band <= 1000:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and band from 0 to 1000"
        )
    return annotate(
        documents,
        text_column,
        LicenseIndex(templates, min_coverage, band).scan,
        _RESULT_SCHEMA,
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def align_template(
    template: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the score, matched word count, start and end of the template's best local alignment with each segment.

    If a segment is ``w`` words longer than the template, template word ``i`` can align with words ``i`` to ``i + w``.
    A match scores 2; a substitution, deletion or insertion scores -1.
    """
    offsets = np.arange(segments.shape[1] - len(template) + 1)
    cells = np.full((len(segments), len(offsets)), -_SCORE_UNIT)
    best = np.zeros(len(segments), np.int64)
    ends = np.zeros(len(segments), np.int64)
    for pos, word in enumerate(template):
        is_equal = segments[:, pos : pos + len(offsets)] == word
        next_cells = np.maximum(cells, pos + offsets) + np.where(
            is_equal, _MATCH_SCORE, -_SCORE_UNIT
        )
        next_cells[:, :-1] = np.maximum(next_cells[:, :-1], cells[:, 1:] - _SCORE_UNIT)
        cells = (
            np.maximum.accumulate(next_cells + offsets * _SCORE_UNIT, axis=1)
            - offsets * _SCORE_UNIT
        )
        row_max = cells.max(axis=1)
        improved = (row_max >> _FIELD_BITS) > (best >> _FIELD_BITS)
        best = np.where(improved, row_max, best)
        ends = np.where(improved, pos + cells.argmax(axis=1) + 1, ends)
    scores_and_counts, starts = np.divmod(best, 1 << _FIELD_BITS)
    return *np.divmod(scores_and_counts, 1 << _FIELD_BITS), starts, ends


@dataclass(frozen=True)
class _Match:
    """A template match spanning word indices ``[first, end)`` of a batch."""

    text: int
    template: int
    score: int
    coverage: float
    first: int
    end: int


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template with its words encoded as vocabulary IDs."""

    license: str
    category: str
    form: str
    words: np.ndarray
    required: frozenset[int]
    excluded: list[list[int]]


class LicenseIndex:
    """Inverted index over license templates.

    ``wordings`` holds the encoded templates, and ``postings`` maps each fingerprint to (template, position) pairs.
    """

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self.min_coverage, self.band = min_coverage, band
        phrases = list(
            {
                phrase
                for template in templates
                for phrase in template.excluded.split(",")
            }
        )
        texts = [template.text for template in templates]
        required = [template.required for template in templates]
        unique_words = pc.unique(
            split_words(pa.array(texts + phrases, pa.string()), "LN").vocabulary
        )
        self.vocabulary = unique_words.take(pc.sort_indices(unique_words))
        encoded_phrases = dict(zip(phrases, self._number_lists(phrases)))

        self.wordings = []
        for template, word_ids, required_ids in zip(
            templates, self._number_lists(texts), self._number_lists(required)
        ):
            if len(word_ids) < _WINNOWING_PARAMS[-1][0] or not set(required_ids) <= set(
                word_ids
            ):
                raise ValueError(
                    f"a template of {template.license} is too short, or lacks its own required words"
                )
            excluded = [
                encoded_phrases[phrase] for phrase in template.excluded.split(",")
            ]
            effective_excluded = [
                phrase
                for phrase in excluded
                if phrase and not _contains_phrase(word_ids, phrase)
            ]
            metadata = template.license, template.category, template.form
            self.wordings.append(
                _EncodedTemplate(
                    *metadata,
                    np.array(word_ids, np.int32),
                    frozenset(required_ids),
                    effective_excluded,
                )
            )
        if (
            not 0
            < sum(len(encoded_template.words) for encoded_template in self.wordings)
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"expected some templates, with at most {MAX_TEMPLATE_WORDS} words in all"
            )

        self.postings = defaultdict(list)
        self.min_hits = []
        (stop_word_ids,) = self._number_lists([" ".join(STOP_WORDS)])
        for template, encoded_template in enumerate(self.wordings):
            fingerprints = _fingerprint_template(encoded_template.words, stop_word_ids)
            self.min_hits.append(_MIN_HIT_RATIO * len(fingerprints))
            for pos, fingerprint in fingerprints:
                self.postings[fingerprint].append((template, pos))
        self.fingerprints = pa.array(list(self.postings), pa.uint64())

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, "LN")
        word_ids, (data, text_bounds) = self._numbers(words), flatten_to_bytes(texts)
        continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
        content = data.tobytes()
        valid_matches = self._not_ruled_out(
            set(self._alignments(word_ids, words.bounds)), words, word_ids, content
        )

        matches_by_text = [[] for _ in range(len(texts))]
        next_license_start = {}
        for match in reversed(
            _remove_overlapping_matches(valid_matches, len(word_ids))
        ):
            template = self.wordings[match.template]
            byte_offsets = np.array(
                [
                    text_bounds[match.text],
                    words.starts[match.first],
                    words.ends[match.end - 1],
                ]
            )
            license_id = template.license
            category = template.category
            if license_id != ALL_RIGHTS_RESERVED:
                next_license_start[match.text] = match.first
            elif (
                next_license_start.get(match.text, np.inf) - match.end
                <= _COPYRIGHT_WORDS
            ):
                category = FORMALITY
            if content.startswith(b"+", byte_offsets[2], text_bounds[match.text + 1]):
                license_id = license_id.replace("-only", "-or-later")
            text_start, *span = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            matched_text = content[byte_offsets[1] : byte_offsets[2]].decode()
            metrics = match.coverage, match.end - match.first - round(
                match.coverage * len(template.words)
            )
            matches_by_text[match.text].append(
                (
                    license_id,
                    category,
                    template.form,
                    *metrics,
                    *(span - text_start),
                    matched_text,
                )
            )
        ordered_matches = pa.array(
            [matches[::-1] for matches in matches_by_text], pa.list_(_MATCH_TYPE)
        )
        return pa.StructArray.from_arrays([ordered_matches], ["licenses"])

    def _numbers(self, words: WordBatch) -> np.ndarray:
        """Return each word's ID in the template vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.entries]
        )

    def _number_lists(self, texts: list[str]) -> list[list[int]]:
        words = split_words(pa.array(texts, pa.string()), "LN")
        return [
            word_ids.tolist()
            for word_ids in np.split(self._numbers(words), words.bounds[1:-1])
        ]

    def _hits(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> dict[int, dict[int, list[int]]]:
        """Return the start positions of index hits, grouped by text and then by fingerprint."""
        hits = defaultdict(lambda: defaultdict(list))
        starts = np.flatnonzero(word_ids >= 0)
        text_ids = np.searchsorted(bounds, starts, "right") - 1
        for ngram_size in range(1, _WINNOWING_PARAMS[0][1] + 1):
            is_valid = (starts + ngram_size <= bounds[text_ids + 1]) & (
                word_ids.take(starts + ngram_size - 1, mode="clip") >= 0
            )
            starts, text_ids = starts[is_valid], text_ids[is_valid]
            hashes = _hash_ngrams(word_ids, starts, ngram_size)
            is_hit = pc.is_in(hashes, self.fingerprints).to_numpy(zero_copy_only=False)
            for text_id, fingerprint, start in zip(
                *(values[is_hit].tolist() for values in (text_ids, hashes, starts))
            ):
                hits[text_id][fingerprint].append(start)
        return hits

    def _candidates(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate (text, band start) pairs, grouped by (template, band width)."""
        candidates = defaultdict(list)
        for text_id, hits in self._hits(word_ids, bounds).items():
            text_word_ids = word_ids[bounds[text_id] : bounds[text_id + 1]]
            present_ids = set(text_word_ids[text_word_ids >= 0].tolist())
            votes = defaultdict(Counter)
            for fingerprint, starts in hits.items():
                for template_id, pos in self.postings[fingerprint]:
                    if self.wordings[template_id].required <= present_ids:
                        votes[template_id].update(start - pos for start in starts)
            for template_id, offset_votes in votes.items():
                max_distance = max(
                    self.band, len(self.wordings[template_id].words) // 4
                )
                for min_offset, max_offset in _cluster_votes(
                    offset_votes, max_distance, self.min_hits[template_id]
                ):
                    # Round widths up so that more candidates can be aligned in one batch.
                    width = (
                        2 * self.band
                        + 4 ** -(-(max_offset - min_offset).bit_length() // 2)
                        - 1
                    )
                    candidates[template_id, width].append(
                        (text_id, min_offset - self.band)
                    )
        return candidates

    def _alignments(self, word_ids: np.ndarray, bounds: np.ndarray) -> Iterator[_Match]:
        """Yield every alignment that meets ``min_coverage``.

        A band may contain several matches, so each one is masked out and the band is searched again.
        """
        for (template_id, width), candidates in self._candidates(
            word_ids, bounds
        ).items():
            template_words = self.wordings[template_id].words
            offsets = np.arange(len(template_words) + width)
            for batch in np.array_split(
                candidates, 1 + len(candidates) * len(offsets) // _WORDS_PER_ALIGNMENT
            ):
                text_ids, band_starts = batch.T
                positions = band_starts[:, None] + offsets
                in_bounds = (positions >= bounds[text_ids, None]) & (
                    positions < bounds[text_ids + 1, None]
                )
                segments = np.where(
                    in_bounds, word_ids.take(positions, mode="clip"), -1
                )
                while (
                    can_match := np.isin(segments, template_words).sum(axis=1)
                    / len(template_words)
                    >= self.min_coverage
                ).any():
                    text_ids = text_ids[can_match]
                    band_starts = band_starts[can_match]
                    segments = segments[can_match]
                    scores, n_matched, starts, ends = align_template(
                        template_words, segments
                    )
                    is_match = (
                        coverage := n_matched / len(template_words)
                    ) >= self.min_coverage
                    match_fields = (
                        text_ids,
                        scores,
                        coverage,
                        band_starts + starts,
                        band_starts + ends,
                    )
                    for text_id, *alignment in zip(
                        *(values[is_match].tolist() for values in match_fields)
                    ):
                        yield _Match(text_id, template_id, *alignment)
                    segments[
                        ((offsets >= starts[:, None]) & (offsets < ends[:, None]))
                        | ~is_match[:, None]
                    ] = -1

    def _not_ruled_out(
        self,
        matches: set[_Match],
        words: WordBatch,
        word_ids: np.ndarray,
        content: bytes,
    ) -> list[_Match]:
        valid_matches = []
        excluded_up_to = defaultdict(int)
        for match in sorted(
            matches, key=lambda match: (match.first, -match.end, match.template)
        ):
            template = self.wordings[match.template]
            if not template.required.issubset(
                word_ids[match.first : match.end].tolist()
            ):
                continue
            if self._is_excluded(match, words, word_ids, content):
                excluded_up_to[template.license] = max(
                    excluded_up_to[template.license], match.end
                )
            is_license_name = (
                template.form in ("notice", "tag") and template.category != RESTRICTED
            )
            at_text_end = match.end == words.bounds[match.text + 1]
            is_partial_name = (
                is_license_name
                and not at_text_end
                and _NAME_CONTINUATION_RE.match(content, words.ends[match.end - 1])
            )
            if match.end > excluded_up_to[template.license] and not is_partial_name:
                valid_matches.append(match)
        return valid_matches

    def _is_excluded(
        self, match: _Match, words: WordBatch, word_ids: np.ndarray, content: bytes
    ) -> bool:
        template, (text_start, text_end) = (
            self.wordings[match.template],
            words.bounds[match.text : match.text + 2],
        )

        def continues_sentence(pos: int) -> bool:
            return text_start < pos < text_end and not _SENTENCE_BOUNDARY_RE.search(
                content, words.ends[pos - 1], words.starts[pos]
            )

        start, end = match.first, match.end
        while start > match.first - _WORDS_BEFORE and continues_sentence(start):
            start -= 1
        while end < match.end + _WORDS_AFTER and continues_sentence(end):
            end += 1
        context = word_ids[start:end].tolist()
        return any(_contains_phrase(context, phrase) for phrase in template.excluded)


def _contains_phrase(word_ids: list[int], phrase: list[int]) -> bool:
    return phrase[0] in word_ids and any(
        word_ids[i : i + len(phrase)] == phrase for i in range(len(word_ids))
    )


def _hash_ngrams(
    word_ids: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes ^ hashes >> 29) * 0xD6E8FEB86659FD93 + word_ids[
            starts + offset
        ].astype(np.uint64)
    return hashes * 0x9E3779B97F4A7C15


def _fingerprint_template(
    word_ids: np.ndarray, stop_word_ids: list[int]
) -> list[tuple[int, int]]:
    """Return (position, hash) pairs for a template's winnowed n-grams, dropping uninformative ones if others remain.

    N-grams made only of stop words match everywhere, and those repeated in the template give an ambiguous offset.
    """
    ngram_size, window = next(
        params for min_words, *params in _WINNOWING_PARAMS if len(word_ids) >= min_words
    )
    hashes = _hash_ngrams(
        word_ids, np.arange(len(word_ids) - ngram_size + 1), ngram_size
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    positions = winnow(hashes, window)
    is_informative = (
        (counts[inverse] == 1)
        & ~sliding_window_view(np.isin(word_ids, stop_word_ids), ngram_size).all(axis=1)
    )[positions]
    positions = positions[is_informative] if is_informative.any() else positions
    return list(zip(positions.tolist(), hashes[positions].tolist()))


def _cluster_votes(
    votes: Counter, max_distance: int, min_votes: float
) -> Iterator[tuple[int, int]]:
    """Greedily cluster offsets within ``max_distance`` of the most common unassigned offset.

    Yields the minimum and maximum offset of each cluster that has at least ``min_votes`` votes.
    """
    offsets = sorted(votes)
    for center, _ in votes.most_common():
        if center in votes:
            neighbors = offsets[
                bisect_left(offsets, center - max_distance) : bisect_right(
                    offsets, center + max_distance
                )
            ]
            cluster = [offset for offset in neighbors if offset in votes]
            if sum(map(votes.pop, cluster)) >= min_votes:
                yield cluster[0], cluster[-1]


def _remove_overlapping_matches(
    matches: Iterable[_Match], n_words: int
) -> list[_Match]:
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first, m.end)
    ):
        if not is_covered[match.first : match.end].any():
            is_covered[match.first : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
