"""Seed-based filtering of candidate regions, and passage alignment within those regions.

A passage starts and ends with a seed that also occurs in its source. It can bridge a gap between
shared seeds if the matches on each side offset the gap penalty, or if both sides combined offset it
with every word in the gap counted as an edit. The filters use the best-case penalty for each gap,
so they never discard such a passage.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_digest

from rostervault.llm.chaining import Aligner, Alignment, Match, chain_merged_matches

Span = tuple[int, int]

# Whitespace that str.split() recognizes but bytes.split() does not.
_OTHER_SPACE = re.compile(
    r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
_POSITION_MASK = 0xFFFF_FFFF
_ROUNDING_TOLERANCE = 1e-3
# Seed hash bits used as the lookup key. A collision only adds a candidate that fails verification.
_KEY_MASK = np.uint64(0xFFFF_FFFF_FF00_0000)
# Hits are enumerated in batches when there are more than this many.
_HITS_PER_BATCH = 1 << 19
# A search clears its span caches when their combined size exceeds this limit.
_CACHE_SIZE = 64


@dataclass(frozen=True)
class PassageRule:
    min_words: int
    seed_words: int
    min_identity: float

    @property
    def edit_cost(self) -> float:
        """Lower bound on the alignment's edit penalty, capped to keep sums exact."""
        return self.min_identity / max(1 - self.min_identity, 1 / self.min_words)

    @property
    def min_source_words(self) -> int:
        """Minimum source length. A source only has to contain the passage's matching words."""
        return int(self.min_words * self.min_identity)

    def stretches(
        self, positions: np.ndarray, min_span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of candidate passage regions, given sorted seed positions.

        The upper 32 bits of a position may hold the index of its text.
        """
        return self.stretches_of_runs(positions, positions + self.seed_words, min_span)

    def stretches_of_runs(
        self, starts: np.ndarray, ends: np.ndarray, min_span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate regions as in `stretches`, given sorted runs of seeds."""
        if not len(starts):
            return starts, ends
        width = self.seed_words
        starts, ends = _joined(starts, ends, starts[1:] > ends[:-1])
        lengths = ends - starts
        gaps = starts[1:] - ends[:-1]
        min_edits = (gaps + width - 1) / width
        is_text_boundary = np.diff(starts >> 32) > 0
        penalties = self.edit_cost * min_edits - (width - 1) * (min_edits - 1)
        penalties[is_text_boundary] = (ends & _POSITION_MASK).max()
        end_scores = np.cumsum(lengths - np.append(0, penalties))
        start_scores = end_scores - lengths
        best_left = (end_scores - np.minimum.accumulate(start_scores))[
            :-1
        ] + _ROUNDING_TOLERANCE
        best_right = (np.maximum.accumulate(end_scores[::-1])[::-1] - start_scores)[
            1:
        ] + _ROUNDING_TOLERANCE
        can_bridge = (np.minimum(best_left, best_right) >= penalties) | (
            best_left + best_right >= self.edit_cost * gaps
        )
        starts, ends = _joined(starts, ends, is_text_boundary | ~can_bridge)
        is_long_enough = ends - starts >= min_span
        return starts[is_long_enough], ends[is_long_enough]


def uncovered_word_mask(num_words: int, passages: Iterable[Span]) -> np.ndarray:
    """Return a mask over the first ``num_words`` words, true where no passage covers the word."""
    is_uncovered = np.ones(num_words, bool)
    for start, end in passages:
        is_uncovered[max(start, 0) : end] = False
    return is_uncovered


def word_hashes(text: str) -> np.ndarray:
    words = _OTHER_SPACE.sub(" ", text.lower()).encode().split()
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash all ``width``-word n-grams by combining shorter ones, at most doubling n per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * np.uint64(0x9E37_79B9_7F4A_7C15)
        hashes = (mixed ^ mixed >> 29) + hashes[step:]
        current_width = current_width + step
    return hashes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)


def merge_diagonal_hits(hits: np.ndarray, width: int) -> list[Match]:
    """Merge overlapping hits. Each hit is a position with its diagonal in the upper 32 bits."""
    hits = np.sort(hits)
    return _as_matches(*_joined(hits, hits + width, np.diff(hits) > width))


@dataclass(frozen=True)
class Piece:
    """Word and seed hashes for a text segment beginning at word offset ``start``."""

    start: int
    words: np.ndarray
    seeds: np.ndarray

    @classmethod
    def of(cls, text: str, rule: PassageRule) -> "Piece":
        words = word_hashes(text)
        return cls(0, words, ngram_hashes(words, rule.seed_words))

    @property
    def keys(self) -> np.ndarray:
        return (self.seeds & _KEY_MASK).view(np.int64)

    @cached_property
    def distinct_keys(self) -> np.ndarray:
        return _sorted_unique(self.keys)

    @cached_property
    def sorted_seeds(self) -> np.ndarray:
        return np.sort(self.seeds)

    @cached_property
    def sorted_words(self) -> np.ndarray:
        return np.sort(self.words)

    @cached_property
    def hashes(self) -> frozenset[int]:
        """Distinct word and seed hashes, which are all `parts_like` uses from the other piece."""
        return frozenset(
            _sorted_unique(np.concatenate([self.words, self.seeds])).tolist()
        )

    def part(self, start: int, end: int, rule: PassageRule) -> "Piece":
        seeds = self.seeds[start : end - rule.seed_words + 1]
        return Piece(self.start + int(start), self.words[start:end], seeds)

    def places_shared_with(self, other: "Piece") -> np.ndarray:
        return _isin_sorted(self.seeds, other.sorted_seeds).nonzero()[0]

    def parts_like(
        self, other: "Piece", min_span: int, rule: PassageRule
    ) -> Iterator["Piece"]:
        """Yield segments that meet the identity threshold, treating words in ``other`` as matches."""
        starts = self.places_shared_with(other)
        if not len(starts) or starts[-1] + rule.seed_words - starts[0] < min_span:
            return
        if starts[-1] - starts[0] < len(starts):
            yield self.part(starts[0], starts[-1] + rule.seed_words, rule)
            return
        ends = starts + rule.seed_words
        scores = np.where(
            _isin_sorted(self.words, other.sorted_words), 1, -rule.edit_cost
        ).cumsum()
        best_end_scores = np.maximum.accumulate(scores[ends[::-1] - 1])
        ends = ends[::-1][
            best_end_scores.searchsorted(scores[starts] - 1 - _ROUNDING_TOLERANCE)
        ]
        is_long_enough = ends - starts >= min_span
        starts = starts[is_long_enough]
        ends = np.maximum.accumulate(ends[is_long_enough])
        for start, end in zip(*_joined(starts, ends, starts[1:] >= ends[:-1])):
            yield self.part(start, end, rule)


class PassageSearch:
    """Searches sources for passages that match words not yet covered by the ``known`` passages."""

    def __init__(self, query: Piece, known: list[Span], rule: PassageRule):
        self.whole = query
        self.known = list(known)
        self._rule = rule
        self._is_open = uncovered_word_mask(len(query.words), known)
        self._parts, self._refuted = {}, set()

    def is_open(self, start: int = 0, end: int | None = None) -> bool:
        return np.count_nonzero(self._is_open[start:end]) > 0

    def candidates(
        self, key_ranks: np.ndarray, source_ids: np.ndarray, page: int
    ) -> tuple[np.ndarray, int | None]:
        """Return the candidates' source ids, starts and ends, and the id to resume from, if any.

        ``source_ids`` holds the next ``page`` ids in the posting list of each distinct key, which
        is identified by its rank. If a key's page is full, any later id may also contain that key.
        Candidates are complete up to the first id where such keys alone could form a passage, or
        for all ids if they never can.
        """
        rule = self._rule
        key_indices = self.whole.distinct_keys.searchsorted(self.whole.keys)
        ids = _sorted_unique(source_ids)
        sizes = np.bincount(key_ranks, minlength=len(self.whole.distinct_keys))
        postings = np.sort(key_ranks << 32 | ids.searchsorted(source_ids))
        sentinel = len(ids) + 1
        page_ends = np.where(
            sizes < page, sentinel, (postings[sizes.cumsum() - 1] & _POSITION_MASK) + 1
        )[key_indices]

        def could_miss_passage(source_index: int) -> bool:
            spans = rule.stretches(
                np.flatnonzero(page_ends <= source_index), rule.min_words
            )
            return bool(_count_in_ranges(self._is_open, *spans).any())

        num_sources = len(ids)
        next_id = None
        cutoffs = _sorted_unique(page_ends[page_ends < sentinel])
        if len(cutoffs) and could_miss_passage(cutoffs[-1]):
            num_sources = int(
                cutoffs[bisect_left(cutoffs, True, key=could_miss_passage)]
            )
            next_id = int(ids[num_sources - 1]) + 1
        candidates = np.hstack(
            list(self._candidates(key_indices, postings, page_ends, num_sources))
        )
        candidates[0] = ids[candidates[0]]
        return candidates, next_id

    def passages(self, source: Piece, spans: Iterable[Span]) -> Iterator[Alignment]:
        """Yield passages that cover new words, given a source and its candidate spans."""
        rule = self._rule
        query = self.whole
        is_uncovered = self._is_open
        if not any(self._could_align(span, source) for span in spans):
            return
        for start, end in zip(
            *rule.stretches(query.places_shared_with(source), rule.min_words)
        ):
            if not self.is_open(start, end):
                continue
            for query_part, source_part in _narrow_candidate_pairs(
                query.part(start, end, rule), source, is_uncovered, rule
            ):
                for alignment in _align_uncovered_words(
                    query_part, source_part, is_uncovered[query_part.start :], rule
                ):
                    self.known.append(
                        (
                            query_part.start + alignment.start,
                            query_part.start + alignment.end,
                        )
                    )
                    yield alignment.moved(query_part.start, source_part.start)

    def _could_align(self, span: Span, source: Piece) -> bool:
        """Check whether any uncovered words remain after narrowing the span against the source.

        Rejections are cached, since sources that lack the same words fail in the same way.
        """
        rule, is_uncovered = self._rule, self._is_open
        if len(self._parts) + len(self._refuted) > _CACHE_SIZE:
            self._parts, self._refuted = {}, set()
        if span not in self._parts:
            self._parts[span] = None
            return any(
                _narrow_candidate_pairs(
                    self.whole.part(*span, rule), source, is_uncovered, rule
                )
            )
        piece = self._parts[span] = self._parts[span] or self.whole.part(*span, rule)
        cache_key = span, piece.hashes & source.hashes
        if cache_key in self._refuted:
            return False
        parts = piece.parts_like(source, rule.min_words, rule)
        if any(
            self.is_open(part.start, part.start + len(part.words)) for part in parts
        ):
            return any(_narrow_candidate_pairs(piece, source, is_uncovered, rule))
        self._refuted.add(cache_key)
        return False

    def _candidates(
        self,
        key_indices: np.ndarray,
        postings: np.ndarray,
        page_ends: np.ndarray,
        num_sources: int,
    ) -> Iterator[np.ndarray]:
        """Yield ordered batches of source indices with their candidate regions' starts and ends."""
        rule = self._rule
        run_starts = np.flatnonzero(
            np.append(True, key_indices[1:] != key_indices[:-1])
        )
        run_ends = np.append(run_starts[1:], len(key_indices)) + rule.seed_words - 1
        keys = key_indices[run_starts] << 32
        page_ends = page_ends[run_starts]
        ranges = [(0, num_sources)]
        run_ids = np.arange(len(run_starts))
        while ranges:
            low, high = ranges.pop()
            offsets = postings.searchsorted(keys + low)
            unfetched_starts = page_ends.clip(low, high)
            sizes = postings.searchsorted(keys + high) - offsets
            unfetched_sizes = high - unfetched_starts
            if sizes.sum() + unfetched_sizes.sum() > _HITS_PER_BATCH and high - low > 1:
                ranges += [((low + high) // 2, high), (low, (low + high) // 2)]
                continue
            known_hits = postings[concat_ranges(offsets, sizes)] << 32 | run_ids.repeat(
                sizes
            )
            possible_hits = concat_ranges(
                unfetched_starts, unfetched_sizes
            ) << 32 | run_ids.repeat(unfetched_sizes)
            hits = np.sort(np.concatenate([known_hits, possible_hits]))
            source_bits = hits & ~_POSITION_MASK
            hits = hits & _POSITION_MASK
            starts = source_bits | run_starts[hits]
            ends = source_bits | run_ends[hits]
            starts, ends = rule.stretches_of_runs(starts, ends, rule.min_words)
            candidates = np.array(
                [starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK]
            )
            yield candidates[:, _count_in_ranges(self._is_open, *candidates[1:]) > 0]


def _narrow_candidate_pairs(
    query: Piece, source: Piece, is_uncovered: np.ndarray, rule: PassageRule
) -> Iterator[tuple[Piece, Piece]]:
    """Trim query and source against each other, yielding segment pairs with uncovered words."""
    queue = [(query, source)]
    for query, source in queue:
        for query_part in query.parts_like(source, rule.min_words, rule):
            if is_uncovered[
                query_part.start : query_part.start + len(query_part.words)
            ].any():
                for source_part in source.parts_like(
                    query_part, rule.min_source_words, rule
                ):
                    if len(source_part.words) == len(source.words):
                        yield query_part, source_part
                    else:
                        queue.append((query_part, source_part))


def _align_uncovered_words(
    query: Piece, source: Piece, is_uncovered: np.ndarray, rule: PassageRule
) -> list[Alignment]:
    """Return alignments that cover new words, updating ``is_uncovered`` in place.

    Matches outside the chains are extended individually.
    """
    vocabulary = np.sort(np.concatenate([query.words, source.words]))
    sequences = (
        vocabulary.searchsorted(piece.words).tolist() for piece in (query, source)
    )
    aligner = Aligner(*sequences, rule.min_identity)
    alignments = []
    matches = _find_seed_matches(query.seeds, source.seeds, rule.seed_words)

    def align_chain(chain: list[Match]) -> bool:
        initial_count = len(alignments)
        for alignment in aligner.along(chain, rule.min_words):
            if is_uncovered[alignment.start : alignment.end].any():
                is_uncovered[alignment.start : alignment.end] = False
                alignments.append(alignment)
        return len(alignments) > initial_count

    def rank_uncovered_matches(match_indices: Iterable[int]) -> list[int]:
        indices = np.fromiter(match_indices, np.int64)
        counts = _count_in_ranges(
            is_uncovered[: len(query.words)], starts[indices], ends[indices]
        )
        return indices[counts.argsort(kind="stable")[(counts == 0).sum() :]].tolist()

    for chain in chain_merged_matches(matches, rule.min_words):
        align_chain(chain)
    if not is_uncovered[: len(query.words)].any():
        return alignments
    starts = np.array([match.place for match in matches])
    ends = starts + np.array([match.width for match in matches])
    pending = rank_uncovered_matches(range(len(matches)))
    while pending:
        if align_chain([matches[pending.pop()]]):
            pending = rank_uncovered_matches(pending)
    return alignments


def _find_seed_matches(
    query: np.ndarray, source: np.ndarray, width: int
) -> list[Match]:
    """Find all matches between two seed arrays, merging those that overlap on a diagonal."""
    # Enumerate only the first and last hit of each contiguous run on a diagonal.
    first_hits = _find_run_starts(query, source)
    last_hits = _find_run_starts(query[::-1], source[::-1])
    last_hits = ((len(source) - len(query) << 32) + len(query) - 1 - last_hits)[::-1]
    return _as_matches(
        *_joined(first_hits, last_hits + width, first_hits[1:] > last_hits[:-1] + width)
    )


def _find_run_starts(query: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return the first hit of each diagonal run between two seed arrays, in sorted order."""
    all_seeds = np.concatenate([query, source])
    ranks = np.sort(all_seeds).searchsorted(all_seeds)
    prev_ranks = np.append(len(all_seeds), ranks[:-1])
    prev_ranks[len(query)] = len(all_seeds) + 1
    pairs = ranks << 32 | prev_ranks
    seed_keys = ranks[: len(query)] << 32
    order = pairs[len(query) :].argsort()
    query_pairs = pairs[: len(query)]
    bounds = pairs[len(query) :][order].searchsorted(
        [seed_keys, query_pairs + 1, query_pairs, seed_keys | _POSITION_MASK]
    )
    starts = bounds[:2].ravel()
    sizes = (bounds[2:] - bounds[:2]).ravel()
    positions = (np.arange(len(sizes)) % len(query)).repeat(sizes)
    return np.sort(order[concat_ranges(starts, sizes)] - positions << 32 | positions)


def _as_matches(starts: np.ndarray, ends: np.ndarray) -> list[Match]:
    positions = starts & _POSITION_MASK
    columns = np.array([positions, positions + (starts >> 32), ends - starts])
    return [*map(Match, *columns.tolist())]


def _joined(
    starts: np.ndarray, ends: np.ndarray, is_boundary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive spans, except where ``is_boundary`` separates them."""
    return (
        np.concatenate([starts[:1], starts[1:][is_boundary]]),
        np.concatenate([ends[:-1][is_boundary], ends[-1:]]),
    )


def _count_in_ranges(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = np.flatnonzero(mask)
    return positions.searchsorted(ends) - positions.searchsorted(starts)


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
