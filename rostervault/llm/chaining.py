"""Collinear chaining of matches between two word sequences, and seed-and-extend alignment."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

# Chain score penalty per skipped word in either sequence. Each matched word scores 1.
_GAP_COST = 0.05
# Maximum overlap, in words, between adjacent matches in a chain. Overlaps occur around insertions.
_OVERLAP = 4
# X-drop threshold: stop extending once the score falls this many edits below the best score.
_MAX_SETBACK = 8
# Maximum number of cached extensions, and the context window, in words, that each must fit in.
_KNOWN_EXTENSIONS, _CONTEXT = 4096, 128


class Match(NamedTuple):
    """A match of ``width`` words, at ``place`` in the text and ``source_place`` in the source."""

    place: int
    source_place: int
    width: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def identity(self) -> float:
        return self.matches / (self.matches + self.edits)

    def moved(self, offset: int, source_offset: int) -> "Alignment":
        source_span = self.source_start + source_offset, self.source_end + source_offset
        return Alignment(
            self.start + offset,
            self.end + offset,
            *source_span,
            self.matches,
            self.edits,
        )


class _PrefixMaxima:
    """Fenwick tree for prefix-maximum queries over (score, match index), keyed by end position."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, position + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_of_first(self, prefix_length: int) -> tuple[float, int]:
        nodes, best = self._nodes, self._nodes[0]
        while prefix_length:
            if nodes[prefix_length] > best:
                best = nodes[prefix_length]
            prefix_length &= prefix_length - 1
        return best


def _MaxFenwickTree(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and each predecessor index (-1 if none).

    ``matches`` must be sorted. The gap cost is linear, so it decomposes into one term for the end
    of a match and one for the start of the next (Abouelhoda and Ohlebusch, 2005). A sweep over the
    text then needs only a prefix-maximum query on source end positions, and runs in O(n log n).
    """
    min_steps = [max(match.width - _OVERLAP, 1) for match in matches]
    ends = [
        (m.place + step, m.source_place + step) for m, step in zip(matches, min_steps)
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _PrefixMaxima(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while pending and ends[pending[-1]][0] <= match.place:
            idx = pending.pop()
            entry = scores[idx] + _GAP_COST * sum(ends[idx]), idx
            tree.offer(bisect_left(source_ends, ends[idx][1]), entry)
        best_score, prev_idx = tree.best_of_first(
            bisect_right(source_ends, match.source_place)
        )
        gain = best_score - _GAP_COST * (match.place + match.source_place)
        scores.append(match.width + max(gain, 0))
        predecessors.append(prev_idx if gain > 0 else -1)
    return scores, predecessors


def find_collinear_chains(
    seeds: Iterable[tuple[int, int, int]], min_span: int
) -> list[list[Match]]:
    """Return chains over distinct text spans of at least ``min_span`` words, best score first.

    A chain that continues from the end of a higher-scoring chain is appended to it.
    """
    return chain_merged_matches(merge_overlapping_seeds(seeds), min_span)


def chain_merged_matches(
    merged_matches: Iterable[Match], min_span: int
) -> list[list[Match]]:
    """Chain matches that are already merged. See `find_collinear_chains`."""
    matches = sorted(merged_matches)
    scores, predecessors = _MaxFenwickTree(matches)
    chains_by_end, visited, covered = {}, set(), set()
    for end_idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        reversed_chain, idx = [], end_idx
        while idx >= 0 and idx not in visited and matches[idx].place not in covered:
            visited.add(idx)
            reversed_chain.append(matches[idx])
            idx = predecessors[idx]
        if reversed_chain:
            span = range(
                reversed_chain[-1].place,
                reversed_chain[0].place + reversed_chain[0].width,
            )
            if len(span) >= min_span:
                covered.update(span)
                chains_by_end[end_idx] = (
                    chains_by_end.pop(idx, []) + reversed_chain[::-1]
                )
    return list(chains_by_end.values())


def align_chain(
    words: list[str],
    source: list[str],
    chain: Iterable[Match],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Return the local alignments along a chain that meet ``min_words`` and ``min_identity``.

    Each match is extended in both directions to its best-scoring endpoints. The edit cost is set so
    that a span with exactly ``min_identity`` scores zero. Alignments separated by a long gap are
    merged if either is too short on its own and the result still meets ``min_identity``.
    """
    return Aligner(words, source, min_identity).along(chain, min_words)


class Aligner:
    """Reusable form of `align_chain` for multiple chains between the same two texts."""

    def __init__(self, words: list[str], source: list[str], min_identity: float):
        edit_cost = min_identity / max(1 - min_identity, 1e-9)
        self._lengths = (len(words), len(source))
        self._min_identity = min_identity
        self._forwards = _ExtensionCache(words, source, edit_cost)
        self._backwards = _ExtensionCache(words[::-1], source[::-1], edit_cost)

    def along(self, chain: Iterable[Match], min_words: int) -> list[Alignment]:
        (length, source_length), alignments = self._lengths, []
        for pos, source_pos, _ in chain:
            prev_end = alignments[-1].end if alignments else 0
            if pos < prev_end:
                continue
            left = self._backwards.at(
                length - pos, source_length - source_pos, length - prev_end
            )
            right = self._forwards.at(pos, source_pos, length)
            alignment = Alignment(
                pos - left.words,
                pos + right.words,
                source_pos - left.source_words,
                source_pos + right.source_words,
                left.matches + right.matches,
                left.edits + right.edits,
            )
            if alignments and (
                merged := _try_merge_alignments(
                    alignments[-1], alignment, min_words, self._min_identity
                )
            ):
                alignments[-1] = merged
            elif alignment.matches:
                alignments.append(alignment)
        return [
            alignment
            for alignment in alignments
            if alignment.end - alignment.start >= min_words
        ]


def merge_overlapping_seeds(seeds: Iterable[tuple[int, int, int]]) -> Iterator[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into single matches."""
    by_diagonal = sorted(
        (source_pos - pos, pos, width) for pos, source_pos, width in seeds
    )
    run = None
    for diagonal, pos, width in by_diagonal:
        if (
            run
            and diagonal == run.source_place - run.place
            and pos <= run.place + run.width
        ):
            run = Match(
                run.place, run.source_place, max(run.width, pos + width - run.place)
            )
            continue
        if run:
            yield run
        run = Match(pos, pos + diagonal, width)
    if run:
        yield run


def _try_merge_alignments(
    first: Alignment, second: Alignment, min_words: int, min_identity: float
) -> Alignment | None:
    gaps = second.start - first.end, second.source_start - first.source_end
    if (
        min(first.end - first.start, second.end - second.start) >= min_words
        or min(gaps) < 0
    ):
        return None
    matches = first.matches + second.matches
    edits = first.edits + second.edits + max(gaps)
    merged = first._replace(
        end=second.end, source_end=second.source_end, matches=matches, edits=edits
    )
    return merged if second.matches and merged.identity >= min_identity else None


class _Extension(NamedTuple):
    score: float
    words: int
    source_words: int
    matches: int
    edits: int


class _ExtensionCache:
    """Memoizes `_extend_alignment` by lookahead context, which often recurs in repetitive texts."""

    def __init__(self, words: list[str], source: list[str], edit_cost: float):
        self._texts = (tuple(words), tuple(source))
        self._edit_cost = edit_cost
        self._known = {}

    def at(self, start: int, source_start: int, stop: int) -> _Extension:
        words, source = self._texts
        lookahead = (
            words[start : start + _CONTEXT],
            source[source_start : source_start + _CONTEXT],
        )
        cache_key = lookahead, min(stop - start, _CONTEXT)
        best = self._known.get(cache_key)
        if best is None:
            best, words_read = _extend_alignment(
                words, source, start, source_start, stop, self._edit_cost
            )
            if words_read < _CONTEXT and len(self._known) < _KNOWN_EXTENSIONS:
                self._known[cache_key] = best
        return best


def _is_dead_end(
    words: list[str], source: list[str], pos: int, source_pos: int
) -> bool:
    """Return whether an extension would hit the X-drop threshold before matching another word."""
    window = _MAX_SETBACK + 2
    return set(words[pos : pos + window]).isdisjoint(
        source[source_pos : source_pos + window]
    )


def _extend_alignment(
    words: list[str],
    source: list[str],
    start: int,
    source_start: int,
    stop: int,
    edit_cost: float,
) -> tuple[_Extension, int]:
    """Extend an alignment from two positions using furthest-reaching paths (Zhang et al., 2000).

    Return the best extension and an upper bound on the number of words read from either sequence.
    """
    best = _Extension(0.0, 0, 0, 0, 0)
    furthest = start
    frontier = {source_start - start: (start, 0)}
    for edits in count():
        next_frontier = {}
        for diag, (pos, matches) in frontier.items():
            limit, end = min(stop, len(source) - diag), pos
            while end < limit and words[end] == source[end + diag]:
                end += 1
            if end > furthest:
                furthest = end
            matches += end - pos
            score = matches - edit_cost * edits
            if end > limit or score < best.score - _MAX_SETBACK * edit_cost:
                continue
            if score > best.score:
                best = _Extension(
                    score, end - start, end + diag - source_start, matches, edits
                )
            if end == stop or (
                not edits and _is_dead_end(words, source, end, end + diag)
            ):
                continue
            for next_diag, next_pos in (
                (diag, end + 1),
                (diag - 1, end + 1),
                (diag + 1, end),
            ):
                next_frontier[next_diag] = max(
                    next_frontier.get(next_diag, (0, 0)), (next_pos, matches)
                )
        if not next_frontier:
            return best, furthest - start + edits + _MAX_SETBACK + 2
        frontier = next_frontier
