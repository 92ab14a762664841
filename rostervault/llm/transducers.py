"""Weighted finite-state transducers that emit one output symbol per input symbol.

A path's weight is the product of its arc weights, and the maximum-weight path is selected.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

# (next state, output symbol, weight)
Arc = tuple[Hashable, Hashable, float]


class Transducer(NamedTuple):
    start: Hashable
    arcs: Callable[[Hashable, Hashable], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True


class ArcTable(NamedTuple):
    """A transducer's transition table. States are numbered from 0, the start state."""

    arcs: list[dict[Hashable, list[Arc]]]
    accepting: frozenset[int]


def compose(*stages: Transducer) -> Transducer:
    """Compose transducers so that each stage consumes the previous stage's output."""
    return reduce(_compose, stages)


def tabulate(transducer: Transducer, alphabet: Sequence[Hashable]) -> ArcTable:
    """Build the transition table for all states reachable over the given input alphabet."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append({symbol: [] for symbol in alphabet})
        for symbol in alphabet:
            for next_state, output, weight in transducer.arcs(state, symbol):
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                table[-1][symbol].append((state_ids[next_state], output, weight))
    return ArcTable(
        table, frozenset(state_ids[s] for s in states if transducer.accepts(s))
    )


def _compose(first: Transducer, second: Transducer) -> Transducer:
    def iter_arcs(state: tuple, symbol: Hashable) -> Iterable[Arc]:
        for first_state, intermediate, first_weight in first.arcs(state[0], symbol):
            for second_state, output, second_weight in second.arcs(
                state[1], intermediate
            ):
                yield (first_state, second_state), output, first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        iter_arcs,
        lambda s: first.accepts(s[0]) and second.accepts(s[1]),
    )
