"""Deterministic weighted finite-state transducers and their composition. Weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition on an input symbol: the next `state`, the `output` symbol and a `weight`."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input symbol. States are numbered from the start state, 0."""

    arcs: tuple[Mapping[Hashable, Arc], ...]

    @classmethod
    def build(
        cls,
        start: Hashable,
        step: Callable[[Hashable, Hashable], Arc],
        alphabet: Iterable[Hashable],
    ) -> Self:
        """Build a transducer from the states reachable from `start` under the transition function `step`."""
        alphabet, state_ids, states, arcs = list(alphabet), {start: 0}, [start], []
        for state in states:
            outgoing_arcs = {symbol: step(state, symbol) for symbol in alphabet}
            for arc in outgoing_arcs.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            arcs.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in outgoing_arcs.items()
                }
            )
        return cls(tuple(arcs))

    def then(self, other: Self) -> Self:
        """Compose two transducers, feeding the output of this one into `other`."""

        def step(states: tuple[int, int], symbol: Hashable) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return self.build((0, 0), step, self.arcs[0])

    def path(self, symbols: Iterable[Hashable]) -> list[Arc]:
        """Return the arcs traversed while reading `symbols`."""
        state, traversed_arcs = 0, []
        for symbol in symbols:
            traversed_arcs.append(arc := self.arcs[state][symbol])
            state = arc.state
        return traversed_arcs
