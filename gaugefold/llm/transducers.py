"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed over paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

State = Hashable
# (output symbol, weight, next state)
Arc = tuple[str, float, State]


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer states and start state 0.

    ``arcs[state][symbol]`` lists the outgoing arcs of a state for an input symbol.
    """

    arcs: list[dict[str, list[Arc]]]
    final_weights: list[float]

    @classmethod
    def from_rule(
        cls,
        symbols: Iterable[str],
        start: State,
        transition: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``transition``."""
        states, state_ids = [start], {start: 0}

        def register_state(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def build_arcs(state: State, symbol: str) -> list[Arc]:
            return [
                (output, weight, register_state(target))
                for output, weight, target in transition(state, symbol)
            ]

        # Breadth-first traversal: `states` grows during iteration until no new state is reached.
        arcs = [
            {symbol: build_arcs(state, symbol) for symbol in symbols}
            for state in states
        ]
        return cls(arcs, [final_weight(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, weight, target in self.arcs[state[0]][symbol]:
                for output, other_weight, other_target in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (target, other_target)

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return Transducer.from_rule(
            list(self.arcs[0]), (0, 0), transition, final_weight
        )

    def weigh(self, tokens: Iterable[tuple[str, float]]) -> float:
        """Return the total weight of all accepting paths over ``(symbol, strength)`` tokens.

        A token's strength scales the weight of the arcs that rewrite its symbol.
        """
        state_weights = {0: 1.0}
        for symbol, strength in tokens:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for output, weight, target in self.arcs[state][symbol]:
                    next_weights[target] += (
                        state_weight * weight * (1.0 if output == symbol else strength)
                    )
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
