"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

# End-of-string marker.
_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A deterministic probabilistic automaton with initial state 0.

    For each state, ``bits`` holds the cost of each symbol or of terminating, and ``moves`` holds the transitions.
    Cycles lose length information, so the minimum and maximum example lengths are stored separately.
    """

    bits: Sequence[Mapping[str, float]]
    moves: Sequence[Mapping[str, int]]
    shortest: int
    longest: int

    def cost(self, value: str) -> float:
        """Return the negative log2 probability of ``value``, or infinity if the automaton rejects it."""
        if not self.shortest <= len(value) <= self.longest:
            return math.inf
        state, total_bits = 0, 0.0
        for symbol in value:
            if symbol not in self.moves[state]:
                return math.inf
            state, total_bits = (
                self.moves[state][symbol],
                total_bits + self.bits[state][symbol],
            )
        return total_bits + self.bits[state].get(_END_SYMBOL, math.inf)


@dataclass(eq=False)
class _State:
    """A prefix tree state. Child states are created lazily to limit memory use on long examples."""

    examples: Sequence[str]
    depth: int = 0

    @cached_property
    def counts(self) -> Counter:
        return Counter(
            example[self.depth : self.depth + 1] or _END_SYMBOL
            for example in self.examples
        )

    @cached_property
    def moves(self) -> dict:
        examples_by_symbol = defaultdict(list)
        for example in self.examples:
            if len(example) > self.depth:
                examples_by_symbol[example[self.depth]].append(example)
        return {
            symbol: _State(examples, self.depth + 1)
            for symbol, examples in examples_by_symbol.items()
        }


def _are_compatible(state: _State, branch: _State, significance: float) -> bool:
    """Check that the Hoeffding test finds no significant difference between two states or their successors."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(state, branch)]
    while stack:
        left, right = stack.pop()
        left_total = left.counts.total()
        right_total = right.counts.total()
        bound = scale * (left_total**-0.5 + right_total**-0.5)
        if bound >= 1:
            continue
        for symbol in left.counts.keys() | right.counts.keys():
            if (
                abs(
                    left.counts[symbol] / left_total
                    - right.counts[symbol] / right_total
                )
                > bound
            ):
                return False
        stack.extend(
            (left.moves[symbol], child)
            for symbol, child in right.moves.items()
            if symbol in left.moves
        )
    return True


def _merge_branch(state: _State, branch: _State) -> None:
    """Merge a prefix tree branch into ``state``, adding its counts to the states reached by the same symbols."""
    stack = [(state, branch)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.moves.items():
            if symbol in target.moves:
                stack.append((target.moves[symbol], child))
            else:
                target.moves[symbol] = child
        source.moves.clear()


def infer_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from one or more examples, in any order, by merging compatible prefix tree states.

    The most frequent branch is processed first. Among compatible states, its parent is preferred, then the state with
    the highest count, so that a rare branch extends a random segment instead of overgeneralizing a fixed prefix.
    """
    state_ids = {_State(sorted(examples)): 0}
    while frontier := [
        (state, symbol)
        for state in state_ids
        for symbol, child in state.moves.items()
        if child not in state_ids
    ]:
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].counts[transition[1]]
        )
        branch = parent.moves[symbol]
        candidates = sorted(
            state_ids, key=lambda state: (state is not parent, -state.counts.total())
        )
        if target := next(
            (
                state
                for state in candidates
                if _are_compatible(state, branch, significance)
            ),
            None,
        ):
            parent.moves[symbol] = target
            _merge_branch(target, branch)
        else:
            state_ids[branch] = len(state_ids)
    return Automaton(
        [
            {
                symbol: math.log2(state.counts.total() / n)
                for symbol, n in state.counts.items()
            }
            for state in state_ids
        ],
        [
            {symbol: state_ids[child] for symbol, child in state.moves.items()}
            for state in state_ids
        ],
        min(map(len, examples)),
        max(map(len, examples)),
    )
