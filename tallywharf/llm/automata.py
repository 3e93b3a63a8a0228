"""Learn the grammar of a credential format as a probabilistic automaton.

The examples form a prefix tree over character classes. Starting from the root, a state is merged into an earlier one
if a Hoeffding test can't distinguish their suffix distributions (Carrasco and Oncina, "Learning stochastic regular
grammars by means of a state merging method", ICGI 1994). A fixed prefix keeps one state per character, while a random
body collapses into a loop. Emission probabilities are then estimated for each state.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Characters that credential formats treat as equivalent. Every other character is its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_BYTE_TO_CLASS = bytes.maketrans(
    "".join(_CHAR_CLASSES).encode(),
    "".join(group[0] * len(group) for group in _CHAR_CLASSES).encode(),
)
_END_SYMBOL = 256


class Automaton(NamedTuple):
    """Per-state transitions by character class, and log2 emission probabilities for each byte, then the end symbol."""

    moves: list[dict[int, int]]
    log_chances: np.ndarray

    def log_likelihood(self, value: bytes) -> float:
        """Return the log2 probability that the automaton generates exactly ``value``."""
        return float(
            self.log_chances[
                _trace_states(self.moves, value), [*value, _END_SYMBOL]
            ].sum()
        )


class _State:
    def __init__(self) -> None:
        self.counts: Counter[int] = Counter()
        self.next: dict[int, _State] = {}


def learn_automaton(examples: Sequence[bytes], significance: float = 0.01) -> Automaton:
    """Infer an automaton from at least one example. A smaller ``significance`` merges more states."""
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.next.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.next[symbol]
        if compatible := [
            state for state in states if _is_compatible(state, child, significance)
        ]:
            parent.next[symbol] = min(
                compatible, key=lambda state: _max_frequency_diff(state, child)
            )
            _merge_subtree(parent.next[symbol], child)
        else:
            states.append(child)

    transitions = [
        {symbol: states.index(child) for symbol, child in state.next.items()}
        for state in states
    ]
    counts = np.zeros((len(transitions), _END_SYMBOL + 1))
    for example in examples:
        np.add.at(
            counts, (_trace_states(transitions, example), [*example, _END_SYMBOL]), 1
        )
    # Witten-Bell smoothing: the more distinct symbols a state has seen, the more weight the overall frequencies get.
    prior = (counts.sum(axis=0) + 0.001) / (counts.sum() + 0.001 * (_END_SYMBOL + 1))
    smoothed = counts + np.count_nonzero(counts, axis=1, keepdims=True) * prior
    return Automaton(
        transitions, np.log2(smoothed / smoothed.sum(axis=1, keepdims=True))
    )


def _trace_states(transitions: list[dict[int, int]], value: bytes) -> list[int]:
    """Return the state before each byte and the end symbol. A class with no transition leaves the state unchanged."""
    states = [0]
    for symbol in value.translate(_BYTE_TO_CLASS):
        states.append(transitions[states[-1]].get(symbol, states[-1]))
    return states


def _build_prefix_tree(examples: Sequence[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.translate(_BYTE_TO_CLASS):
            state.counts[symbol] += 1
            if symbol not in state.next:
                state.next[symbol] = _State()
            state = state.next[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _max_frequency_diff(first: _State, second: _State) -> float:
    totals = first.counts.total(), second.counts.total()
    symbols = first.counts.keys() | second.counts.keys()
    return max(
        abs(first.counts[symbol] / totals[0] - second.counts[symbol] / totals[1])
        for symbol in symbols
    )


def _is_compatible(state: _State, subtree: _State, significance: float) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    pending = [(state, subtree)]
    while pending:
        first, second = pending.pop()
        tolerance = hoeffding_factor * (
            first.counts.total() ** -0.5 + second.counts.total() ** -0.5
        )
        if _max_frequency_diff(first, second) > tolerance:
            return False
        if second.counts.total() > hoeffding_factor**2:
            pending += [
                (first.next[symbol], child)
                for symbol, child in second.next.items()
                if symbol in first.next
            ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    pending = [(state, subtree)]
    while pending:
        target, source = pending.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                pending.append((target.next[symbol], child))
            else:
                target.next[symbol] = child
