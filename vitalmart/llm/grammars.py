"""Infer credential formats as probabilistic automata.

Examples are inserted into a prefix tree. States whose suffix distributions are indistinguishable
under a Hoeffding test are then merged, as in Carrasco and Oncina's ALERGIA algorithm. Merging
preserves fixed prefixes and lengths, while variable-length fields become loops.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

# A state emits either a literal character or any member of one of these classes. All classes share
# one next state; otherwise a tree of random strings would become sparse after a few characters.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "-_",
    "+/",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_ANY, _END = "any", ""

# Minimum count and fraction of a state's examples needed to treat a class member as a literal.
_FIXED_COUNT, _FIXED_SHARE = 8, 0.3

# Background model for ordinary words, names, paths and numbers: transition probabilities from each
# character class to lowercase, uppercase, digit, symbol or end of string, plus the class sizes.
_LOWER, _UPPER, _DIGIT, _SIGN, _STOP = range(5)
_BACKGROUND_TRANSITIONS = (
    (0.85, 0.04, 0.02, 0.05, 0.04),
    (0.40, 0.48, 0.03, 0.05, 0.04),
    (0.03, 0.03, 0.78, 0.12, 0.04),
    (0.50, 0.20, 0.20, 0.06, 0.04),
)
_BACKGROUND_CLASS_SIZES = (26, 26, 10, 6, 1)
_BACKGROUND_LOG_PROBS = [
    [math.log2(p / n) for p, n in zip(row, _BACKGROUND_CLASS_SIZES)]
    for row in _BACKGROUND_TRANSITIONS
]
_BACKGROUND_CHAR_TO_CLASS = (
    dict.fromkeys(string.ascii_lowercase, _LOWER)
    | dict.fromkeys(string.ascii_uppercase, _UPPER)
    | dict.fromkeys(string.digits, _DIGIT)
)


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and character to (next state, log2 probability).

    State 0 is the initial state, and the empty string marks the end of input.
    """

    steps: tuple[dict[str, tuple[int, float]], ...]

    def log_likelihood(self, value: str) -> float:
        """Return the log2 likelihood of ``value``, or ``-inf`` if the automaton rejects it."""
        state, log_prob = 0, 0.0
        for char in (*value, _END):
            transition = self.steps[state].get(char)
            if transition is None:
                return -math.inf
            state = transition[0]
            log_prob += transition[1]
        return log_prob


def background_log_likelihood(value: str) -> float:
    """Return the log2 likelihood of ``value`` as ordinary text, the baseline for format scores."""
    prev_class, log_prob = _SIGN, 0.0
    for char in value:
        char_class = _BACKGROUND_CHAR_TO_CLASS.get(char, _SIGN)
        log_prob += _BACKGROUND_LOG_PROBS[prev_class][char_class]
        prev_class = char_class
    return log_prob + _BACKGROUND_LOG_PROBS[prev_class][_STOP]


@dataclass(eq=False)
class _State:
    emitted: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Infer one format's automaton. A lower ``significance`` generalises by merging more states."""
    state_ids = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, branch, child)
        for parent in state_ids
        for branch, child in parent.children.items()
        if child not in state_ids
    ]:
        parent, branch, state = max(frontier, key=lambda edge: edge[2].emitted.total())
        candidates = sorted(
            state_ids, key=lambda other: _emission_distance(other, state)
        )
        target = next(
            (s for s in candidates if _are_compatible(s, state, significance)), None
        )
        if target is None:
            state_ids[state] = len(state_ids)
        else:
            parent.children[branch] = target
            _merge_subtree(state, target)
    return Automaton(
        tuple(_estimate_transitions(state, state_ids) for state in state_ids)
    )


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    stack = [(root, 0, sorted(examples))]
    while stack:
        state, depth, values = stack.pop()
        counts = Counter(value[depth : depth + 1] for value in values)
        min_literal_count = max(_FIXED_COUNT, _FIXED_SHARE * len(values))
        branches = defaultdict(list)
        for value in values:
            char = value[depth : depth + 1]
            is_wildcard = char in _CHAR_TO_CLASS and counts[char] < min_literal_count
            state.emitted[_CHAR_TO_CLASS[char] if is_wildcard else char] += 1
            if char != _END:
                branches[_ANY if is_wildcard else char].append(value)
        for branch, branch_values in branches.items():
            state.children[branch] = _State()
            stack.append((state.children[branch], depth + 1, branch_values))
    return root


def _emission_distance(left: _State, right: _State) -> float:
    """Return the maximum absolute difference between two states' emission probabilities."""
    a, b = left.emitted, right.emitted
    a_total, b_total = a.total(), b.total()
    return max(
        abs(a[symbol] / a_total - b[symbol] / b_total) for symbol in a.keys() | b.keys()
    )


def _are_compatible(target: _State, source: _State, significance: float) -> bool:
    """Return whether two states and their corresponding descendants pass the Hoeffding test."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(target, source)]
    while stack:
        a, b = stack.pop()
        if _emission_distance(a, b) > scale * (
            a.emitted.total() ** -0.5 + b.emitted.total() ** -0.5
        ):
            return False
        stack += [
            (a.children[key], b.children[key])
            for key in b.children
            if key in a.children
        ]
    return True


def _merge_subtree(source_root: _State, target_root: _State) -> None:
    stack = [(source_root, target_root)]
    while stack:
        source, target = stack.pop()
        target.emitted.update(source.emitted)
        for branch, child in source.children.items():
            if branch in target.children:
                stack.append((child, target.children[branch]))
            else:
                target.children[branch] = child


def _estimate_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    """Estimate a state's transitions, smoothing for unseen classes if it has a wildcard branch."""
    weights: Counter = Counter()
    for symbol, count in state.emitted.items():
        for char in symbol or [_END]:
            weights[char] += count / max(len(symbol), 1)
    if _ANY in state.children:
        weights.update(dict.fromkeys(_CHAR_TO_CLASS, 0.1 / len(_CHAR_TO_CLASS)))
    transitions, total = {}, weights.total()
    for char, weight in weights.items():
        next_state = state.children.get(char) or state.children.get(_ANY, state)
        transitions[char] = state_ids[next_state], math.log2(weight / total)
    return transitions
