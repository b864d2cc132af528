"""Learning an ordered list of readable rules by sequential covering.

A rule is grown on two thirds of the examples, one threshold at a time, until it covers no good
document. It is then pruned back to what does best on the other third. The examples that it covers
are set aside, and the next rule is learned from the rest.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from vitalmart.llm.labelled import LabelledExamples

Features = Mapping[str, Column] | Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """A test of whether a signal is ``above`` a limit, or else at most that limit."""

    signal: str
    above: bool
    limit: float

    def holds(self, signals: Features) -> Column | np.ndarray:
        """The outcome for columns or for arrays of signals."""
        value = signals[self.signal]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.limit:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules that reject a document, in order. A rule applies if all its thresholds hold."""

    rules: tuple[tuple[Threshold, ...], ...] = ()

    def first_match(self, signals: Mapping[str, Column]) -> Column:
        """A conditional expression for the wording of the first rule that applies, else null."""
        cases = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(_coverage_mask(rule, signals), _format_rule(rule))
        return cases

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_format_rule(rule)}" for rule in self.rules), "else keep"]
        )


def learn_decision_list(
    examples: LabelledExamples, min_precision: float = 0.8, min_support: int = 2
) -> DecisionList:
    """Rules that each cover at least ``min_support`` bad examples with ``min_precision``.

    Learning ends with the first rule that falls short. Without examples of both kinds the list is
    empty.
    """
    signals = dict(zip(examples.names, examples.signals.T))
    bad = ~examples.good
    rules = []
    while bad.any() and not bad.all():
        place_in_class = np.where(bad, np.cumsum(bad), np.cumsum(~bad))
        pruning = place_in_class % 3 == 0
        grown = _grow_rule(_select_rows(signals, ~pruning), bad[~pruning])
        rule = _prune_rule(grown, _select_rows(signals, pruning), bad[pruning])
        if not rule:
            break
        covered = _coverage_mask(rule, signals)
        if bad[covered].sum() < min_support or bad[covered].mean() < min_precision:
            break
        rules.append(rule)
        signals = _select_rows(signals, ~covered)
        bad = bad[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(
    signals: dict[str, np.ndarray], bad: np.ndarray
) -> tuple[Threshold, ...]:
    rule: list[Threshold] = []
    while not bad.all():
        offers = [
            offer
            for name, values in signals.items()
            for above in (True, False)
            if (offer := _best_threshold(name, above, values, bad))
        ]
        if not offers:
            break
        _, threshold = max(offers, key=operator.itemgetter(0))
        rule.append(threshold)
        covered = threshold.holds(signals)
        signals, bad = _select_rows(signals, covered), bad[covered]
    return tuple(rule)


def _best_threshold(
    name: str, above: bool, values: np.ndarray, bad: np.ndarray
) -> tuple[tuple[float, float], Threshold] | None:
    """The cut with the highest information gain, and its merit: that gain, then its margin."""
    levels, level_of = np.unique(values, return_inverse=True)
    covered = np.cumsum(np.bincount(level_of))[:-1]
    hits = np.cumsum(np.bincount(level_of, bad))[:-1]
    if above:
        covered = len(bad) - covered
        hits = bad.sum() - hits
    gains = hits * np.log2(np.maximum(hits, 1) / covered / bad.mean())
    if not len(gains) or gains.max() <= 0:
        return None
    low, high = levels[gains.argmax() :][:2]
    limit = min((low + high) / 2, np.nextafter(high, low))
    return (gains.max(), (high - low) / values.std()), Threshold(
        name, above, float(limit)
    )


def _prune_rule(
    rule: tuple[Threshold, ...], signals: dict[str, np.ndarray], bad: np.ndarray
) -> tuple[Threshold, ...]:
    """The shortest beginning of the rule with the largest lead of hits over false alarms.

    It is empty if every beginning is wrong more often than right.
    """

    def lead(beginning: Sequence[Threshold]) -> int:
        covered = bad[_coverage_mask(beginning, signals)]
        return covered.sum() - (~covered).sum()

    best = max((rule[:size] for size in range(1, len(rule) + 1)), key=lead, default=())
    return best if best and lead(best) >= 0 else ()


def _coverage_mask(rule: Sequence[Threshold], signals: Features) -> Column | np.ndarray:
    return reduce(operator.and_, (threshold.holds(signals) for threshold in rule))


def _select_rows(
    signals: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[rows] for name, values in signals.items()}


def _format_rule(rule: Sequence[Threshold]) -> str:
    return " and ".join(map(str, rule))
