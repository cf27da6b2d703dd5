"""Readable quality rules, learned by sequential covering (Cohen, 1995).

One rule at a time is grown on two thirds of the examples, pruned on the other third, and kept if
it holds up there. The examples that it covers are then set aside. The result is an ordered list of
threshold conjunctions, applied as a plain `CASE WHEN` that needs no Python.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidewheel.functions.columns import first_match
from tidewheel.llm.frames import bounded_sample

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A feature lies above a threshold, or at or below it."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """The test, on an array or a column."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules that each reject a row. A row that none of them covers is kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        max_examples: int = 50_000,
        min_precision: float = 0.7,
        min_support: int = 3,
    ) -> Self:
        """Learn to reject rows whose `label` is 0 and keep those where it is 1.

        At most `max_examples` rows are used, chosen by the hash of `doc_id`. A rule must cover
        `min_support` of them, and one in a thousand, and be right about `min_precision`. Rows with
        a null label or feature are not used, repeated rows each count, and equal values are never
        separated. With no rows, or only one kind of label, the list is empty.
        """
        values = [col(name).cast("double") for name in features]
        labelled = rows.filter(col(label).isin(0, 1)).dropna(subset=list(features))
        sample = (
            bounded_sample(labelled, "doc_id", max_examples)
            .select(*values, label)
            .toArrow()
        )
        examples = {name: sample[name].to_numpy() for name in features}
        support = max(min_support, len(sample) // 1000)
        return cls(
            _learn_rules(
                examples, sample[label].to_numpy() == 0, min_precision, support
            )
        )

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {_describe(rule)}" for rule in self.rules), "else keep"]
        )

    def rejected_by(self) -> Column:
        """The text of the first rule that covers a row, or null. A null feature meets no test."""
        return first_match(
            {_describe(rule): _rule_to_column(rule) for rule in self.rules}
        )


def _describe(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _rule_to_column(rule: Rule) -> Column:
    return reduce(operator.and_, (test.holds(col(test.feature)) for test in rule))


def _covered_rows(rule: Rule, examples: Examples, rows: np.ndarray) -> np.ndarray:
    for test in rule:
        rows = rows[test.holds(examples[test.feature][rows])]
    return rows


def _learn_rules(
    examples: Examples, is_bad: np.ndarray, min_precision: float, min_support: int
) -> tuple[Rule, ...]:
    rules, left = [], np.arange(len(is_bad))
    # A rule can fail by an unlucky split, so covering ends only when every third has had its turn.
    failures = 0
    while failures < 3 and 0 < is_bad[left].sum() < len(left):
        by_label = left[np.argsort(is_bad[left], kind="stable")]
        is_held = np.arange(len(left)) % 3 == failures
        held = by_label[is_held]
        grown = _grow_rule(examples, is_bad, by_label[~is_held])
        rule = _prune_rule(grown, examples, is_bad - min_precision, held)
        covered, checked = _covered_rows(rule, examples, left), _covered_rows(
            rule, examples, held
        )
        precise = (
            is_bad[part].sum() >= min_precision * len(part)
            for part in (covered, checked)
        )
        if rule and len(covered) >= min_support and all(precise):
            rules.append(rule)
            left, failures = np.setdiff1d(left, covered), 0
        else:
            failures += 1
    return tuple(rules)


def _grow_rule(examples: Examples, is_bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until no good example is covered."""
    rule = ()
    while 0 < is_bad[rows].sum() < len(rows):
        options = [
            _best_threshold(name, above, values[rows], is_bad[rows])
            for name, values in examples.items()
            for above in (True, False)
        ]
        gain, _, condition = max(options, key=lambda option: option[:2])
        if gain <= 0:
            break
        rule += (condition,)
        rows = _covered_rows((condition,), examples, rows)
    return rule


def _best_threshold(
    feature: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """The best cut by FOIL gain, and the relative width of its gap, which breaks ties."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cuts = np.flatnonzero(values[1:] != values[:-1])
    if len(cuts) == 0:
        return 0.0, 0.0, None
    caught = np.cumsum(is_bad[order])[cuts]
    gains = caught * np.log2(np.maximum(caught, 1) / (cuts + 1) / is_bad.mean())
    cut = cuts[gains.argmax()]
    low, high = sorted(values[cut : cut + 2].tolist())
    width = (high - low) / abs(values[-1] - values[0])
    return (
        gains.max(),
        width,
        Condition(feature, above, _round_number_between(low, high)),
    )


def _round_number_between(low: float, high: float) -> float:
    """The number with the fewest digits in the middle half of a gap."""
    middle, slack = (low + high) / 2, (high - low) / 4
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - middle) < slack and value < high),
        low,
    )


def _prune_rule(
    rule: Rule, examples: Examples, rewards: np.ndarray, rows: np.ndarray
) -> Rule:
    """The shortest leading part of a rule that earns most on examples that it was not grown on."""

    def worth(length: int) -> float:
        return rewards[_covered_rows(rule[:length], examples, rows)].sum()

    kept = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
    tightest = {(test.feature, test.above): test for test in kept}
    return tuple(tightest.values())
