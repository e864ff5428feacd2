"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on a single statistic."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        """Compare the statistic's values with the threshold."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. A row is flagged by the first matching rule."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null if none match."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    statistics: Statistics,
    labels: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 4,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict the positive class in ``labels``. Examples must already be shuffled.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third. Training
    stops when none of the three holdout folds yields a rule that meets ``min_precision`` and covers at least
    ``min_support`` positive examples.
    """
    rules = []
    uncovered = np.arange(len(labels))
    failures = 0
    while failures < 3 and labels[uncovered].sum() >= min_support:
        rows_by_class = uncovered[np.argsort(labels[uncovered], kind="stable")]
        holdout_mask = np.arange(len(uncovered)) % 3 == failures
        unpruned_rule = _grow_rule(
            statistics, labels, rows_by_class[~holdout_mask], max_conditions
        )
        rule = _prune_rule(
            unpruned_rule, statistics, labels, rows_by_class[holdout_mask]
        )
        covered = _covered_rows(rule, statistics, uncovered)
        if rule and labels[covered].sum() >= max(
            min_support, min_precision * len(covered)
        ):
            rules.append(rule)
            uncovered = np.setdiff1d(uncovered, covered)
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _covered_rows(rule: Rule, statistics: Statistics, rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.holds(statistics[condition.statistic][rows])]
    return rows


def _grow_rule(
    statistics: Statistics, labels: np.ndarray, rows: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered, up to ``max_conditions``."""
    rule = ()
    while len(rule) < max_conditions and 0 < labels[rows].sum() < len(rows):
        condition = _find_best_condition(statistics, labels, rows)
        if condition is None:
            break
        rule += (condition,)
        rows = _covered_rows((condition,), statistics, rows)
    return rule


def _find_best_condition(
    statistics: Statistics, labels: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the split with the highest FOIL gain, breaking ties by the widest normalized gap between values."""
    best_condition, best_score = None, (1e-9, 0.0)
    total_positives = labels[rows].sum()
    for name, column in statistics.items():
        order = rows[np.argsort(column[rows])]
        values = column[order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        positives_below = np.cumsum(labels[order])[splits]
        for above, positives, n_covered in (
            (False, positives_below, splits + 1),
            (True, total_positives - positives_below, len(rows) - splits - 1),
        ):
            gains = positives * np.log2(
                np.maximum(positives, 1) / n_covered * len(rows) / total_positives
            )
            low, high = values[splits[gains.argmax()] + np.arange(2)]
            score = (gains.max(), (high - low) / values.std())
            if score > best_score:
                best_condition = Condition(name, above, float((low + high) / 2))
                best_score = score
    return best_condition


def _prune_rule(
    rule: Rule, statistics: Statistics, labels: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix with the best smoothed precision on ``rows``, or ``()`` if none exceeds 0.5."""
    best_rule, best_precision = (), 0.5
    for length in range(1, len(rule) + 1):
        covered = _covered_rows(rule[:length], statistics, rows)
        precision = (labels[covered].sum() + 1) / (len(covered) + 2)
        if precision > best_precision:
            best_rule = rule[:length]
            best_precision = precision
    return best_rule
