"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every third example of each class is held out when growing a rule and used to prune it.
_PRUNING_STRIDE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a pandas DataFrame or a mapping of Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr if rules else F.lit(None).cast("string")


def learn_rules(
    examples: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules for the positive class. The examples must already be shuffled.

    Each rule is grown by greedily adding the condition with the highest information gain, then pruned of trailing
    conditions on a holdout set. The examples it covers are removed before the next rule is learned. Learning stops at
    the first rule that covers fewer than ``min_support`` positives or whose precision is below ``min_precision``, on
    either the holdout set or all remaining examples. Returns no rules if there are no positives or no negatives.
    """
    rules = []
    while is_positive.any():
        is_holdout = np.zeros(len(examples), bool)
        for class_indices in (
            np.flatnonzero(is_positive),
            np.flatnonzero(~is_positive),
        ):
            is_holdout[class_indices[_PRUNING_STRIDE - 1 :: _PRUNING_STRIDE]] = True
        conditions = _grow_rule(examples[~is_holdout], is_positive[~is_holdout])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, examples[is_holdout], is_positive[is_holdout], min_precision
        )
        covered = rule.holds(examples).to_numpy()
        score = min(
            _score_rule(is_positive[mask], min_precision)
            for mask in (covered, covered & is_holdout)
        )
        if is_positive[covered].sum() < min_support or score < 0:
            break
        rules.append(rule)
        examples, is_positive = examples[~covered], is_positive[~covered]
    return rules


def _grow_rule(examples: pd.DataFrame, is_positive: np.ndarray) -> list[Condition]:
    conditions = []
    while not is_positive.all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name].to_numpy(), is_positive)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples).to_numpy()
        examples, is_positive = examples[covered], is_positive[covered]
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative gap around the threshold, condition)."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    log_prior = math.log2(cum_positives[-1] / len(values))
    splits = []
    for above, n_positive, n_covered in (
        (False, cum_positives[split_indices], split_indices + 1),
        (
            True,
            cum_positives[-1] - cum_positives[split_indices],
            len(values) - split_indices - 1,
        ),
    ):
        gains = np.round(
            n_positive * (np.log2(np.maximum(n_positive, 1) / n_covered) - log_prior), 9
        )
        low, high = values[split_indices[gains.argmax()] :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / np.ptp(values),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition],
    examples: pd.DataFrame,
    is_positive: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the prefix of ``conditions`` that scores highest on ``examples``, preferring the shortest on ties."""
    rules = (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions)))
    return max(
        rules,
        key=lambda rule: _score_rule(
            is_positive[rule.holds(examples).to_numpy()], min_precision
        ),
    )


def _score_rule(covered_labels: np.ndarray, min_precision: float) -> float:
    """Return the number of covered positives minus the number required to reach ``min_precision``."""
    return covered_labels.sum() - min_precision * len(covered_labels)
