"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the other
third. The examples it covers are removed before the next rule is learned. Each step runs one Spark
aggregation over the remaining examples and collects only summary statistics to the driver.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MIN_SUPPORT = 3
MAX_RULES = 16
MAX_CONDITIONS = 4

# Candidate thresholds lie between log-scale bins that are about 4% wide, down to values of 1 / 4096.
_BINS_PER_DOUBLING = 16
_MIN_BIN_VALUE = 2.0**-12


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is valid Spark SQL."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        return reduce(
            operator.and_,
            (condition.column() for condition in self.conditions),
            F.lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    min_support: int = MIN_SUPPORT,
    max_rules: int = MAX_RULES,
    max_conditions: int = MAX_CONDITIONS,
) -> list[Rule]:
    """Learn an ordered list of rules that predict a true ``label``. Persist ``examples``, as it is scanned repeatedly.

    Training stops at the first rule whose margin (true positives minus false positives) is negative on
    the pruning set or below ``min_support`` overall. Rows containing nulls are ignored, and empty or
    single-class input yields no rules. The split is by feature hash, so duplicates never leak across it.
    """
    remaining = examples.select(*features, "label").dropna()
    remaining = remaining.withColumn(
        "for_pruning", F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    )
    rules = []
    while len(rules) < max_rules:
        conditions = _grow_rule(
            remaining.filter(~F.col("for_pruning")), features, max_conditions
        )
        if not (
            conditions and (rule := _prune_rule(remaining, conditions, min_support))
        ):
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.column())
    return rules


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest FOIL gain until the rule is pure. Break ties by widest bin gap."""
    conditions: tuple[Condition, ...] = ()
    while len(conditions) < max_conditions:
        histograms = _histograms(examples.filter(Rule(conditions).column()), features)
        splits = [
            split
            for feature in features
            for split in _candidate_splits(feature, histograms[feature])
        ]
        if not splits:
            break
        _, _, false_positives, condition = max(splits, key=lambda split: split[:2])
        conditions += (condition,)
        if not false_positives:
            break
    return conditions


def _histograms(examples: DataFrame, features: Sequence[str]) -> dict[str, list[Row]]:
    values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in features])
    ).alias("feature", "value")
    magnitude = F.ceil(_BINS_PER_DOUBLING * F.log2(1 + F.abs("value") / _MIN_BIN_VALUE))
    bins = examples.select("label", values).groupBy(
        "feature", (F.signum("value") * magnitude).alias("bin")
    )
    bin_stats = bins.agg(
        F.count_if("label").alias("hits"),
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    histograms = defaultdict(list)
    for row in sorted(bin_stats.collect()):
        histograms[features[row.feature]].append(row)
    return histograms


def _candidate_splits(
    feature: str, bins: Sequence[Row]
) -> Iterator[tuple[float, float, int, Condition]]:
    """Yield (gain, bin gap, false positives, condition) for each split that improves precision."""
    total_pos = sum(row.hits for row in bins)
    total_count = sum(row.size for row in bins)
    left_pos = left_count = 0
    for lower, upper in pairwise(bins):
        left_pos = left_pos + lower.hits
        left_count = left_count + lower.size
        for above, pos, count in (
            (False, left_pos, left_count),
            (True, total_pos - left_pos, total_count - left_count),
        ):
            if pos * total_count > total_pos * count:
                gain = pos * math.log2(pos * total_count / (total_pos * count))
                condition = Condition(
                    feature, above, _choose_threshold(lower.high, upper.low)
                )
                yield gain, upper.bin - lower.bin, count - pos, condition


def _choose_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _prune_rule(
    examples: DataFrame, conditions: tuple[Condition, ...], min_support: int
) -> Rule | None:
    """Keep the prefix of ``conditions`` with the best pruning-set margin. Break ties by overall margin, then shortest."""
    rules = [Rule(conditions[: i + 1]) for i in range(len(conditions))]
    signed_label = F.when(F.col("label"), 1).otherwise(-1)

    def margin(covered: Column) -> Column:
        return F.sum(F.when(covered, signed_label).otherwise(0))

    margins = [
        F.array(margin(rule.column() & F.col("for_pruning")), margin(rule.column()))
        for rule in rules
    ]
    (pruning_margin, total_margin), best_rule = max(
        zip(examples.agg(*margins).first(), rules), key=lambda pair: pair[0]
    )
    return best_rule if pruning_margin >= 0 and total_margin >= min_support else None
