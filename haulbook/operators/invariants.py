"""Validate business invariants on the final totals in a single pass.

A comparison with null is not a violation. The report counts such rows as `undecided`.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_add,
)

from haulbook.functions.lines import any_of, all_not_null
from haulbook.schema import UNIT_MEASURES

log = logging.getLogger(__name__)


class Invariant(NamedTuple):
    """A named check with its input columns and violation condition."""

    name: str
    reads: tuple[str, ...]
    broken: Column


class InvariantError(Exception):
    """Raised when totals fail validation and must not be published.

    `violations` maps each violated invariant to its number of failing rows.
    """

    def __init__(self, failing_rows: int, violations: dict[str, int]) -> None:
        super().__init__(failing_rows, violations)
        self.failing_rows = failing_rows
        self.violations = violations

    def __str__(self) -> str:
        summary = ", ".join(
            f"{name}: {count}" for name, count in self.violations.items()
        )
        return f"{self.failing_rows} rows break an invariant ({summary})"


def invariants() -> list[Invariant]:
    """Return the invariants that every published row must satisfy."""
    routine, bonus, total = map(col, UNIT_MEASURES)
    # The slower decimal sum is evaluated only where the 64-bit sum is null or overflows.
    sum_exceeds_total = coalesce(
        total < try_add(routine, bonus), total < routine.cast("decimal(20,0)") + bonus
    )
    has_negative_units = (routine < 0) | (bonus < 0)
    return [
        Invariant("total_positive", ("total_units",), total <= 0),
        Invariant(
            "classes_not_negative", ("routine_units", "bonus_units"), has_negative_units
        ),
        Invariant("total_covers_classes", UNIT_MEASURES, sum_exceeds_total),
    ]


def count_violations(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return `row_count`, `failing_rows` and per-invariant counts (`rules`) for each group."""
    checks = invariants()
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count_if(is_violated).alias("violations"),
            count_if(~is_violated.eqNullSafe(True) & ~all_not_null(*input_cols)).alias(
                "undecided"
            ),
        )
        for name, input_cols, is_violated in checks
    ]
    return totals.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        count_if(any_of(check.broken for check in checks)).alias("failing_rows"),
        array(*rule_counts).alias("rules"),
    )


def invariant_report(totals: DataFrame) -> DataFrame:
    """Return one row per invariant with `violations` and `undecided` counts and a `passed` flag."""
    rule_counts = count_violations(totals).select(inline("rules"))
    return rule_counts.withColumn("passed", col("violations") == 0)


def enforce_invariants(totals: DataFrame) -> int:
    """Return the row count, or raise InvariantError listing every violated invariant."""
    [counts] = count_violations(totals).collect()
    if counts.failing_rows:
        violations = {
            rule.rule: rule.violations for rule in counts.rules if rule.violations
        }
        raise InvariantError(counts.failing_rows, violations)
    log.info(
        "%d rows passed %s",
        counts.row_count,
        ", ".join(rule.rule for rule in counts.rules),
    )
    return counts.row_count
