"""Range rules: count out-of-range values and clip them to the nearest bound."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.logic import null_to_false
from gridmart.functions.numbers import clip
from gridmart.operators.frames import alias_columns, nullify_nan

log = logging.getLogger(__name__)

# Inclusive (minimum, maximum) per column. Rules for columns missing from a table are skipped.
RangeRules = Mapping[str, tuple[float, float]]

TOTAL = "total"


def get_applicable_rules(df: DataFrame, rules: RangeRules) -> RangeRules:
    for name, (low, high) in rules.items():
        if low > high:
            raise ValueError(
                f"The rule for {name} has its minimum {low} above its maximum {high}."
            )
    return {name: bounds for name, bounds in rules.items() if name in df.columns}


def out_of_range(name: str, low: float, high: float) -> Column:
    """Return true for values strictly outside the bounds, and false for nulls."""
    return null_to_false(~F.col(name).between(low, high))


def clip_to_ranges(
    df: DataFrame, rules: RangeRules, count_as: str | None = None
) -> DataFrame:
    """Clip values to their bounds, preserving all rows and leaving missing values null.

    `count_as` names an extra column for the number of values clipped in each row.
    """
    rules = get_applicable_rules(df, rules)
    updates = {name: clip(name, *bounds) for name, bounds in rules.items()}
    if count_as:
        flags = [
            out_of_range(name, *bounds).cast("int") for name, bounds in rules.items()
        ]
        updates[count_as] = sum(flags, F.lit(0))
    return nullify_nan(df).withColumns(updates)


def count_anomalies(df: DataFrame, rules: RangeRules) -> DataFrame:
    """Count the values below and above each rule's bounds in one scan, and append a totals row."""
    rules = get_applicable_rules(df, rules)
    below = {name: F.count_if(F.col(name) < low) for name, (low, _) in rules.items()}
    above = {name: F.count_if(F.col(name) > high) for name, (_, high) in rules.items()}
    for counts in (below, above):
        counts[TOTAL] = sum(counts.values(), F.lit(0).cast("long"))
    summaries = [
        F.struct(
            alias_columns(
                column_name=F.lit(name),
                min_value=F.lit(low).cast("double"),
                max_value=F.lit(high).cast("double"),
                below_count=below[name],
                above_count=above[name],
                anomaly_count=below[name] + above[name],
            )
        )
        for name, (low, high) in {**rules, TOTAL: (None, None)}.items()
    ]
    return (
        nullify_nan(df).agg(F.array(summaries).alias("lines")).select(F.inline("lines"))
    )


def report_anomalies(df: DataFrame, rules: RangeRules, feed_name: str) -> int:
    """Log the number of violations per rule and in total, and return the total."""
    *rule_rows, _ = count_anomalies(df, rules).collect()
    counts = {row.column_name: row.anomaly_count for row in rule_rows}
    return log_anomalies(counts, rules, feed_name)


def log_anomalies(counts: Mapping[str, int], rules: RangeRules, feed_name: str) -> int:
    """Log precomputed violation counts per rule and in total, and return the total."""
    for name, count in counts.items():
        level = logging.WARNING if count else logging.INFO
        message = "%s: %d values of %s lie outside %g..%g"
        log.log(level, message, feed_name, count, name, *rules[name])
    log.info(
        "%s: %d values are clipped in all", feed_name, total := sum(counts.values())
    )
    return total
