"""Internal consistency checks for reports and an audit trail of changes made by cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import filter_licensed_reports
from gridmart.functions import metrics
from gridmart.functions.dates import elapsed_hours, month_start
from gridmart.functions.logic import any_of, null_to_false
from gridmart.functions.numbers import clip, ratio
from gridmart.functions.planning import billed_revenue
from gridmart.operators.frames import (
    run_row_checks,
    alias_columns,
    nullify_non_finite,
    nullify_nan,
)
from gridmart.operators.medians import exact_medians
from gridmart.operators.ranges import RangeRules
from gridmart.sources.layouts import ARRIVAL_ORDER

# Tolerances that allow for rounding by the sender.
ABSOLUTE_TOLERANCE = 0.02
RELATIVE_TOLERANCE = 0.001
DURATION_TOLERANCE_HOURS = 0.1


def find_cleaning_changes(
    reports: DataFrame, measures: Sequence[str], rules: RangeRules
) -> DataFrame:
    """Return each measure changed by imputation or clipping, with its raw and cleaned values."""
    medians = exact_medians(reports, measures).groups[()]
    checks = []
    for name in measures:
        raw = F.col(name).cast("double")
        imputed = F.coalesce(raw, F.lit(medians[name].median_value))
        cleaned = clip(imputed, *rules[name]) if name in rules else imputed
        change_kind = (
            F.when(raw.isNotNull(), "clipped")
            .when(cleaned == imputed, "filled")
            .otherwise("filled_and_clipped")
        )
        details = dict(
            column_name=F.lit(name),
            raw_value=raw,
            clean_value=cleaned,
            change_kind=change_kind,
        )
        checks.append((~raw.eqNullSafe(cleaned), details))
    return run_row_checks(nullify_nan(reports), ["report_id"], checks).distinct()


def find_energy_balance_errors(reports: DataFrame) -> DataFrame:
    """Find losses, loss rates and revenues inconsistent with the report's energy and tariff."""
    injected = F.col("energy_injected_mwh")
    billed = F.col("energy_billed_mwh")
    expected_values = {
        "system_loss_mwh": injected - billed,
        "loss_rate_pct": ratio(injected - billed, injected) * 100,
        "revenue_ngn_millions": billed_revenue(billed, F.col("tariff_rate_ngn_kwh")),
    }
    checks = [
        (
            F.abs(F.col(name) - expected)
            > ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(name),
            dict(
                column_name=F.lit(name),
                reported_value=F.col(name),
                expected_value=expected,
            ),
        )
        for name, expected in expected_values.items()
    ]
    return run_row_checks(nullify_non_finite(reports), ["report_id"], checks).distinct()


def find_duration_mismatches(reports: DataFrame) -> DataFrame:
    """Find outage reports with inconsistent timestamps, duration or severity, flagging each issue."""
    elapsed = F.col("elapsed_hours")
    reported = F.col("duration_hours")
    flags = {
        "ends_before_start": null_to_false(elapsed < 0),
        "duration_mismatch": null_to_false(
            F.abs(elapsed - reported) > DURATION_TOLERANCE_HOURS
        ),
        "severity_mismatch": null_to_false(
            F.col("severity") != F.col("expected_severity")
        ),
    }
    comparison_df = nullify_nan(reports).select(
        "report_id",
        "outage_id",
        "duration_hours",
        elapsed_hours("start_datetime", "end_datetime").alias("elapsed_hours"),
        "severity",
        metrics.severity("duration_hours").alias("expected_severity"),
    )
    return (
        comparison_df.filter(any_of(flags.values()))
        .distinct()
        .select("*", *alias_columns(**flags))
    )


def restatement_impact(reports: DataFrame, discos: DataFrame) -> DataFrame:
    """Summarize the count and direction of billed energy restatements per distributor and year.

    A filed return covers one feeder, customer class and month, and is attributed to the sender of
    its latest report. Mostly upward restatements make losses look smaller than first reported.
    """
    key_cols = [
        "feeder_id",
        "customer_class",
        month_start("record_date").alias("report_month"),
    ]
    billed = F.col("energy_billed_mwh")
    valid_billed = F.when(
        billed.between(*domain.CONSUMPTION_RANGES["energy_billed_mwh"]), billed
    )
    version = F.struct(*ARRIVAL_ORDER, "disco", valid_billed.alias("billed"))
    returns_df = (
        reports.dropna(subset=["feeder_id", "customer_class", "record_date"])
        .groupBy(key_cols)
        .agg(*alias_columns(first=F.min(version), last=F.max(version)))
        .withColumn("disco", F.col("last.disco"))
    )
    billed_change = F.col("last.billed") - F.col("first.billed")
    agg_exprs = alias_columns(
        return_count=F.count("*"),
        restated_count=F.count_if(F.col("first.report_id") != F.col("last.report_id")),
        raised_count=F.count_if(billed_change > 0),
        lowered_count=F.count_if(billed_change < 0),
        net_change_mwh=F.coalesce(F.sum(billed_change), F.lit(0.0)),
    )
    year = F.year("report_month").alias("year")
    return (
        filter_licensed_reports(returns_df, discos)
        .groupBy("disco_name", year)
        .agg(*agg_exprs)
    )
