"""Derived metrics and classifications defined by the regulator."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.dates import elapsed_hours
from gridmart.functions.logic import ColumnOrName, as_column, case_when, map_code
from gridmart.functions.numbers import exact_sum, ratio, round_half_even


def revenue_collected(revenue: ColumnOrName, efficiency_pct: ColumnOrName) -> Column:
    """Compute collected revenue from billed revenue and collection efficiency."""
    return round_half_even(as_column(revenue) * as_column(efficiency_pct) / 100, 2)


def energy_per_customer(
    billed_mwh: ColumnOrName, customer_count: ColumnOrName
) -> Column:
    """Compute billed kWh per customer; null if the customer count is zero or null."""
    return round_half_even(ratio(as_column(billed_mwh) * 1000, customer_count), 2)


def tariff_band(
    hours: ColumnOrName,
    labels: Mapping[str, tuple[float, float]] = domain.SUPPLY_HOUR_LABELS,
) -> Column:
    """Return the band label for daily supply hours. Lower bounds are exclusive."""
    hours = as_column(hours)
    return case_when(
        ((hours > low) & (hours <= high), name) for name, (low, high) in labels.items()
    )


def earned_band(hours: ColumnOrName) -> Column:
    """Return the highest tariff band that the daily supply hours qualify for."""
    hours = as_column(hours)
    return case_when(
        (hours.between(band.min_hours, band.max_hours), band.band_name)
        for band in domain.TARIFF_BANDS
    )


def min_supply_hours(band_name: ColumnOrName) -> Column:
    """Return a band's minimum daily supply hours; null unless the band name matches exactly."""
    return map_code(
        band_name, {band.band_name: band.min_hours for band in domain.TARIFF_BANDS}
    )


def voltage_level(customer_class: ColumnOrName) -> Column:
    levels = {
        member.class_name: member.voltage_level for member in domain.CUSTOMER_CLASSES
    }
    return map_code(customer_class, levels)


def full_atc_c_loss() -> Column:
    """Aggregate consumption facts into ATC&C loss: the percentage of injected energy not paid for.

    The stored `atc_c_loss_pct` covers unbilled energy only; this also includes collection losses.
    """
    billing_rate = ratio(
        exact_sum("energy_billed_mwh"), exact_sum("energy_injected_mwh")
    )
    collection_rate = ratio(
        exact_sum("revenue_collected_ngn_m"), exact_sum("revenue_ngn_millions")
    )
    return 100 * (1 - billing_rate * collection_rate)


def outage_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute outage duration from the timestamps. It may differ from the reported duration."""
    return round_half_even(elapsed_hours(start, end), 2)


def customer_minutes(
    duration_hours: ColumnOrName, customers_affected: ColumnOrName
) -> Column:
    """Compute total minutes of interruption across all affected customers."""
    return F.rint(as_column(duration_hours) * 60 * as_column(customers_affected))


def cause_group(cause: ColumnOrName) -> Column:
    cause = as_column(cause)
    cases = (
        (cause.isin(*causes), group) for group, causes in domain.CAUSE_GROUPS.items()
    )
    return case_when(cases, otherwise=domain.DEFAULT_CAUSE_GROUP)


def severity(duration_hours: ColumnOrName) -> Column:
    """Return the expected severity for an outage duration; null if the duration is null."""
    hours = as_column(duration_hours)
    return (
        F.when(hours > domain.CRITICAL_SEVERITY_HOURS, "Critical")
        .when(hours > domain.HIGH_SEVERITY_HOURS, "High")
        .when(hours.isNotNull(), "Medium")
    )


def grid_share(generation_mwh: ColumnOrName) -> Column:
    """Return monthly generation as a percentage of the national grid's monthly average."""
    return round_half_even(as_column(generation_mwh) / domain.GRID_MONTHLY_MWH * 100, 4)


def energy_cost(renewable_type: ColumnOrName) -> Column:
    """Return the levelised cost of energy in USD per MWh; null for an unknown technology."""
    return map_code(renewable_type, domain.ENERGY_COST_USD_MWH)


def in_calendar(timestamp: ColumnOrName) -> Column:
    """Check whether a date or wall-clock timestamp is within the default calendar range."""
    return F.to_date(timestamp).between(
        str(domain.CALENDAR_START), str(domain.CALENDAR_END)
    )
