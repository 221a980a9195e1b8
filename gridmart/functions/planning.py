"""Planning formulas that derive monthly measures from feeder or site assumptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.logic import ColumnOrName, as_column, case_when
from gridmart.functions.numbers import clip, nan_to_null, round_half_even


def season_factor(month: ColumnOrName, seasons: domain.SeasonalFactors) -> Column:
    month = as_column(month)
    cases = (
        (month.isin(*months), factor) for months, factor in seasons.factors.items()
    )
    return case_when(cases, otherwise=seasons.otherwise)


def renewable_season_factor(
    renewable_type: ColumnOrName, month: Column, wind_factor: Column
) -> Column:
    """Return the seasonal factor for solar and hydro, the site's factor for wind, otherwise 1.0."""
    factors = {
        name: season_factor(month, seasons)
        for name, seasons in domain.RENEWABLE_SEASONS.items()
    }
    factors["Wind"] = wind_factor
    technology = as_column(renewable_type)
    return case_when(
        ((technology == name, factor) for name, factor in factors.items()), 1.0
    )


def growth_factor(
    year: ColumnOrName, rate: float, base_year: int = domain.PLANNING_BASE_YEAR
) -> Column:
    """Return the linear growth multiplier: 1 plus `rate` for each year since `base_year`."""
    return 1 + rate * (as_column(year).cast("double") - base_year)


def energy_balance(
    injected_mwh: Column, loss_rate: Column, tariff: Column
) -> dict[str, Column]:
    """Derive consumption measures from injected energy, a fractional loss rate and a tariff."""
    billed_mwh = injected_mwh * (1 - loss_rate)
    return _round_measures(
        energy_injected_mwh=injected_mwh,
        energy_billed_mwh=billed_mwh,
        system_loss_mwh=injected_mwh - billed_mwh,
        loss_rate_pct=loss_rate * 100,
        revenue_ngn_millions=billed_revenue(billed_mwh, tariff),
    )


def billed_revenue(billed_mwh: Column, tariff_ngn_kwh: Column) -> Column:
    """Compute billed revenue in millions of naira, without rounding."""
    return billed_mwh * 1000 * tariff_ngn_kwh / 1_000_000


def site_yield(
    capacity_mw: Column, capacity_factor: Column, growth: Column, unit_cost: Column
) -> dict[str, Column]:
    """Compute a site's monthly measures. Avoided CO2 and investment stay at base-year levels."""
    base_output = capacity_mw * capacity_factor * domain.HOURS_PER_MONTH
    return _round_measures(
        installed_capacity_mw=capacity_mw * growth,
        generation_mwh=base_output * growth,
        capacity_factor_pct=capacity_factor * 100,
        co2_avoided_tonnes=base_output * domain.GRID_CO2_TONNES_PER_MWH,
        investment_usd_millions=capacity_mw * unit_cost,
    )


def expected_duration(estimated_hours: ColumnOrName) -> Column:
    """Round an estimate to 0.1 hours and cap it at `MAX_OUTAGE_HOURS`; null if negative or NaN."""
    hours = nan_to_null(estimated_hours)
    return F.when(
        hours >= 0, clip(round_half_even(hours, 1), 0, domain.MAX_OUTAGE_HOURS)
    )


def _round_measures(**measures: Column) -> dict[str, Column]:
    """Round measures to two decimal places. Apply last so rounding errors do not propagate."""
    return {name: round_half_even(value, 2) for name, value in measures.items()}
