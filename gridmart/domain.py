"""Sector constants: the regulator's valid ranges, code lists and planning assumptions."""

from datetime import date
from typing import NamedTuple

# Date range of a new warehouse's calendar. Reports dated outside it are quarantined.
CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2024, 12, 31)

# Inclusive (minimum, maximum) valid range for each monthly consumption measure.
CONSUMPTION_RANGES = {
    "energy_injected_mwh": (0, 200_000),
    "energy_billed_mwh": (0, 150_000),
    "loss_rate_pct": (0, 80),
    "tariff_rate_ngn_kwh": (1, 200),
    "hours_of_supply": (0, 24),
    "collection_efficiency_pct": (0, 100),
}

# Band labels assigned to daily supply hours during cleaning: (exclusive min, inclusive max).
# These thresholds are more lenient than the minimum hours in TARIFF_BANDS.
SUPPLY_HOUR_LABELS = {
    "Band E": (0, 4),
    "Band D": (4, 8),
    "Band C": (8, 12),
    "Band B": (12, 16),
    "Band A": (16, 24),
}

# Outage causes by reporting group. Unlisted causes map to DEFAULT_CAUSE_GROUP.
CAUSE_GROUPS = {
    "Technical": (
        "Conductor Failure",
        "Transformer Fault",
        "Cable Fault",
        "Equipment Overload",
        "Substation Tripping",
        "Metering Fault",
    ),
    "Environmental": ("Tree Contact", "Storm Damage"),
    "Non-Technical": ("Vandalism", "Billing Disconnect"),
    "System": ("Load Shedding (GENCO)",),
}
DEFAULT_CAUSE_GROUP = "Other"

# Outage durations in hours: the severity thresholds and the maximum plausible estimate.
HIGH_SEVERITY_HOURS = 8
CRITICAL_SEVERITY_HOURS = 24
MAX_OUTAGE_HOURS = 72

# Average monthly energy fed into the national grid, and its CO2 emission factor.
GRID_MONTHLY_MWH = 3_200_000
GRID_CO2_TONNES_PER_MWH = 0.43

# Levelised cost of energy per technology, in USD per MWh.
ENERGY_COST_USD_MWH = {"Solar_PV": 45, "Small_Hydro": 55, "Wind": 65, "Biomass": 80}

# Planning assumptions. Growth is linear from the base year.
PLANNING_BASE_YEAR = 2019
DEMAND_GROWTH_PER_YEAR = 0.03
RENEWABLE_GROWTH_PER_YEAR = 0.08
HOURS_PER_MONTH = 730
DRY_MONTHS = (11, 12, 1, 2, 3)
WET_MONTHS = (6, 7, 8)
HIGH_WATER_MONTHS = (6, 7, 8, 9)


class SeasonalFactors(NamedTuple):
    """Seasonal multipliers keyed by groups of months, with a default for all other months."""

    factors: dict[tuple[int, ...], float]
    otherwise: float


DEMAND_SEASONS = SeasonalFactors({DRY_MONTHS: 1.15, WET_MONTHS: 0.85}, otherwise=1.0)
RENEWABLE_SEASONS = {
    "Solar_PV": SeasonalFactors({DRY_MONTHS: 1.3}, otherwise=0.8),
    "Small_Hydro": SeasonalFactors({HIGH_WATER_MONTHS: 1.4}, otherwise=0.7),
}


class TariffBand(NamedTuple):
    band_name: str
    min_hours: float
    max_hours: float
    description: str


class CustomerClass(NamedTuple):
    class_name: str
    voltage_level: str
    description: str
    typical_load_kw: float


class RenewableType(NamedTuple):
    type_name: str
    category: str
    emission_factor_kg_co2_kwh: float


# Members of the three seeded dimensions, in key order.
TARIFF_BANDS = (
    TariffBand("Band A", 20, 24, "Minimum 20 hours supply per day"),
    TariffBand("Band B", 16, 20, "Minimum 16 hours supply per day"),
    TariffBand("Band C", 12, 16, "Minimum 12 hours supply per day"),
    TariffBand("Band D", 8, 12, "Minimum 8 hours supply per day"),
    TariffBand("Band E", 0, 8, "Below 8 hours supply per day"),
)
CUSTOMER_CLASSES = (
    CustomerClass("Residential_LV", "LV", "Residential customers on low voltage", 2.5),
    CustomerClass("Commercial_LV", "LV", "Commercial customers on low voltage", 15.0),
    CustomerClass("Industrial_HV", "HV", "Industrial customers on high voltage", 500.0),
    CustomerClass(
        "Special_Load_HV", "HV", "Special loads e.g. telecom, govt, airports", 200.0
    ),
)
RENEWABLE_TYPES = (
    RenewableType("Solar_PV", "Solar", 0.0),
    RenewableType("Small_Hydro", "Hydro", 0.004),
    RenewableType("Wind", "Wind", 0.0),
    RenewableType("Biomass", "Biomass", 0.23),
)
VOLTAGE_LEVELS = ("LV", "HV")
CLASS_NAMES = tuple(member.class_name for member in CUSTOMER_CLASSES)

# Nigeria's licensed distributors, used when the caller supplies no reference table:
# name, region, headquarters, states covered, year of privatisation, size factor.
NIGERIAN_DISCOS = (
    ("Abuja DisCo", "North Central", "Abuja", "FCT, Niger, Nasarawa, Kogi", 2013, 1.2),
    ("Benin DisCo", "South South", "Benin City", "Edo, Delta, Ondo", 2013, 0.88),
    ("Eko DisCo", "South West", "Lagos", "Lagos (South)", 2013, 1.35),
    ("Enugu DisCo", "South East", "Enugu", "Enugu, Ebonyi, Anambra, Abia", 2013, 0.9),
    ("Ibadan DisCo", "South West", "Ibadan", "Oyo, Ogun, Osun, Kwara", 2013, 1.0),
    ("Ikeja DisCo", "South West", "Ikeja", "Lagos (North)", 2013, 1.4),
    ("Jos DisCo", "North Central", "Jos", "Plateau, Benue, Nassarawa", 2013, 0.75),
    (
        "Kaduna DisCo",
        "North West",
        "Kaduna",
        "Kaduna, Kebbi, Sokoto, Zamfara",
        2013,
        0.95,
    ),
    ("Kano DisCo", "North West", "Kano", "Kano, Jigawa, Katsina", 2013, 1.1),
    (
        "Port Harcourt DisCo",
        "South South",
        "Port Harcourt",
        "Rivers, Bayelsa, Akwa Ibom, Cross River",
        2013,
        1.05,
    ),
    (
        "Yola DisCo",
        "North East",
        "Yola",
        "Adamawa, Taraba, Borno, Yobe, Gombe",
        2013,
        0.6,
    ),
)
