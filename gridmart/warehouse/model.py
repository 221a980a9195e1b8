"""Warehouse table definitions, which drive loading, validation and delivery."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from gridmart import domain
from gridmart.operators.constraints import Field, build_schema
from gridmart.sources import layouts

# Partition column of the stored fact tables: the year of the fact's date.
FACT_YEAR = "fact_year"


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only table with a dense surrogate key. Its first attribute is the natural key."""

    name: str
    key: str
    attributes: tuple[Field, ...]

    kind = "dimension"

    @property
    def natural_key(self) -> Field:
        return self.attributes[0]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (Field(self.key, IntegerType(), required=True), *self.attributes)

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)


@dataclass(frozen=True)
class DimensionLookup:
    """A lookup from a report column to a dimension's surrogate key.

    Unmatched reports are rejected with `reject_as` if it is set, otherwise loaded with a null key.
    """

    dimension: Dimension
    source: str
    reject_as: str | None = None


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table. `links` lists the date lookup first and the report sender lookup second.

    `energy` names the measure used as a control total when reconciling copies of the table.
    """

    name: str
    key: str
    feed: layouts.Feed
    links: tuple[DimensionLookup, ...]
    content: tuple[Field, ...]
    energy: str
    unique: str | None = None

    kind = "fact"

    @property
    def date(self) -> DimensionLookup:
        return self.links[0]

    @property
    def sender(self) -> DimensionLookup:
        return self.links[1]

    @property
    def content_columns(self) -> list[str]:
        return [field.name for field in self.content]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The surrogate key, the content fields, and the arrival and load timestamps."""
        return (
            Field(self.key, LongType(), required=True),
            *self.content,
            Field("received_at", TimestampNTZType()),
            Field("created_at", TimestampNTZType()),
        )

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)


Table = Dimension | Fact


def _string_field(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


def _decimal_field(name: str, precision: int, scale: int, **constraints) -> Field:
    return Field(name, DecimalType(precision, scale), **constraints)


DIM_DATE = Dimension(
    "dim_date",
    key="date_key",
    attributes=(
        Field("full_date", DateType(), required=True),
        Field("year", ShortType(), required=True),
        Field("quarter", ShortType(), required=True),
        _string_field("quarter_label", 10, required=True),
        Field("month", ShortType(), required=True),
        _string_field("month_name", 15, required=True),
        Field("day_of_month", ShortType(), required=True),
        _string_field("day_of_week", 10, required=True),
        Field("is_weekend", BooleanType(), required=True, default=False),
        Field("fiscal_year", ShortType(), required=True),
    ),
)

DIM_DISCO = Dimension(
    "dim_disco",
    key="disco_key",
    attributes=(
        _string_field("disco_name", 60, required=True),
        _string_field("region", 30, required=True),
        _string_field("headquarters", 60),
        _string_field("states_covered"),
        Field("privatised_year", ShortType()),
        _string_field("license_number", 30),
        Field("is_active", BooleanType(), default=True),
        # The licence filing that added the distributor; null for those from the register.
        Field("filing_id", LongType()),
    ),
)

DIM_CUSTOMER_CLASS = Dimension(
    "dim_customer_class",
    key="class_key",
    attributes=(
        _string_field("class_name", 40, required=True),
        _string_field("voltage_level", required=True, allowed=domain.VOLTAGE_LEVELS),
        _string_field("description"),
        _decimal_field("typical_load_kw", 10, 2),
    ),
)

DIM_TARIFF_BAND = Dimension(
    "dim_tariff_band",
    key="band_key",
    attributes=(
        _string_field("band_name", 10, required=True),
        _decimal_field("min_hours", 4, 1, required=True),
        _decimal_field("max_hours", 4, 1, required=True),
        _string_field("description", 80),
    ),
)

DIM_RENEWABLE_TYPE = Dimension(
    "dim_renewable_type",
    key="type_key",
    attributes=(
        _string_field("type_name", 30, required=True),
        _string_field("category", 30),
        _decimal_field("emission_factor_kg_co2_kwh", 6, 4),
    ),
)

FACT_CONSUMPTION = Fact(
    "fact_consumption",
    key="consumption_key",
    feed=layouts.CONSUMPTION,
    links=(
        DimensionLookup(DIM_DATE, "record_date", reject_as="no_date"),
        DimensionLookup(DIM_DISCO, "disco", reject_as="unknown_disco"),
        DimensionLookup(DIM_CUSTOMER_CLASS, "customer_class"),
        DimensionLookup(DIM_TARIFF_BAND, "tariff_band"),
    ),
    content=(
        Field("report_id", LongType()),
        Field("feeder_id", LongType()),
        Field("date_key", IntegerType()),
        Field("disco_key", IntegerType()),
        Field("class_key", IntegerType()),
        Field("band_key", IntegerType()),
        _decimal_field("energy_injected_mwh", 12, 2, required=True),
        _decimal_field("energy_billed_mwh", 12, 2, required=True),
        _decimal_field("system_loss_mwh", 12, 2, required=True),
        _decimal_field("loss_rate_pct", 6, 2),
        _decimal_field("atc_c_loss_pct", 6, 2),
        _decimal_field("hours_of_supply", 4, 1),
        _decimal_field("collection_efficiency_pct", 6, 2),
        _decimal_field("tariff_rate_ngn_kwh", 8, 2),
        _decimal_field("revenue_ngn_millions", 12, 2),
        _decimal_field("revenue_collected_ngn_m", 12, 2),
        Field("customer_count", IntegerType()),
        _decimal_field("energy_per_customer_kwh", 10, 2),
        _string_field("state", 40),
        _string_field("region", 30),
    ),
    energy="energy_injected_mwh",
)

FACT_OUTAGES = Fact(
    "fact_outages",
    key="outage_key",
    feed=layouts.OUTAGES,
    links=(
        DimensionLookup(DIM_DATE, "start_datetime", reject_as="no_date"),
        DimensionLookup(DIM_DISCO, "disco", reject_as="unknown_disco"),
    ),
    content=(
        _string_field("outage_id", 20, required=True),
        Field("report_id", LongType()),
        Field("feeder_id", LongType()),
        Field("date_key", IntegerType()),
        Field("disco_key", IntegerType()),
        Field("start_datetime", TimestampNTZType(), required=True),
        Field("end_datetime", TimestampNTZType()),
        _decimal_field("duration_hours", 8, 2),
        _decimal_field("response_time_hrs", 6, 2),
        Field("customers_affected", IntegerType()),
        _decimal_field("mwh_lost", 10, 2),
        _decimal_field("saidi_minutes", 12, 0),
        Field("saifi_events", IntegerType(), default=1),
        _string_field("cause_category", 50),
        _string_field("cause_grouped", 30),
        _string_field("severity", 10),
        _string_field("affected_state", 40),
        _string_field("fault_location", 120),
        Field("resolved", BooleanType(), default=False),
    ),
    energy="mwh_lost",
    unique="outage_id",
)

FACT_RENEWABLE = Fact(
    "fact_renewable",
    key="renewable_key",
    feed=layouts.RENEWABLE,
    links=(
        DimensionLookup(DIM_DATE, "record_date", reject_as="no_date"),
        DimensionLookup(DIM_RENEWABLE_TYPE, "renewable_type", reject_as="unknown_type"),
    ),
    content=(
        Field("report_id", LongType()),
        Field("site_id", LongType()),
        Field("date_key", IntegerType()),
        Field("type_key", IntegerType()),
        _string_field("state", 40),
        _decimal_field("installed_capacity_mw", 10, 2),
        _decimal_field("generation_mwh", 12, 2),
        _decimal_field("capacity_factor_pct", 6, 2),
        _decimal_field("grid_share_pct", 8, 4),
        _decimal_field("co2_avoided_tonnes", 12, 2),
        Field("project_count", IntegerType()),
        _decimal_field("investment_usd_millions", 12, 2),
        _decimal_field("lcoe_estimate_usd_mwh", 8, 2),
    ),
    energy="generation_mwh",
)

DIMENSIONS = (
    DIM_DATE,
    DIM_DISCO,
    DIM_CUSTOMER_CLASS,
    DIM_TARIFF_BAND,
    DIM_RENEWABLE_TYPE,
)
FACTS = (FACT_CONSUMPTION, FACT_OUTAGES, FACT_RENEWABLE)
TABLES = DIMENSIONS + FACTS
