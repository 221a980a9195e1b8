"""Explicit schemas for all inputs, so readers never rely on schema inference."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_BOOLEAN = BooleanType()

# The order in which the regulator received reports.
ARRIVAL_ORDER = ("received_at", "report_id")


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return `base` with `columns` appended. Existing columns change type but keep their position."""
    return build_schema(**{column.name: column.dataType for column in base} | columns)


@dataclass(frozen=True)
class Feed:
    """The source, raw and cleaned schemas for one of the three report types."""

    name: str
    reporter_id: str
    plain: StructType
    cleaning_sets: dict[str, DataType]
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def raw(self) -> StructType:
        """The three ingestion metadata columns followed by the source schema (`plain`)."""
        metadata = build_schema(
            report_id=_LONG, received_at=_TIMESTAMP, **{self.reporter_id: _LONG}
        )
        return StructType(metadata.fields + self.plain.fields)

    @property
    def clean(self) -> StructType:
        return extend_schema(self.raw, **self.cleaning_sets)


_MEASURES_SCHEMA = build_schema(
    energy_injected_mwh=_DOUBLE,
    energy_billed_mwh=_DOUBLE,
    system_loss_mwh=_DOUBLE,
    loss_rate_pct=_DOUBLE,
    tariff_rate_ngn_kwh=_DOUBLE,
    revenue_ngn_millions=_DOUBLE,
    customer_count=_LONG,
    collection_efficiency_pct=_DOUBLE,
    hours_of_supply=_DOUBLE,
)
CONSUMPTION_MEASURES = tuple(_MEASURES_SCHEMA.names)

CONSUMPTION = Feed(
    "consumption",
    reporter_id="feeder_id",
    plain=build_schema(
        record_date=_DATE,
        year=_INT,
        month=_INT,
        month_name=_STRING,
        disco=_STRING,
        state=_STRING,
        customer_class=_STRING,
        voltage_level=_STRING,
        **{measure.name: measure.dataType for measure in _MEASURES_SCHEMA},
    ),
    # Integer columns become doubles because median imputation can produce fractional values.
    cleaning_sets=dict(
        year=_DOUBLE,
        month=_DOUBLE,
        customer_count=_DOUBLE,
        quarter=_DOUBLE,
        quarter_label=_STRING,
        atc_c_loss_pct=_DOUBLE,
        revenue_collected_ngn_m=_DOUBLE,
        energy_per_customer_kwh=_DOUBLE,
        tariff_band=_STRING,
        region=_STRING,
    ),
)

OUTAGES = Feed(
    "outages",
    reporter_id="feeder_id",
    plain=build_schema(
        outage_id=_STRING,
        disco=_STRING,
        affected_state=_STRING,
        start_datetime=_TIMESTAMP,
        end_datetime=_TIMESTAMP,
        duration_hours=_DOUBLE,
        cause_category=_STRING,
        severity=_STRING,
        customers_affected=_LONG,
        mwh_lost=_DOUBLE,
        response_time_hrs=_DOUBLE,
        fault_location=_STRING,
        resolved=_BOOLEAN,
    ),
    cleaning_sets=dict(
        year=_INT,
        month=_INT,
        hour_of_day=_INT,
        day_of_week=_STRING,
        duration_hours_calc=_DOUBLE,
        saidi_minutes=_DOUBLE,
        saifi_events=_INT,
        cause_grouped=_STRING,
    ),
    defaults={"resolved": False},
)

RENEWABLE = Feed(
    "renewable",
    reporter_id="site_id",
    plain=build_schema(
        record_date=_DATE,
        year=_INT,
        month=_INT,
        state=_STRING,
        renewable_type=_STRING,
        installed_capacity_mw=_DOUBLE,
        generation_mwh=_DOUBLE,
        capacity_factor_pct=_DOUBLE,
        co2_avoided_tonnes=_DOUBLE,
        project_count=_LONG,
        investment_usd_millions=_DOUBLE,
    ),
    cleaning_sets=dict(
        quarter=_INT, grid_share_pct=_DOUBLE, lcoe_estimate_usd_mwh=_INT
    ),
)

FEEDS = (CONSUMPTION, OUTAGES, RENEWABLE)

CSV_FILES = build_schema(
    file_id=_LONG,
    dataset=_STRING,
    file_name=_STRING,
    received_at=_TIMESTAMP,
    content=_STRING,
)
FAULT_TICKETS = build_schema(
    ticket_ref=_STRING,
    received_at=_TIMESTAMP,
    disco=_STRING,
    feeder_no=_INT,
    street=_STRING,
    opened_at=_TIMESTAMP,
    estimated_hours=_DOUBLE,
)
FEEDERS = build_schema(
    feeder_id=_LONG,
    disco=_STRING,
    state=_STRING,
    contracted_band=_STRING,
    customers_connected=_INT,
    upstream_feeder_id=_LONG,
    commissioned_on=_DATE,
)
FEEDER_INSPECTIONS = build_schema(
    inspection_id=_LONG, feeder_id=_LONG, inspected_on=_DATE, theft_found=_BOOLEAN
)
DEMAND_PLANS = build_schema(
    plan_id=_LONG,
    feeder_id=_LONG,
    disco=_STRING,
    customer_class=_STRING,
    plan_year=_INT,
    base_mwh=_DOUBLE,
    base_customers=_INT,
    loss_rate=_DOUBLE,
    tariff_rate_ngn_kwh=_DOUBLE,
)
RENEWABLE_SITES = build_schema(
    site_id=_LONG,
    state=_STRING,
    renewable_type=_STRING,
    capacity_mw=_DOUBLE,
    base_capacity_factor=_DOUBLE,
    wind_factor=_DOUBLE,
    unit_cost_usd_m=_DOUBLE,
    commissioned_on=_DATE,
)
_LICENCE_FIELDS = dict(
    disco_name=_STRING,
    region=_STRING,
    headquarters=_STRING,
    states_covered=_STRING,
    privatised_year=_INT,
)
DISCOS = build_schema(**_LICENCE_FIELDS, size_factor=_DOUBLE)
DISCO_FILINGS = build_schema(filing_id=_LONG, filed_at=_TIMESTAMP, **_LICENCE_FIELDS)

INPUT_TABLES = {
    **{feed.name: feed.raw for feed in FEEDS},
    "csv_files": CSV_FILES,
    "fault_tickets": FAULT_TICKETS,
    "feeders": FEEDERS,
    "feeder_inspections": FEEDER_INSPECTIONS,
    "demand_plans": DEMAND_PLANS,
    "renewable_sites": RENEWABLE_SITES,
    "discos": DISCOS,
    "disco_filings": DISCO_FILINGS,
}
