"""Small input tables covering edge cases. All names, text and values are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gridmart import domain
from gridmart.sources import layouts

# Code-point order differs from UTF-16 order for the last two, and one region is too long to load.
DISCOS = {
    "Alpha DisCo": "North",
    "Alpho DisCo": "North",
    "Éclair DisCo": "South",
    "Silent DisCo": "South",
    "Wide DisCo": "R" * 31,
    "\uff5e DisCo": "East",
    "\U0001f50c DisCo": "East",
}
_SENDERS = [name for name in DISCOS if name != "Silent DisCo"] + ["Alpha DisCo"] * 5
_MISSPELT_DISCO_NAMES = [
    "alpha disco",
    " Alpha\u00a0\tDisCo ",
    "Alphx DisCo",
    "lAphaDisCo",
    "Eclair",
    "",
    "N/A",
]
_STATES = ["Ash", "Birch", " Ash", "ash", "NA", "\U0001f333" * 40, "S" * 41]
_CAUSES = [cause for causes in domain.CAUSE_GROUPS.values() for cause in causes]
_EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    0.125,
    1.005,
    2.675,
    -7.345,
    1e-7,
    1e15,
]
_CSV_TEXTS = [
    "Ash",
    " Ash ",
    '"a,b"',
    '"two\r\nlines"',
    '"say ""hi"""',
    '""""',
    "a\rb",
    "TRUE",
    "\U0001f333",
]
_NEAR_OVERFLOW = [9999.994, 9999.995, 99999999.995, 9999999999.994, 9999999999.995]

# New York DST transitions: clocks skip an hour on the first date and repeat one on the second.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2018, 12, 31, 22),
    datetime(2020, 2, 29, 22),
    datetime(2024, 12, 31, 22),
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in layouts.INPUT_TABLES:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(table, output_dir / f"{table_name}.parquet", row_group_size=500)
    return str(output_dir)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(layouts.INPUT_TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), layouts.INPUT_TABLES[table_name]
    )


def discos() -> list[dict]:
    areas = ["Ash, Birch", "Ash,,Cedar ,Ash, ", None, "", "\tAsh", "Birch", "Ash"]
    sizes = [1.45, math.nan, None, 0.5, math.inf, 0.7, 1.1]
    years = [2013, None, 32767, 32768, -32769, 2014, 2015]
    return [
        dict(
            disco_name=name,
            region=region,
            states_covered=area,
            privatised_year=year,
            size_factor=size,
        )
        for (name, region), area, size, year in zip(DISCOS.items(), areas, sizes, years)
    ]


def make_consumption_report(report_id: int, **changes) -> dict:
    """Build a consumption report whose default values load unchanged."""
    return (
        dict(
            report_id=report_id,
            received_at=datetime(2021, 2, 10) + timedelta(minutes=report_id),
            feeder_id=1,
            record_date=date(2021, 1, 1),
            year=2021,
            month=1,
            month_name="January",
            disco="Alpha DisCo",
            state="Ash",
            customer_class="Residential_LV",
            voltage_level="LV",
            energy_injected_mwh=1000.0,
            energy_billed_mwh=600.0,
            system_loss_mwh=400.0,
            loss_rate_pct=40.0,
            tariff_rate_ngn_kwh=50.0,
            revenue_ngn_millions=30.0,
            customer_count=300,
            collection_efficiency_pct=75.0,
            hours_of_supply=14.0,
        )
        | changes
    )


def outage_report(report_id: int, **changes) -> dict:
    """Build an outage report with its own outage ID and default values that load unchanged."""
    return (
        dict(
            report_id=report_id,
            received_at=datetime(2021, 1, 6) + timedelta(minutes=report_id),
            feeder_id=1,
            outage_id=f"OUT-{report_id}",
            disco="Alpha DisCo",
            affected_state="Ash",
            start_datetime=datetime(2021, 1, 5, 10),
            end_datetime=datetime(2021, 1, 5, 12),
            duration_hours=2.0,
            cause_category="Cable Fault",
            severity="Medium",
            customers_affected=100,
            mwh_lost=5.0,
            response_time_hrs=1.0,
            fault_location="Feeder 01 / Mill Road",
            resolved=True,
        )
        | changes
    )


def make_renewable_report(report_id: int, **changes) -> dict:
    """Build a renewable report whose default values load unchanged."""
    return (
        dict(
            report_id=report_id,
            received_at=datetime(2021, 2, 10) + timedelta(minutes=report_id),
            site_id=1,
            record_date=date(2021, 1, 1),
            year=2021,
            month=1,
            state="Ash",
            renewable_type="Solar_PV",
            installed_capacity_mw=10.0,
            generation_mwh=1500.0,
            capacity_factor_pct=20.0,
            co2_avoided_tonnes=645.0,
            project_count=2,
            investment_usd_millions=12.0,
        )
        | changes
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    return _TestDataGenerator(seed).tables()


class _TestDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        def add_duplicates(rows: list[dict]) -> list[dict]:
            rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
            return self.sample(rows, len(rows))

        return {
            "discos": discos(),
            "consumption": add_duplicates([self.consumption(n) for n in range(900)]),
            "outages": add_duplicates([self.outage(n) for n in range(900)]),
            "renewable": add_duplicates([self.renewable(n) for n in range(300)]),
            "fault_tickets": add_duplicates([self.ticket(n) for n in range(150)]),
            "feeders": [self.feeder(n) for n in range(1, 40)],
            "demand_plans": [self.plan(n) for n in range(80)],
            "renewable_sites": [self.site(n) for n in range(1, 14)],
            "disco_filings": [self.filing(n) for n in range(40)],
            "csv_files": [self.upload(n) for n in range(150)],
        }

    def mostly(self, typical: object, *edge_cases: object) -> object:
        return typical if self.random() < 0.9 else self.choice([None, *edge_cases])

    def number(self, upper_bound: float) -> float | None:
        return self.mostly(
            round(self.uniform(0, upper_bound), 3), *_EDGE_CASE_NUMBERS, *_NEAR_OVERFLOW
        )

    def count(self) -> int | None:
        return self.mostly(self.randint(1, 5000), 0, -3, 2**31 - 1, 2**31, -(2**31) - 1)

    def disco(self) -> str | None:
        return self.mostly(self.choice(_SENDERS), *_MISSPELT_DISCO_NAMES)

    def feeder_id(self) -> int | None:
        return self.mostly(self.choice([1, 1, 1, 2, 3, 4, 5]), 999)

    def customer_class(self) -> str | None:
        return self.mostly(self.choice(domain.CLASS_NAMES), "residential_lv", "")

    def technology(self) -> str | None:
        return self.mostly(
            self.choice(list(domain.ENERGY_COST_USD_MWH)), "Tidal", "wind"
        )

    def month(self) -> date | None:
        typical = date(self.choice([2019, 2021, 2022]), self.randint(1, 12), 1)
        return self.mostly(
            typical,
            typical.replace(day=15),
            date(2018, 12, 31),
            date(2025, 1, 1),
            date(2024, 12, 31),
        )

    def moment(self) -> datetime:
        micros = self.choice([0] * 9 + [250_001])
        return self.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            minutes=5 * self.randrange(50), microseconds=micros
        )

    def arrival(self) -> datetime:
        return self.choice(_EDGE_CASE_TIMESTAMPS[:2]) + timedelta(
            hours=self.choice([0, 1, 168, 169]), microseconds=self.choice([0, 0, 1])
        )

    def consumption(self, report_id: int) -> dict:
        upper_bounds = (210_000, 160_000, 5000, 85, 210, 900, None, 105, 25)
        measures = {
            name: self.number(upper_bound)
            for name, upper_bound in zip(layouts.CONSUMPTION_MEASURES, upper_bounds)
            if upper_bound
        }
        measures["hours_of_supply"] = self.choice(
            [measures["hours_of_supply"]] * 6 + [0.0, 8.0, 15.95, 20.0]
        )
        return make_consumption_report(
            report_id,
            received_at=self.arrival(),
            feeder_id=self.feeder_id(),
            record_date=self.month(),
            year=self.mostly(2021, 1999),
            month=self.mostly(self.randint(1, 12)),
            disco=self.disco(),
            state=self.mostly("Ash", *_STATES),
            customer_class=self.customer_class(),
            voltage_level=self.mostly("LV", "lv", "11kV", ""),
            customer_count=self.count(),
            **measures,
        )

    def outage(self, report_id: int) -> dict:
        start = self.moment()
        minutes = (
            self.mostly(self.choice([5, 5, 10, 15, 30]), 0, -60, 3000, 100_000) or 0
        )
        return outage_report(
            report_id,
            received_at=self.arrival(),
            feeder_id=self.feeder_id(),
            outage_id=self.mostly(
                f"{self.randrange(700):08X}-ABC", "X" * 20, "X" * 21, "", "0000000a-abc"
            ),
            disco=self.disco(),
            affected_state=self.mostly("Birch", *_STATES),
            start_datetime=self.mostly(
                start, datetime(2020, 3, 1), datetime(1969, 12, 31, 23, 59)
            ),
            end_datetime=self.mostly(
                start + timedelta(minutes=minutes), datetime(2019, 2, 1)
            ),
            duration_hours=self.choice([minutes / 60, self.number(80), 8.0, 24.0]),
            cause_category=self.mostly(
                self.choice(_CAUSES), "Flood", "vandalism", "C" * 51
            ),
            severity=self.mostly(
                self.choice(["Medium", "High", "Critical"]), "critical", "Catastrophic"
            ),
            customers_affected=self.count(),
            mwh_lost=self.number(6000),
            response_time_hrs=self.number(13),
            fault_location=self.mostly(
                f"Feeder {self.randrange(9)}", "", ' a, "b"\r\nc\\ ', "null", "L" * 121
            ),
            resolved=self.mostly(self.random() < 0.7),
        )

    def renewable(self, report_id: int) -> dict:
        return make_renewable_report(
            report_id,
            received_at=self.arrival(),
            site_id=self.mostly(self.randint(1, 8), 999),
            record_date=self.month(),
            state=self.mostly("Ash", *_STATES),
            renewable_type=self.technology(),
            installed_capacity_mw=self.number(100),
            generation_mwh=self.number(30_000),
            capacity_factor_pct=self.number(60),
            co2_avoided_tonnes=self.number(9000),
            project_count=self.count(),
            investment_usd_millions=self.number(300),
        )

    def ticket(self, index: int) -> dict:
        return dict(
            ticket_ref=f"{index // 2:08x}-abc{index % 2}",
            received_at=self.arrival(),
            disco=self.disco(),
            feeder_no=self.mostly(self.randrange(30), -1, 230),
            street=self.mostly("Mill Road", "", "100% %s"),
            opened_at=self.mostly(self.moment()),
            estimated_hours=self.choice(
                [self.number(90), self.number(30), 8.05, 0.25, -0.04]
            ),
        )

    def feeder(self, feeder_id: int) -> dict:
        upstream_by_outage_feeder = {1: 3, 2: 1, 3: 2, 4: 1, 5: 5}
        return dict(
            feeder_id=feeder_id,
            disco=self.mostly("Alpha DisCo"),
            contracted_band=["Band A", "Band B", "band b", "Band E", None][
                (feeder_id - 1) % 5
            ],
            customers_connected=self.mostly(self.randint(1, 900), 2**31 - 1),
            upstream_feeder_id=upstream_by_outage_feeder.get(feeder_id)
            or self.mostly(feeder_id - self.randint(1, 2), 999),
        )

    def plan(self, plan_id: int) -> dict:
        return dict(
            plan_id=plan_id,
            feeder_id=self.feeder_id(),
            disco=self.disco(),
            customer_class=self.customer_class(),
            plan_year=self.mostly(self.choice([2019, 2021, 2025])),
            base_mwh=self.number(9000),
            base_customers=self.mostly(self.randint(-5, 900), 2**31 - 1),
            loss_rate=self.number(1),
            tariff_rate_ngn_kwh=self.number(90),
        )

    def site(self, site_id: int) -> dict:
        return dict(
            site_id=site_id,
            renewable_type=self.technology(),
            capacity_mw=self.number(100),
            base_capacity_factor=self.number(0.5),
            wind_factor=self.number(1.2),
            unit_cost_usd_m=self.number(3),
            commissioned_on=[
                None,
                date(1999, 1, 1),
                date(2021, 6, 30),
                date(2024, 12, 31),
                date(2025, 1, 1),
            ][site_id % 5],
        )

    def filing(self, filing_id: int) -> dict:
        return dict(
            filing_id=filing_id,
            filed_at=self.choice(_EDGE_CASE_TIMESTAMPS),
            disco_name=self.choice(
                [*DISCOS, *_MISSPELT_DISCO_NAMES, None, "N" * 60, "N" * 61]
            ),
            region=self.choice(["West", "West", "West", "", None, "R" * 31]),
            headquarters=self.mostly("Town", "H" * 61),
            privatised_year=self.choice([2020, None, 40_000]),
        )

    def upload(self, file_id: int) -> dict:
        """Generate a CSV upload record, often with deliberately malformed content."""
        feed = self.choice(layouts.FEEDS)
        fields = self.sample(feed.plain.fields, self.randint(1, 6))
        fields += self.choices(fields, k=self.randrange(2))
        lines = [
            ",".join(
                self.mostly(field.name, field.name.upper(), f'"{field.name}"') or ""
                for field in fields
            )
        ]
        for _ in range(self.randrange(8)):
            record = ",".join(
                self.cell(field.dataType.simpleString()) for field in fields
            )
            lines.append(
                self.mostly(record, record + ",", record.rpartition(",")[2], lines[0])
                or ""
            )
        text = (
            self.choice(["", "\ufeff", "\n"])
            + self.choice(["\n", "\r\n"]).join(lines)
            + self.choice(["", "\n"])
        )
        malformed_contents = [
            None,
            "",
            "\ufeff\r\n",
            "state\nAsh",
            text + '\n"cut off',
            text + '\n5" pipe"',
            text + '\n"a"b',
        ]
        return dict(
            file_id=file_id,
            dataset=self.mostly(feed.name) or "minutes",
            file_name="upload.csv",
            received_at=self.arrival(),
            content=text if self.random() < 0.75 else self.choice(malformed_contents),
        )

    def cell(self, data_type: str) -> str:
        integer_values = [
            "3",
            "-12",
            "+7",
            "3.0",
            '"4"',
            "1e3",
            "25e-1",
            "3.5",
            "1e-30",
            "2147483648",
            "9" * 19,
            " 3",
            "\u0663",
        ]
        typical, *edge_cases = {
            "string": _CSV_TEXTS,
            "double": [
                "1.5",
                "-2",
                ".5",
                "5.",
                "1E-3",
                "1e999",
                "inf",
                "1d",
                "0x10",
                '"1,5"',
                '"1.5\n"',
                ".",
            ],
            "date": [
                "2020-02-29",
                "2021-02-29",
                "2020-1-1",
                "2020-01-01 00:00:00",
                "0000-01-01",
            ],
            "timestamp_ntz": [
                "2024-03-10 02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:60",
                "2024-03-10",
            ],
            "boolean": ["True", "FALSE", "false", "yes", "1", "t"],
        }.get(data_type, integer_values)
        return (
            typical
            if self.random() < 0.6
            else self.choice([*edge_cases, "", '""', "N/A", '"NULL"'])
        )
