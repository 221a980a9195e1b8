"""The three monthly dashboard views, available as DataFrames and as SQL."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gridmart.warehouse import model
from gridmart.warehouse.star import StarSchema

COUNT, SUM, MEAN = "count", "sum", "mean"


@dataclass(frozen=True, eq=False)
class View:
    """An aggregate view over a fact table `f`, its date dimension `d` and sender dimension `s`.

    `labels` defines the grouping columns. Sums are exact and means are unweighted and unrounded.
    """

    fact: model.Fact
    labels: Mapping[str, tuple[str, str]]
    measures: Mapping[str, tuple[str, str]]

    def __call__(self, star: StarSchema, facts: DataFrame | None = None) -> DataFrame:
        """Build the view from the star schema's fact table, or from batch or streaming `facts`."""
        facts = star.table(self.fact) if facts is None else facts
        joined = facts.alias("f")
        for alias, dimension, condition in self._joins(
            str, model.FACT_YEAR in facts.columns
        ):
            attributes = [field.name for field in dimension.attributes[1:]]
            members = star.members(dimension, *attributes).alias(alias)
            joined = joined.join(members, F.expr(condition))
        group_cols = [
            F.col(".".join(source)).alias(name) for name, source in self.labels.items()
        ]
        measures = [
            F.expr(self._measure(name, str, 38)).alias(name) for name in self.measures
        ]
        return joined.groupBy(group_cols).agg(*measures)

    def spark_statement(self, schema: str) -> str:
        """Return the view's Spark SQL over published tables. Year filters prune fact partitions."""
        return self.statement(f"{schema}.", "`{}`".format, 38, by_year=True)

    def statement(
        self,
        prefix: str,
        quote: Callable[[str], str],
        precision: int,
        by_year: bool = False,
        extra_group_by: Sequence[str] = (),
    ) -> str:
        """Return the view as standard SQL, given the engine's maximum decimal `precision`."""
        group_cols = {
            name: f"{alias}.{quote(column)}"
            for name, (alias, column) in self.labels.items()
        }
        columns = group_cols | {
            name: self._measure(name, quote, precision) for name in self.measures
        }
        joins = [
            f"JOIN {prefix}{dimension.name} {alias} ON {condition}"
            for alias, dimension, condition in self._joins(quote, by_year)
        ]
        return (
            f"SELECT {', '.join(f'{value} AS {quote(name)}' for name, value in columns.items())} "
            f"FROM {prefix}{self.fact.name} f {' '.join(joins)} "
            f"GROUP BY {', '.join([*group_cols.values(), *extra_group_by])}"
        )

    def _joins(
        self, quote: Callable[[str], str], by_year: bool
    ) -> list[tuple[str, model.Dimension, str]]:
        date_dim = self.fact.date.dimension
        sender_dim = self.fact.sender.dimension
        year_predicate = f" AND f.{model.FACT_YEAR} = d.year" if by_year else ""
        return [
            (
                "d",
                date_dim,
                f"f.{quote(date_dim.key)} = d.{quote(date_dim.key)}{year_predicate}",
            ),
            ("s", sender_dim, f"f.{quote(sender_dim.key)} = s.{quote(sender_dim.key)}"),
        ]

    def _measure(self, name: str, quote: Callable[[str], str], precision: int) -> str:
        aggregation, column = self.measures[name]
        value = f"f.{quote(column)}"
        data_type = self.fact.schema[column].dataType
        if aggregation == COUNT:
            return f"CAST(COUNT({value}) AS BIGINT)"
        if not isinstance(data_type, DecimalType):
            return f"CAST(SUM(CAST({value} AS BIGINT)) AS BIGINT)"
        total = f"SUM(CAST({value} AS DECIMAL({precision}, {data_type.scale})))"
        # Adding 0E0 coerces to double without a CAST, since the type name varies by dialect.
        return (
            total
            if aggregation == SUM
            else f"({total} + 0E0) / NULLIF(COUNT({value}), 0)"
        )


def _qualify_columns(alias: str, *columns: str) -> dict[str, tuple[str, str]]:
    return {column: (alias, column) for column in columns}


# The distributor scorecard, per report date.
disco_performance_monthly = View(
    model.FACT_CONSUMPTION,
    labels=_qualify_columns("d", "full_date", "year", "month_name", "quarter_label")
    | _qualify_columns("s", "disco_name", "region"),
    measures=dict(
        total_energy_injected_mwh=(SUM, "energy_injected_mwh"),
        total_energy_billed_mwh=(SUM, "energy_billed_mwh"),
        avg_loss_rate_pct=(MEAN, "loss_rate_pct"),
        gross_revenue_ngn_m=(SUM, "revenue_ngn_millions"),
        collected_revenue_ngn_m=(SUM, "revenue_collected_ngn_m"),
        avg_collection_efficiency=(MEAN, "collection_efficiency_pct"),
        total_customers=(SUM, "customer_count"),
        avg_hours_of_supply=(MEAN, "hours_of_supply"),
    ),
)

# Outage totals per distributor and start month, not yet divided by customers served.
outage_saidi_saifi = View(
    model.FACT_OUTAGES,
    labels=_qualify_columns("d", "year", "month_name")
    | _qualify_columns("s", "disco_name", "region"),
    measures=dict(
        total_outages=(COUNT, "outage_id"),
        total_saidi_minutes=(SUM, "saidi_minutes"),
        total_saifi_events=(SUM, "saifi_events"),
        avg_duration_hours=(MEAN, "duration_hours"),
        total_customers_affected=(SUM, "customers_affected"),
        total_mwh_lost=(SUM, "mwh_lost"),
        avg_response_time_hrs=(MEAN, "response_time_hrs"),
    ),
)

# Capacity, output, avoided emissions and investment per month, technology and state.
renewable_summary = View(
    model.FACT_RENEWABLE,
    labels=_qualify_columns("d", "year", "month_name")
    | {"renewable_type": ("s", "type_name")}
    | _qualify_columns("f", "state"),
    measures=dict(
        total_capacity_mw=(SUM, "installed_capacity_mw"),
        total_generation_mwh=(SUM, "generation_mwh"),
        avg_capacity_factor_pct=(MEAN, "capacity_factor_pct"),
        total_co2_avoided=(SUM, "co2_avoided_tonnes"),
        total_projects=(SUM, "project_count"),
        total_investment_usd_m=(SUM, "investment_usd_millions"),
    ),
)

VIEWS = {
    "vw_disco_performance_monthly": disco_performance_monthly,
    "vw_outage_saidi_saifi": outage_saidi_saifi,
    "vw_renewable_summary": renewable_summary,
}


def publish_view(star: StarSchema, name: str) -> DataFrame:
    """Register the named view as a temporary view in this session and return its DataFrame."""
    VIEWS[name](star).createOrReplaceTempView(name)
    return star.spark.table(name)
