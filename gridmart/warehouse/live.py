"""A star schema computed directly from the input tables, for reports without a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import clean_table
from gridmart.functions.metrics import in_calendar
from gridmart.operators.constraints import conform_to_schema
from gridmart.operators.versions import first_per_key
from gridmart.sources.layouts import ARRIVAL_ORDER
from gridmart.sources.tables import read_table
from gridmart.warehouse import dimensions, model
from gridmart.warehouse.star import REASON, StarSchema


class VirtualStarSchema(StarSchema):
    """Exposes the same rows as a new warehouse loaded from the tables in `data_dir`.

    Nothing is written, and a report computes only the columns it uses. Facts have no surrogate
    key or load timestamp.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark)
        self.data_dir = data_dir

    def calendar(self) -> tuple[date, date]:
        return domain.CALENDAR_START, domain.CALENDAR_END

    def table(self, table: model.Table) -> DataFrame:
        if isinstance(table, model.Fact):
            return self.labelled(table).select(*table.content_columns, "received_at")
        if table is model.DIM_DISCO:
            discos = read_table(self.spark, self.data_dir, "discos")
            return dimensions.assign_surrogate_keys(discos, table, ["disco_name"])
        if table is model.DIM_DATE:
            members = dimensions.build_calendar(self.spark)
        else:
            members = dimensions.build_seed_members(self.spark, table)
        return dimensions.assign_surrogate_keys(members, table, [dimensions.SERIAL])

    def labelled(self, fact: model.Fact) -> DataFrame:
        clean_reports = clean_table(
            self.spark, self.data_dir, fact.feed, measures_only=True
        )
        # The lookup also rejects out-of-range dates, but only a plain filter is pushed to the scan.
        reports_in_range = clean_reports.filter(in_calendar(fact.date.source))
        valid_reports = self.screen(fact, reports_in_range).filter(F.isnull(REASON))
        if fact.unique:
            valid_reports = first_per_key(valid_reports, [fact.unique], ARRIVAL_ORDER)
        natural_keys = [link.dimension.natural_key.name for link in fact.links]
        return conform_to_schema(
            valid_reports, fact.content, keep=["received_at", *natural_keys]
        )
