"""Base class for star schemas, whether their tables are materialized or computed on demand."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.logic import case_when
from gridmart.operators.constraints import find_duplicate_keys, row_violation_checks
from gridmart.operators.joins import broadcast_if_small, broadcast_or_rebalance
from gridmart.operators.versions import flag_first_per_key
from gridmart.sources.layouts import ARRIVAL_ORDER
from gridmart.sources.storage import ROW_NUMBER
from gridmart.warehouse.model import DIM_DATE, Dimension, Fact, Table

REASON = "reason"


class StarSchema(ABC):
    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return the rows of a dimension or fact table."""

    def calendar(self) -> tuple[date, date]:
        """Return the first and last dates of the date dimension, which may have been extended."""
        first, last = (
            self.table(DIM_DATE).agg(F.min("full_date"), F.max("full_date")).first()
        )
        return first or domain.CALENDAR_START, last or domain.CALENDAR_END

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Select a dimension's surrogate key, natural key and given attributes for a fact join."""
        columns = (dimension.key, dimension.natural_key.name, *attributes)
        return broadcast_if_small(self.table(dimension).select(*columns))

    def labelled(self, fact: Fact) -> DataFrame:
        """Return facts with each dimension's natural key, such as `full_date` or `disco_name`."""
        facts = self.table(fact)
        for lookup in fact.links:
            facts = facts.join(
                self.members(lookup.dimension), lookup.dimension.key, "left"
            )
        return facts

    def screen(self, fact: Fact, clean: DataFrame) -> DataFrame:
        """Look up dimension keys for cleaned reports and apply row-level validation.

        `reason` is null for a valid report. Otherwise it names the first failed check: an
        unmatched required dimension lookup or a column constraint violation.
        """
        lookup_checks = []
        for lookup in fact.links:
            key = lookup.dimension.key
            natural_key = lookup.dimension.natural_key
            members = self.table(lookup.dimension).select(natural_key.name, key)
            if lookup.reject_as:
                lookup_checks.append((F.isnull(natural_key.name), lookup.reject_as))
                members = broadcast_if_small(members)
            else:
                # Grouping proves the join key is unique, so Spark can eliminate an unused join.
                deduplicated = members.groupBy(natural_key.name).agg(
                    F.min(key).alias(key)
                )
                members = broadcast_or_rebalance(deduplicated)
            condition = F.col(lookup.source).cast(natural_key.data_type) == F.col(
                natural_key.name
            )
            clean = clean.join(members, condition, "left")
        foreign_keys = {lookup.dimension.key for lookup in fact.links}
        fields = [field for field in fact.content if field.name not in foreign_keys]
        return clean.withColumn(
            REASON, case_when(lookup_checks + row_violation_checks(clean, fields))
        )

    def judge(
        self, fact: Fact, clean: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Validate reports with `screen`, and also reject duplicates of the fact's unique key.

        The `existing` facts take precedence, followed by reports in arrival order.
        """
        validated = self.screen(fact, clean)
        if not fact.unique:
            return validated
        has_unique_row_numbers = (
            ROW_NUMBER in clean.columns and self._finds_one_member_at_most(fact)
        )
        row_number_col = ROW_NUMBER if has_unique_row_numbers else None
        flagged = flag_first_per_key(
            validated,
            fact.unique,
            ARRIVAL_ORDER,
            F.isnull(REASON),
            "_is_first",
            existing,
            row_number_col,
        )
        reason = F.coalesce(REASON, F.when(~F.col("_is_first"), "repeated_id"))
        return flagged.withColumn(REASON, reason).select(validated.columns)

    def _finds_one_member_at_most(self, fact: Fact) -> bool:
        """Return False if duplicate natural keys could fan out a lookup and repeat row numbers."""
        natural_keys = {
            lookup.dimension: lookup.dimension.natural_key.name for lookup in fact.links
        }
        return all(
            find_duplicate_keys(
                self.table(dimension), natural_key, natural_key
            ).isEmpty()
            for dimension, natural_key in natural_keys.items()
        )
