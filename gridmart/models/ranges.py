"""Data-driven validation ranges per customer class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.functions.numbers import finite_or_null
from gridmart.operators.statistics import trim_outliers


def propose_ranges(
    reports: DataFrame,
    measures: Sequence[str] = tuple(domain.CONSUMPTION_RANGES),
    num_stddevs: float = 4,
    max_iterations: int = 20,
) -> DataFrame:
    """Return the range of each measure's raw values per class after iterative outlier removal."""
    values_df = (
        reports.filter(F.col("customer_class").isin(*domain.CLASS_NAMES))
        .unpivot("customer_class", list(measures), "column_name", "value")
        .filter(finite_or_null("value").isNotNull())
    )
    return trim_outliers(
        values_df, ["customer_class", "column_name"], num_stddevs, max_iterations
    )
