"""Load consumption in batches by arrival month, so each month can be reloaded independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import cleaning
from gridmart.functions.dates import month_start
from gridmart.functions.numbers import exact_sum
from gridmart.operators.frames import alias_columns
from gridmart.sources.batches import BATCH_ID
from gridmart.warehouse.model import FACT_CONSUMPTION
from gridmart.warehouse.store import RECOVERY_BATCH_MARKER, Warehouse


def load_months(
    warehouse: Warehouse, reports: DataFrame, discos: DataFrame
) -> DataFrame:
    """Clean and load each arrival month in `reports` as a batch, overwriting any previous load.

    Missing values are imputed with per-batch medians, so a batch's facts don't depend on the other
    months in the input and any number of months can be loaded in one pass. Returns one row per
    batch with its input row count and the median used to impute billed energy.
    """
    batched_df = reports.withColumn(BATCH_ID, month_start("received_at").cast("string"))
    cleaned = cleaning.clean_consumption(batched_df, discos, medians_by=[BATCH_ID])
    batch_ids = [batch_id for (batch_id,) in cleaned.medians.groups]
    if batch_ids:
        warehouse.reload(FACT_CONSUMPTION, cleaned.rows, batch_ids)
    return (
        cleaned.medians.table(warehouse.spark)
        .filter(F.col("column_name") == "energy_billed_mwh")
        .select(
            F.to_date(BATCH_ID).alias("batch_month"),
            (F.col("value_count") + F.col("missing_count")).alias("rows_read"),
            F.col("median_value").alias("median_billed_mwh"),
        )
    )


def filter_latest_month(reports: DataFrame) -> DataFrame:
    """Return the reports from the latest arrival month, which may still be incomplete."""
    first_day = reports.agg(month_start(F.max("received_at")).cast("string")).first()[0]
    return reports.filter(
        F.col("received_at") >= F.lit(first_day).cast("timestamp_ntz")
    )


def with_stored_totals(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each monthly batch's input statistics with the totals stored in the warehouse."""
    batch_month = F.substring_index(BATCH_ID, RECOVERY_BATCH_MARKER, 1).try_cast("date")
    agg_exprs = alias_columns(
        rows_loaded=F.count("*"),
        injected_mwh=exact_sum("energy_injected_mwh"),
        billed_mwh=exact_sum("energy_billed_mwh"),
        collected_ngn_m=exact_sum("revenue_collected_ngn_m"),
    )
    totals_df = (
        warehouse.table(FACT_CONSUMPTION)
        .groupBy(batch_month.alias("batch_month"))
        .agg(*agg_exprs)
    )
    return batches.join(totals_df, "batch_month", "left").fillna(0, "rows_loaded")
