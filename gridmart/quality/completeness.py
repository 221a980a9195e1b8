"""Completeness and timeliness checks for late, missing and out-of-area reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import filter_licensed_reports
from gridmart.functions.dates import from_epoch_month, to_epoch_month, month_start
from gridmart.functions.metrics import in_calendar
from gridmart.functions.text import split_list
from gridmart.operators.frames import cross_join_values, alias_columns, union_all
from gridmart.operators.months import calendar_months, group_consecutive_months

MAX_REPORTING_DELAY_DAYS = 30


def compute_reporting_delays(
    consumption: DataFrame,
    outages: DataFrame,
    discos: DataFrame,
    allowed_delay_days: int = MAX_REPORTING_DELAY_DAYS,
) -> DataFrame:
    """Summarize the delay in days from month end or outage start to receipt of the report."""
    datasets = {
        "consumption": consumption.withColumn("due_from", F.last_day("record_date")),
        "outages": outages.withColumn("due_from", F.to_date("start_datetime")),
    }
    delay_cols = alias_columns(
        year=F.year("due_from"), delay=F.datediff(F.to_date("received_at"), "due_from")
    )
    delays_df = union_all(
        filter_licensed_reports(reports, discos)
        .filter(F.isnotnull("due_from"))
        .select(F.lit(dataset).alias("dataset"), "disco_name", "report_id", *delay_cols)
        for dataset, reports in datasets.items()
    )
    agg_exprs = alias_columns(
        report_count=F.count("*"),
        late_count=F.count_if(F.col("delay") > allowed_delay_days),
        mean_delay_days=F.avg("delay"),
        max_delay_days=F.max("delay"),
    )
    return delays_df.distinct().groupBy("dataset", "disco_name", "year").agg(*agg_exprs)


def build_reporting_grid(consumption: DataFrame, discos: DataFrame) -> DataFrame:
    """Count the reports received for every expected month, distributor and customer class."""
    key_cols = ["report_month", "disco_name", "customer_class"]
    expected_df = cross_join_values(
        discos.select("disco_name"),
        month=calendar_months(),
        customer_class=domain.CLASS_NAMES,
    ).withColumn("report_month", from_epoch_month("month"))
    received_df = (
        filter_licensed_reports(consumption.filter(in_calendar("record_date")), discos)
        .withColumn("report_month", month_start("record_date"))
        .groupBy(*key_cols, "feeder_id")
        .agg(F.count_distinct("report_id").alias("reports"))
        .groupBy(key_cols)
        .agg(
            F.sum("reports").alias("report_count"),
            F.count("feeder_id").alias("feeder_count"),
        )
    )
    grid_df = expected_df.select(key_cols).join(received_df, key_cols, "left").fillna(0)
    return grid_df.withColumn("is_gap", F.col("report_count") == 0)


def find_reporting_gaps(renewable: DataFrame, sites: DataFrame) -> DataFrame:
    """Find runs of consecutive months with no report for each site since its commissioning."""
    reported_months_df = (
        renewable.filter(in_calendar("record_date"))
        .groupBy("site_id")
        .agg(F.collect_set(to_epoch_month("record_date")).alias("covered"))
    )
    missing_months = F.array_except(
        calendar_months("commissioned_on"), F.coalesce("covered", F.array())
    )
    missing_months_df = cross_join_values(
        sites.join(reported_months_df, "site_id", "left"), month=missing_months
    )
    gaps_df = group_consecutive_months(missing_months_df, "site_id", "month")
    return gaps_df.toDF("site_id", "gap_start", "gap_end", "months_missing")


def explode_licensed_states(discos: DataFrame) -> DataFrame:
    """Return one row per distributor and state in its service area."""
    return discos.select(
        "disco_name", F.explode(split_list("states_covered")).alias("state")
    )


def compute_area_coverage(
    consumption: DataFrame, outages: DataFrame, discos: DataFrame
) -> DataFrame:
    """Compare licensed and reported states to identify unreported and out-of-area states."""
    sources = {
        "consumption_reports": consumption,
        "outage_reports": outages.withColumnRenamed("affected_state", "state"),
    }
    report_count_dfs = [
        filter_licensed_reports(reports.filter(F.isnotnull("state")), discos)
        .groupBy("disco_name", "state")
        .agg(F.count_distinct("report_id").alias(count_col))
        for count_col, reports in sources.items()
    ]
    return (
        union_all(
            [
                explode_licensed_states(discos).withColumn("licence", F.lit(True)),
                *report_count_dfs,
            ]
        )
        .groupBy("disco_name", "state")
        .agg(
            (F.count("licence") > 0).alias("is_licensed"),
            *(F.sum(c).alias(c) for c in sources)
        )
        .fillna(0)
    )
