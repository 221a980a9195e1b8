"""Approximate outage statistics using mergeable sketches, whose size doesn't grow with the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.cleaning import filter_licensed_reports
from gridmart.functions.metrics import in_calendar
from gridmart.operators.frames import alias_columns, union_all
from gridmart.warehouse.model import FACT_OUTAGES
from gridmart.warehouse.star import StarSchema

_PERCENTILES = (50, 90, 99)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14


def restoration_percentiles(star: StarSchema, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 outage durations with a relative rank error of `1 / accuracy`."""
    quantiles = F.percentile_approx(
        "duration_hours", [p / 100 for p in _PERCENTILES], accuracy
    )
    estimates = {f"p{p}_hours": quantiles[i] for i, p in enumerate(_PERCENTILES)}
    return (
        star.labelled(FACT_OUTAGES)
        .filter(F.col("duration_hours") >= 0)
        .withColumn("duration_hours", F.col("duration_hours").cast("double"))
        .groupBy("disco_name", F.year("full_date").alias("year"), "cause_grouped")
        .agg(*alias_columns(outage_count=F.count("*"), **estimates))
    )


def distinct_fault_locations(outages: DataFrame, discos: DataFrame) -> DataFrame:
    """Estimate distinct fault locations per distributor and year, per distributor, and overall.

    Coarser levels merge the distributor-year sketches, so a location counts once per group.
    """
    valid_outages = outages.filter(
        in_calendar("start_datetime") & (F.col("fault_location") != "")
    )
    sketches = (
        filter_licensed_reports(valid_outages, discos)
        .groupBy("disco_name", F.year("start_datetime").alias("year"))
        .agg(
            *alias_columns(
                size=F.count("*"),
                places=F.hll_sketch_agg("fault_location", _LOG2_REGISTERS),
            )
        )
    )
    measures = alias_columns(
        row_count=F.coalesce(F.sum("size"), F.lit(0)),
        approx_locations=F.hll_sketch_estimate(F.hll_union_agg("places")),
    )
    grouping_sets = (["disco_name", "year"], ["disco_name"], [])
    return union_all(
        sketches.groupBy(group_cols).agg(*measures) for group_cols in grouping_sets
    )


def frequent_fault_locations(outages: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the fault locations that appear in at least `min_share` of outage reports.

    A frequent-items sketch selects candidates with no false negatives. A second scan counts them
    exactly and puts the rest in one group, so the long tail of rare locations is never shuffled.
    """
    location_cols = ["disco", "fault_location"]
    reports = outages.filter(
        F.isnotnull("disco") & (F.col("fault_location") != "")
    ).select(*location_cols, F.xxhash64(*location_cols).alias("place"))
    sketch = reports.freqItems(["place"], support=min_share / 2)
    # The sketch holds at most 2 / min_share items, which bounds the broadcast and window sizes.
    candidates = F.broadcast(
        sketch.select(F.explode("place_freqItems").alias("candidate"))
    )
    is_candidate = F.isnotnull("candidate")
    return (
        reports.join(candidates, F.col("place") == F.col("candidate"), "left")
        .groupBy(
            [F.when(is_candidate, F.col(name)).alias(name) for name in location_cols]
        )
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            F.isnotnull("disco")
            & (F.col("approx_rows") / F.col("total_rows") >= min_share)
        )
    )
