"""Rank feeders for energy theft inspections.

Theft appears as a sustained increase in a feeder's loss rate that its peers don't share. Each
monthly loss rate is compared with the feeder's baseline, the change common to its peer group is
subtracted, and the residuals are scanned for the most anomalous six-month window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart import domain
from gridmart.cleaning import get_latest_reports
from gridmart.functions.dates import to_epoch_month
from gridmart.functions.numbers import percent, ratio
from gridmart.operators.frames import alias_columns
from gridmart.operators.joins import broadcast_if_small
from gridmart.operators.ranking import rank_descending
from gridmart.sources.storage import materialize

# A surge window needs enough reports for its median to be robust to one or two outliers.
SURGE_MONTHS = 6
MIN_REPORTED_MONTHS = 5

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Minimum standard deviation in percentage points, so very stable feeders don't get inflated scores.
_NOISE_FLOOR_PTS = 1.0

# Down-weight the peer gap, since long lines and old equipment also cause higher losses.
_PEER_WEIGHT = 0.5

_TAMPERING_CAUSE = "Vandalism"


def rank_feeders(
    consumption: DataFrame, feeders: DataFrame, outages: DataFrame
) -> DataFrame:
    """Return one row per registered feeder with valid reports, ranked by descending theft score.

    `score` is the worst surge, normalised by the feeder's noise, plus its weighted peer gap in that
    window, normalised by the peer standard deviation. Ties share a rank. `latest_rise_pts` shows
    whether losses are still elevated, `excess_loss_mwh` is the energy attributed to the surge, and
    `tampering_incidents` counts vandalism outages as supporting evidence.
    """
    surges = _find_worst_surge(
        _compare_with_peers(_compute_monthly_losses(consumption), feeders)
    )
    surge_score = F.coalesce("rise_in_noise", F.lit(0.0))
    peer_score = F.col("gap_in_spreads")
    scored_df = materialize(
        surges.withColumn("score", surge_score + _PEER_WEIGHT * peer_score), "scores"
    )
    tampering_counts = (
        outages.filter(F.col("cause_category") == _TAMPERING_CAUSE)
        .groupBy("feeder_id")
        .agg(F.count_distinct("outage_id").alias("tampering_incidents"))
    )
    return (
        rank_descending(scored_df, "score", "inspection_rank")
        .join(tampering_counts, "feeder_id", "left")
        .fillna(0, "tampering_incidents")
        .select(
            "inspection_rank",
            "feeder_id",
            "disco",
            "contracted_band",
            "score",
            "months_reported",
            "surge_end",
            "loss_rise_pts",
            "latest_rise_pts",
            "peer_gap_pts",
            "excess_loss_mwh",
            "tampering_incidents",
        )
    )


def compute_hit_rates(
    ranking: DataFrame, inspections: DataFrame, groups: int = 10
) -> DataFrame:
    """Compute the inspection hit rate for equal-sized buckets of feeders, in rank order.

    Inspections aren't used for ranking, so they serve as held-out labels. Visits without access are
    excluded and the rest are deduplicated. `lift` compares a bucket with all ranked feeders.
    """
    visits = inspections.filter(F.isnotnull("theft_found")).distinct()
    visit_counts = visits.groupBy("feeder_id").agg(
        *alias_columns(visits=F.count("*"), thefts=F.count_if("theft_found"))
    )
    rank_group = (
        F.floor((F.col("inspection_rank") - 1) * groups / max(ranking.count(), 1)) + 1
    )
    totals = alias_columns(
        feeders=F.count("*"),
        visits=F.coalesce(F.sum("visits"), F.lit(0)),
        thefts_found=F.coalesce(F.sum("thefts"), F.lit(0)),
    )
    hit_pct = percent("thefts_found", "visits")
    global_window = Window.partitionBy()
    overall_hit_pct = percent(
        F.sum("thefts_found").over(global_window), F.sum("visits").over(global_window)
    )
    return (
        ranking.join(visit_counts, "feeder_id", "left")
        .groupBy(rank_group.cast("int").alias("rank_group"))
        .agg(*totals)
        .withColumns({"hit_pct": hit_pct, "lift": ratio(hit_pct, overall_hit_pct)})
    )


def _compute_monthly_losses(consumption: DataFrame) -> DataFrame:
    """Compute the `loss` rate and its `change` from baseline per feeder and month.

    Each customer class has its own baseline, so a missing report doesn't bias the change. Loss
    rates from 0 to 100% are kept; anything outside that range is dropped as a data entry error.
    """
    injected = F.col("energy_injected_mwh")
    ranges = domain.CONSUMPTION_RANGES
    baseline = F.median("loss").over(Window.partitionBy("feeder_id", "customer_class"))
    return (
        get_latest_reports(consumption, ["feeder_id", "customer_class"])
        .withColumn("loss", percent(injected - F.col("energy_billed_mwh"), injected))
        .filter(injected.between(*ranges["energy_injected_mwh"]))
        .filter(F.col("loss").between(0, 100))
        .withColumn("change", F.col("loss") - baseline)
        .groupBy("feeder_id", "report_month")
        .agg(
            *alias_columns(
                injected=F.sum(injected), loss=F.avg("loss"), change=F.median("change")
            )
        )
    )


def _compare_with_peers(losses: DataFrame, feeders: DataFrame) -> DataFrame:
    """Add the loss `gap` to peers (same distributor and band) and the peer-adjusted `drift`."""
    registered_df = losses.join(
        feeders.select("feeder_id", "disco", "contracted_band"), "feeder_id"
    )
    peer_group = F.struct("disco", "contracted_band", "report_month")
    monthly_df = materialize(registered_df, "losses").withColumn("peers", peer_group)
    peer_stats = monthly_df.groupBy("peers").agg(
        F.avg("loss").alias("peer_loss"),
        F.greatest(F.stddev_pop("loss"), F.lit(_NOISE_FLOOR_PTS)).alias("peer_spread"),
        F.sum("change").alias("peer_changes"),
        F.count("*").alias("peer_count"),
    )
    # Exclude the feeder's own change from the shared change so it can't mask its own anomaly.
    shared_change = (F.col("peer_changes") - F.col("change")) / F.col("peer_count")
    return monthly_df.join(
        broadcast_if_small(materialize(peer_stats, "peers")), "peers"
    ).withColumns(
        {
            "gap": F.col("loss") - F.col("peer_loss"),
            "drift": F.col("change") - shared_change,
        }
    )


def _find_worst_surge(monthly_df: DataFrame) -> DataFrame:
    """Find the six-month window per feeder whose median drift most exceeds its overall median.

    If no window has enough reports, the rise columns are null and the latest peer gap is used.
    """
    feeder_window = Window.partitionBy("feeder_id")
    rolling_window = feeder_window.orderBy(to_epoch_month("report_month")).rangeBetween(
        1 - SURGE_MONTHS, 0
    )
    sorted_drifts = F.array_sort(F.collect_list("drift").over(rolling_window))
    month_count = F.count("*").over(rolling_window)
    rise = F.when(
        month_count >= MIN_REPORTED_MONTHS,
        F.get(sorted_drifts, ((month_count - 1) / 2).cast("int")),
    )
    surge_cols = alias_columns(
        loss_rise_pts=rise,
        surge_end=F.col("report_month"),
        excess_loss_mwh=rise / 100 * F.sum("injected").over(rolling_window),
        peer_gap_pts=F.avg("gap").over(rolling_window),
        gap_in_spreads=F.avg(F.col("gap") / F.col("peer_spread")).over(rolling_window),
    )
    agg_exprs = alias_columns(
        months_reported=F.count("*"),
        worst=F.max("surge"),
        latest_rise_pts=F.max_by("surge.loss_rise_pts", "report_month"),
        noise=F.greatest(
            _MAD_TO_STDDEV * F.median(F.abs("drift")), F.lit(_NOISE_FLOOR_PTS)
        ),
    )
    return (
        monthly_df.withColumn(
            "drift", F.col("drift") - F.median("drift").over(feeder_window)
        )
        .withColumn("surge", F.struct(surge_cols))
        .groupBy("feeder_id", "disco", "contracted_band")
        .agg(*agg_exprs)
        .select(
            "*", "worst.*", ratio("worst.loss_rise_pts", "noise").alias("rise_in_noise")
        )
        .drop("worst")
    )
