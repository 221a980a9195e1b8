"""Test model fits against NumPy and predictions against held-out data."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmart import crosscheck, domain
from gridmart.cleaning import clean_outages
from gridmart.models import causes, demand, duration, queries, segments, theft
from gridmart.sources.tables import inline_table, read_table
from tests import made_up
from tests.comparison import assert_same_rows, collect_rows, run_sql


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_derived_ranges_match_sigma_clipping(spark, data_dir):
    reports = table(data_dir, "consumption")
    expected = []
    for name in domain.CLASS_NAMES:
        for measure in domain.CONSUMPTION_RANGES:
            values = reports.loc[reports.customer_class == name, measure].to_numpy()
            values = inliers = values[np.isfinite(values)]
            passes = 0
            while (
                passes < 20
                and (
                    is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std()
                ).any()
            ):
                inliers, passes = inliers[~is_outlier], passes + 1
            summary = map(float, (inliers.min(), inliers.max(), inliers.mean()))
            expected.append(
                (
                    name,
                    measure,
                    *summary,
                    len(inliers),
                    len(values) - len(inliers),
                    passes,
                )
            )
    assert_same_rows(queries.derive_range_rules(spark, data_dir), expected)


def test_growth_and_seasonality_match_ols_with_feeder_fixed_effects(spark, data_dir):
    reports = table(data_dir, "consumption").drop_duplicates("report_id")
    reports["day"] = pd.to_datetime(reports.record_date)
    valid_reports = reports[
        reports.feeder_id.notna()
        & reports.disco.isin(table(data_dir, "discos").disco_name)
        & reports.customer_class.isin(domain.CLASS_NAMES)
        & reports.day.dt.year.between(2019, 2024)
        & reports.energy_injected_mwh.between(0, 200_000, inclusive="right")
    ]
    expected = []
    for key, group in valid_reports.groupby(["disco", "customer_class"]):
        month = group.day.dt.month
        features = [
            group.day.dt.year - 2019,
            month.isin([11, 12, 1, 2, 3]),
            month.isin([6, 7, 8]),
        ]
        design = np.column_stack([*features, pd.get_dummies(group.feeder_id)]).astype(
            float
        )
        coefficients, _, rank, _ = np.linalg.lstsq(
            design, np.log(group.energy_injected_mwh)
        )
        factors = (
            np.exp(coefficients[:3]).tolist() if rank == design.shape[1] else [None] * 3
        )
        expected.append((*key, len(group), *factors))
    assert_same_rows(queries.demand_growth_season_fit(spark, data_dir), expected)


def test_fit_returns_null_factors_without_baseline_month(spark, discos):
    days = [date(year, month, 1) for year in (2019, 2020, 2023) for month in (1, 7, 8)]
    rows = [
        made_up.make_consumption_report(
            n, record_date=day, energy_injected_mwh=100.0 + n
        )
        for n, day in enumerate(days)
    ]
    fit = demand.fit_growth_and_seasons(
        made_up.make_dataframe(spark, "consumption", rows), discos
    )
    assert collect_rows(fit) == [("Alpha DisCo", "Residential_LV", 9, None, None, None)]


def test_forecast_covers_eligible_series_and_beats_seasonal_naive(spark, sample_dir):
    forecast = queries.demand_forecast(spark, sample_dir)
    _, expected = run_sql(
        f"""
        WITH months AS (
            SELECT feeder_id, customer_class, report_month, energy_injected_mwh AS mwh
            FROM ({crosscheck.statement("consumption_restatement_merge")})
            WHERE mwh > 0 AND mwh <= 200000
        ),
        wanted AS (
            SELECT feeder_id, customer_class, make_date(2024, unnest(range(1, 13)), 1) AS ahead
            FROM months WHERE year(report_month) BETWEEN 2019 AND 2023
            GROUP BY 1, 2 HAVING count(*) >= 24
        )
        SELECT wanted.*, max(mwh) FILTER (report_month = ahead),
            max(mwh) FILTER (report_month + INTERVAL 1 YEAR = ahead)
        FROM wanted JOIN months USING (feeder_id, customer_class) GROUP BY ALL
        """,
        sample_dir,
    )
    assert_same_rows(forecast.drop("forecast_mwh"), expected)
    rows = forecast.toPandas()
    assert (np.isfinite(rows.forecast_mwh) & (rows.forecast_mwh > 0)).all()
    rows = rows.dropna()
    model_errors, baseline_errors = (
        (rows[column] / rows.actual_mwh - 1).abs()
        for column in ("forecast_mwh", "last_year_mwh")
    )
    assert len(rows) >= 500
    assert model_errors.median() <= 0.8 * baseline_errors.median()


def test_forecast_ignores_target_year_actuals(spark, sample_dir):
    reports = read_table(spark, sample_dir, "consumption")
    halved_reports = reports.withColumn(
        "energy_injected_mwh",
        F.expr("energy_injected_mwh / if(year(record_date) = 2024, 2, 1)"),
    )
    forecasts = (
        demand.forecast_demand(df).drop("actual_mwh")
        for df in (reports, halved_reports)
    )
    assert_same_rows(*forecasts)


def test_duration_model_beats_training_median(spark, sample_dir):
    reports = table(sample_dir, "outages").sort_values(["received_at", "report_id"])
    latest = reports.dropna(subset="outage_id").drop_duplicates(
        "outage_id", keep="last"
    )
    valid = latest[
        latest.resolved.eq(True)
        & latest.duration_hours.between(0, 72, inclusive="right")
    ]
    year = valid.start_datetime.dt.year
    rows = queries.outage_duration_model(spark, sample_dir).toPandas()
    assert sorted(rows.outage_id) == sorted(valid.outage_id[year >= 2024])
    model_error = np.abs(
        np.log(rows.predicted_hours / rows.actual_hours).to_numpy()
    ).mean()
    baseline_error = np.abs(
        np.log(valid.duration_hours[year < 2024].median() / rows.actual_hours)
    ).mean()
    assert model_error <= 0.55 * baseline_error


def test_duration_model_handles_unseen_values_and_empty_training_set(spark):
    unseen_values = dict(
        start_datetime=datetime(2024, 5, 1),
        feeder_id=None,
        disco="New",
        cause_category=None,
    )
    rows = [made_up.outage_report(1), made_up.outage_report(2, **unseen_values)]
    assert_same_rows(
        duration.backtest(made_up.make_dataframe(spark, "outages", rows)),
        [("OUT-2", 2.0, 2.0)],
    )
    assert_same_rows(
        duration.backtest(made_up.make_dataframe(spark, "outages", rows[1:])),
        [("OUT-2", 2.0, None)],
    )


def test_cause_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = queries.outage_cause_classifier(spark, sample_dir)
    facts_sql = crosscheck.statement("outage_facts")
    held_out_filter = "year(start_datetime) = 2024 OR cause_grouped = 'Other'"
    _, expected = run_sql(
        f"SELECT outage_id, cause_grouped FROM ({facts_sql}) WHERE {held_out_filter}",
        sample_dir,
    )
    assert_same_rows(predictions.drop("predicted_group"), expected)
    rows = predictions.toPandas()
    assert rows.predicted_group.isin(domain.CAUSE_GROUPS).all()
    labelled = rows[rows.cause_grouped != "Other"]
    baseline_accuracy = labelled.cause_grouped.value_counts(normalize=True).max()
    assert (
        labelled.predicted_group == labelled.cause_grouped
    ).mean() >= baseline_accuracy + 0.25


def test_cause_model_ignores_reported_cause_and_handles_nulls(spark):
    load_shedding = dict(
        cause_category="Load Shedding (GENCO)",
        response_time_hrs=0.1,
        customers_affected=9000,
    )
    train_data = [
        made_up.outage_report(n, **(load_shedding if n % 2 else {})) for n in range(20)
    ]
    test_data = [
        made_up.outage_report(1, **load_shedding | {"cause_category": "Vandalism"}),
        dict(report_id=2),
    ]
    train_data, test_data = (
        clean_outages(made_up.make_dataframe(spark, "outages", rows))
        for rows in (train_data, test_data)
    )
    first, second = causes.CauseModel.fit(train_data).predict(test_data).collect()
    assert first.predicted_group == "System"
    assert second.predicted_group in ("System", "Technical")
    assert (
        causes.CauseModel.fit(train_data.limit(0))
        .predict(test_data)
        .first()
        .predicted_group
        is None
    )


def test_segments_are_compact_converged_and_ordered_by_loss(spark, sample_dir):
    result = queries.feeder_segments(spark, sample_dir)
    _, profiles = run_sql(
        f"""
        SELECT feeder_id, avg(loss_rate_pct), avg(collection_efficiency_pct), avg(hours_of_supply)
        FROM ({crosscheck.statement("consumption_facts")})
        WHERE feeder_id IS NOT NULL GROUP BY feeder_id HAVING count(*) >= 12
        """,
        sample_dir,
    )
    assert_same_rows(result.drop("segment"), profiles)
    rows = result.toPandas()
    features = rows.filter(like="avg_")
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(rows.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.avg_loss_rate_pct.sort_values().index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == rows.segment).all()
    assert distances.min(axis=1).sum() <= 0.2 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "values, expected",
    [([5, 5], [1, 1]), ([9, 1, 9], [2, 1, 2]), ([4, 1, 1000, 2], [3, 1, 4, 2])],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, values, expected):
    points = inline_table(
        spark, [(value, 0.1) for value in values], "x double, constant double"
    )
    assert [
        row.segment for row in segments.cluster(points, points.columns, 4).collect()
    ] == expected


def test_sustained_loss_increase_outranks_high_baseline_spike_and_shared_trend(spark):
    rng, reports = random.Random(4), []
    active_theft = 1
    past_theft = 2
    high_baseline = 3
    single_spike = 4
    for feeder in range(1, 21):
        for month in range(36):
            extra_loss = {
                active_theft: 12 * (month >= 27),
                past_theft: 12 * (6 <= month < 14),
                high_baseline: 15,
                single_spike: 30 * (month == 30),
            }
            loss_pct = (
                30 + 6 * (month >= 18) + extra_loss.get(feeder, 0) + rng.gauss(0, 1)
            )
            overrides = dict(
                record_date=date(2020 + month // 12, month % 12 + 1, 1),
                feeder_id=feeder,
            )
            billed = 1000 - 10 * loss_pct
            reports.append(
                made_up.make_consumption_report(
                    len(reports), energy_billed_mwh=billed, **overrides
                )
            )
    feeders = [dict(feeder_id=feeder, disco="Alpha DisCo") for feeder in range(1, 21)]
    ranking = theft.rank_feeders(
        made_up.make_dataframe(spark, "consumption", reports),
        made_up.make_dataframe(spark, "feeders", feeders),
        made_up.make_dataframe(
            spark, "outages", [made_up.outage_report(1, cause_category="Vandalism")] * 2
        ),
    )
    rows = ranking.orderBy("inspection_rank").collect()
    suspects = {row.feeder_id: row for row in rows[:2]}
    assert len(rows) == 20 and set(suspects) == {active_theft, past_theft}
    assert rows[1].score > 2 * rows[2].score
    assert [row.loss_rise_pts for row in rows[:2]] == pytest.approx([12, 12], abs=4)
    assert (
        suspects[active_theft].surge_end
        > date(2022, 4, 1)
        > suspects[past_theft].surge_end
    )
    assert (
        suspects[active_theft].latest_rise_pts > 8
        and suspects[past_theft].latest_rise_pts < 2
    )
    assert suspects[active_theft].tampering_incidents == 1


def test_theft_ranking_scores_each_feeder_once(spark, data_dir):
    rows = queries.energy_theft_ranking(spark, data_dir).toPandas()
    assert len(rows) and rows.feeder_id.is_unique and np.isfinite(rows.score).all()
    assert (
        rows.inspection_rank == rows.score.rank(method="min", ascending=False)
    ).all()


def test_theft_ranking_orders_large_loss_increases_by_magnitude(spark):
    peak_loss = {1: 42, 2: 88, 3: 99, 4: 97}
    reports = [
        made_up.make_consumption_report(
            100 * feeder + month,
            feeder_id=feeder,
            record_date=date(2020 + month // 12, month % 12 + 1, 1),
            energy_billed_mwh=1000.0
            - 10 * (peak_loss.get(feeder, 0) if month >= 24 else 0),
        )
        for feeder in range(1, 401)
        for month in range(36)
    ]
    feeders = [dict(feeder_id=feeder, disco="Alpha DisCo") for feeder in range(1, 401)]
    billing_disconnect = made_up.outage_report(
        1, feeder_id=3, cause_category="Billing Disconnect"
    )
    ranking = theft.rank_feeders(
        made_up.make_dataframe(spark, "consumption", reports),
        made_up.make_dataframe(spark, "feeders", feeders),
        made_up.make_dataframe(spark, "outages", [billing_disconnect]),
    )
    rows = ranking.orderBy("inspection_rank").take(4)
    assert [(row.inspection_rank, row.feeder_id) for row in rows] == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 1),
    ]
    assert rows[1].score > 100 and rows[0].tampering_incidents == 0


def test_hit_rates_deduplicate_inspections_and_exclude_null_outcomes(spark):
    ranking = inline_table(
        spark, [(n, n) for n in range(1, 5)], "feeder_id long, inspection_rank long"
    )
    rows = [
        (1, 1, True),
        (1, 1, True),
        (2, 2, False),
        (3, 2, None),
        (4, 4, False),
        (5, 4, False),
    ]
    inspections = inline_table(
        spark, rows, "inspection_id long, feeder_id long, theft_found boolean"
    )
    rates = theft.compute_hit_rates(ranking, inspections, groups=2)
    assert sorted(rates.collect()) == [(1, 2, 2, 1, 50.0, 2.0), (2, 2, 2, 0, 0.0, 0.0)]
