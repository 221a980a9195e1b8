WITH designed AS (
    SELECT
        site_id,
        report_month AS record_date,
        if(isfinite(capacity_mw), capacity_mw, NULL) AS mw,
        if(isfinite(unit_cost_usd_m), unit_cost_usd_m, NULL) AS unit_cost,
        1 + 0.08e0 * (year(report_month) - 2019) AS growth,
        if(isfinite(base_capacity_factor), base_capacity_factor, NULL) * CASE renewable_type
            WHEN 'Solar_PV' THEN if(month(report_month) IN (11, 12, 1, 2, 3), 1.3e0, 0.8e0)
            WHEN 'Small_Hydro' THEN if(month(report_month) BETWEEN 6 AND 9, 1.4e0, 0.7e0)
            WHEN 'Wind' THEN if(isfinite(wind_factor), wind_factor, NULL)
            ELSE 1
        END AS factor
    FROM $site_months
)
SELECT
    site_id,
    record_date,
    round_even(mw * growth * 100, 0) / 100 AS installed_capacity_mw,
    round_even(mw * factor * 730 * growth * 100, 0) / 100 AS generation_mwh,
    round_even(factor * 100 * 100, 0) / 100 AS capacity_factor_pct,
    round_even(mw * factor * 730 * 0.43e0 * 100, 0) / 100 AS co2_avoided_tonnes,
    round_even(mw * unit_cost * 100, 0) / 100 AS investment_usd_millions
FROM designed
