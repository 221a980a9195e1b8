WITH reports AS (
    SELECT *, energy_injected_mwh AS injected, energy_billed_mwh AS billed
    FROM consumption
    WHERE isfinite(energy_billed_mwh)
),
compared (report_id, column_name, reported_value, expected_value) AS (
    SELECT report_id, 'system_loss_mwh', system_loss_mwh, injected - billed
    FROM reports WHERE isfinite(injected)
    UNION
    SELECT report_id, 'loss_rate_pct', loss_rate_pct, (injected - billed) / injected * 100
    FROM reports WHERE isfinite(injected) AND injected <> 0
    UNION
    SELECT report_id, 'revenue_ngn_millions', revenue_ngn_millions,
        billed * 1000 * tariff_rate_ngn_kwh / 1000000
    FROM reports WHERE isfinite(tariff_rate_ngn_kwh)
)
SELECT *
FROM compared
WHERE isfinite(reported_value)
    AND abs(reported_value - expected_value) > 0.02e0 + 0.001e0 * abs(reported_value)
