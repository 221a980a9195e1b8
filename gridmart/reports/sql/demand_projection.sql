WITH months AS (
    SELECT plan_id, unnest(range(1, 13))::INT AS month, plan_year, customer_class, base_customers,
        if(isfinite(size_factor), size_factor, 1) AS size_factor,
        if(isfinite(base_mwh), base_mwh, NULL) AS base_mwh,
        if(isfinite(loss_rate), loss_rate, NULL) AS loss_rate,
        if(isfinite(tariff_rate_ngn_kwh), tariff_rate_ngn_kwh, NULL) AS tariff
    FROM demand_plans LEFT JOIN discos ON disco = disco_name
    WHERE plan_year IS NOT NULL
),
scaled AS (
    SELECT
        *,
        CASE WHEN month IN (11, 12, 1, 2, 3) THEN 1.15e0
            WHEN month IN (6, 7, 8) THEN 0.85e0 ELSE 1 END
            AS season_factor,
        1 + 0.03e0 * (plan_year - 2019) AS growth_factor,
        base_mwh * season_factor * size_factor * growth_factor AS injected,
        injected * (1 - loss_rate) AS billed
    FROM months
)
SELECT
    plan_id, month, plan_year, season_factor, size_factor, growth_factor,
    round_even(injected * 100, 0) / 100 AS energy_injected_mwh,
    round_even(billed * 100, 0) / 100 AS energy_billed_mwh,
    round_even((injected - billed) * 100, 0) / 100 AS system_loss_mwh,
    round_even(loss_rate * 100 * 100, 0) / 100 AS loss_rate_pct,
    round_even(billed * 1000 * tariff / 1000000 * 100, 0) / 100 AS revenue_ngn_millions,
    trunc(base_customers * size_factor)::BIGINT AS customer_count,
    CASE
        WHEN customer_class IN ('Residential_LV', 'Commercial_LV') THEN 'LV'
        WHEN customer_class IN ('Industrial_HV', 'Special_Load_HV') THEN 'HV'
    END AS voltage_level
FROM scaled
