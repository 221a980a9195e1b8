SELECT
    year(full_date)::INT AS year,
    CASE grouping(region, disco_name, state)
        WHEN 0 THEN 'state' WHEN 1 THEN 'disco' WHEN 3 THEN 'region' ELSE 'total'
    END AS rollup_level,
    region,
    disco_name,
    state,
    sum(revenue_ngn_millions) AS gross_revenue_ngn_m,
    sum(revenue_ngn_millions - revenue_collected_ngn_m) AS uncollected_ngn_m,
    sum(system_loss_mwh::DOUBLE * tariff_rate_ngn_kwh / 1000) AS unbilled_ngn_m
FROM $consumption_facts
GROUP BY year(full_date), ROLLUP (region, disco_name, state)
