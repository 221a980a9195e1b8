SELECT
    region,
    date_trunc('month', full_date)::DATE AS report_month,
    count(*) AS fact_count,
    avg(atc_c_loss_pct) AS avg_atc_c_loss_pct,
    100 * (1 - sum(energy_billed_mwh)::DOUBLE / nullif(sum(energy_injected_mwh), 0)
        * (sum(revenue_collected_ngn_m)::DOUBLE / nullif(sum(revenue_ngn_millions), 0)))
        AS full_atc_c_loss_pct
FROM $consumption_facts
GROUP BY ALL
