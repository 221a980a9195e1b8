SELECT
    year(full_date)::SMALLINT AS year,
    monthname(full_date) AS month_name,
    renewable_type,
    state,
    sum(installed_capacity_mw) AS total_capacity_mw,
    sum(generation_mwh) AS total_generation_mwh,
    avg(capacity_factor_pct) AS avg_capacity_factor_pct,
    sum(co2_avoided_tonnes) AS total_co2_avoided,
    sum(project_count)::BIGINT AS total_projects,
    sum(investment_usd_millions) AS total_investment_usd_m
FROM $renewable_facts
GROUP BY ALL
