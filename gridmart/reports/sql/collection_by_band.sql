SELECT
    band_name,
    count(*) AS fact_count,
    sum(revenue_ngn_millions) AS gross_revenue_ngn_m,
    sum(revenue_collected_ngn_m) AS collected_revenue_ngn_m,
    100 * collected_revenue_ngn_m::DOUBLE / nullif(gross_revenue_ngn_m, 0) AS collection_pct
FROM $consumption_facts
GROUP BY band_name
