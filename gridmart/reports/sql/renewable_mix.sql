SELECT
    year,
    renewable_type,
    sum(output) AS generation_mwh,
    100 * sum(output)::DOUBLE / nullif(sum(sum(output)) OVER (PARTITION BY year), 0) AS share_pct,
    avg(capacity) AS avg_capacity_mw
FROM (
    SELECT year(full_date)::INT AS year, month(full_date), renewable_type,
        sum(generation_mwh) AS output, sum(installed_capacity_mw) AS capacity
    FROM $renewable_facts
    GROUP BY ALL
)
GROUP BY year, renewable_type
