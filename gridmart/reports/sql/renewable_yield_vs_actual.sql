WITH reported AS (
    SELECT site_id, date_trunc('month', record_date)::DATE AS record_date,
        last(generation_mwh ORDER BY received_at, report_id) AS actual
    FROM $clean_renewable
    GROUP BY 1, 2
)
SELECT
    site_id,
    year(record_date)::INT AS year,
    renewable_type,
    count(*)::INT AS months_compared,
    sum(generation_mwh) AS expected_mwh,
    sum(actual) AS actual_mwh,
    100 * sum(actual) / sum(generation_mwh) AS performance_pct
FROM $renewable_yield_projection
JOIN reported USING (site_id, record_date)
JOIN renewable_sites USING (site_id)
WHERE generation_mwh > 0 AND actual BETWEEN 0 AND 3200000
GROUP BY ALL
