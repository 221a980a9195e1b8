WITH recovered AS (
    SELECT 'consumption' AS dataset, date_key
    FROM $judged_consumption
    WHERE year(record_date) = 2025 AND fault IS NULL
    UNION ALL
    SELECT 'outages', date_key
    FROM $judged_outages
    WHERE year(start_datetime) = 2025 AND fault IS NULL
        AND outage_id NOT IN (SELECT outage_id FROM $outage_facts)
    QUALIFY row_number() OVER (PARTITION BY outage_id ORDER BY received_at, report_id) = 1
    UNION ALL
    SELECT 'renewable', date_key
    FROM $judged_renewable
    WHERE year(record_date) = 2025 AND fault IS NULL
)
SELECT dataset, date_key, DATE '2018-12-31' + date_key AS full_date, count(*) AS facts_added
FROM recovered
GROUP BY ALL
