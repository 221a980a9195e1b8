SELECT table_name, column_name, key_value, count(*) AS row_count,
    count(DISTINCT row_id) AS version_count
FROM (
    SELECT 'outages', 'outage_id', outage_id, report_id FROM outages
    UNION ALL SELECT 'disco_filings', 'disco_name', disco_name, filing_id FROM disco_filings
    UNION ALL SELECT 'consumption', 'report_id', report_id::VARCHAR, report_id FROM consumption
    UNION ALL SELECT 'outages', 'report_id', report_id::VARCHAR, report_id FROM outages
    UNION ALL SELECT 'renewable', 'report_id', report_id::VARCHAR, report_id FROM renewable
) keyed (table_name, column_name, key_value, row_id)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
