WITH texts (table_name, row_id, column_name, value, max_length) AS (
    SELECT 'consumption', report_id, 'state', state, 40 FROM consumption
    UNION ALL SELECT 'renewable', report_id, 'state', state, 40 FROM renewable
    UNION ALL SELECT 'outages', report_id, 'outage_id', outage_id, 20 FROM outages
    UNION ALL SELECT 'outages', report_id, 'cause_category', cause_category, 50 FROM outages
    UNION ALL SELECT 'outages', report_id, 'severity', severity, 10 FROM outages
    UNION ALL SELECT 'outages', report_id, 'affected_state', affected_state, 40 FROM outages
    UNION ALL SELECT 'outages', report_id, 'fault_location', fault_location, 120 FROM outages
    UNION ALL SELECT 'disco_filings', filing_id, 'disco_name', disco_name, 60 FROM disco_filings
    UNION ALL SELECT 'disco_filings', filing_id, 'region', region, 30 FROM disco_filings
    UNION ALL SELECT 'disco_filings', filing_id, 'headquarters', headquarters, 60 FROM disco_filings
)
SELECT table_name, row_id, column_name, 'too_long' AS violation, value AS bad_value,
    length(value)::INT AS value_length
FROM texts
WHERE length(value) > max_length
UNION
SELECT 'consumption', report_id, 'voltage_level', 'not_allowed', voltage_level,
    length(voltage_level)::INT
FROM consumption
WHERE voltage_level NOT IN ('LV', 'HV')
