SELECT table_name, row_id, column_name, count(*) AS copies
FROM (
    SELECT 'consumption', report_id, column_name
    FROM $consumption_cells
    WHERE value IS NULL
        AND column_name IN ('energy_injected_mwh', 'energy_billed_mwh', 'system_loss_mwh')
    UNION ALL SELECT 'outages', report_id, 'outage_id' FROM outages WHERE outage_id IS NULL
    UNION ALL SELECT 'outages', report_id, 'start_datetime' FROM outages
        WHERE start_datetime IS NULL
    UNION ALL SELECT 'disco_filings', filing_id, 'disco_name' FROM disco_filings
        WHERE disco_name IS NULL
    UNION ALL SELECT 'disco_filings', filing_id, 'region' FROM disco_filings WHERE region IS NULL
) gaps (table_name, row_id, column_name)
GROUP BY ALL
