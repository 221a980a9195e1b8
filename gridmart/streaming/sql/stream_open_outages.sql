SELECT outage_id, report_id, received_at, disco, start_datetime, severity, customers_affected,
    EXISTS (FROM outages WHERE outages.outage_id = status.outage_id AND outages.resolved)
        AS was_resolved
FROM $outage_status_upsert status
WHERE resolved IS NOT TRUE
