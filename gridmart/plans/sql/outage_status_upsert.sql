SELECT
    outage_id, report_id, received_at,
    min(received_at) OVER (PARTITION BY outage_id) AS first_received_at,
    feeder_id, disco, start_datetime, end_datetime,
    if(isnan(duration_hours), NULL, duration_hours) AS duration_hours,
    cause_category, severity, customers_affected, resolved
FROM outages
WHERE outage_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY outage_id ORDER BY received_at DESC, report_id DESC) = 1
