-- The reports of all three datasets with their sender and any reason to reject them.
SELECT 'consumption' AS dataset, report_id, received_at, disco AS sender,
    NULL::VARCHAR AS outage_id, reason
FROM $judged_consumption
UNION ALL
SELECT 'outages', report_id, received_at, disco, outage_id, reason FROM $judged_outages
UNION ALL
SELECT 'renewable', report_id, received_at, renewable_type, NULL, reason FROM $judged_renewable
