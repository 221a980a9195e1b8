SELECT
    disco AS disco_name,
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(DISTINCT outage_id) AS incident_count,
    count(DISTINCT outage_id) FILTER (severity = 'Critical') AS critical_count
FROM (
    SELECT *, start_datetime::DATE
        + to_hours(hour(start_datetime) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM outages SEMI JOIN discos ON disco = disco_name
    WHERE outage_id IS NOT NULL AND start_datetime IS NOT NULL
)
GROUP BY ALL
