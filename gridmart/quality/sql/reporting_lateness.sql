WITH reports (dataset, disco_name, report_id, due_from, received_on) AS (
    SELECT 'consumption', disco, report_id, last_day(record_date), received_at::DATE
        FROM consumption
    UNION
    SELECT 'outages', disco, report_id, start_datetime::DATE, received_at::DATE FROM outages
)
SELECT
    dataset,
    disco_name,
    year(due_from)::INT AS year,
    count(*) AS report_count,
    count(*) FILTER (received_on - due_from > 30) AS late_count,
    avg(received_on - due_from) AS mean_delay_days,
    max(received_on - due_from)::INT AS max_delay_days
FROM reports SEMI JOIN discos USING (disco_name)
WHERE due_from IS NOT NULL
GROUP BY ALL
