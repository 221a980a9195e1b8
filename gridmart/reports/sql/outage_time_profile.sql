WITH slots AS (
    SELECT
        unnest(['Technical', 'Environmental', 'Non-Technical', 'System', 'Other']) AS cause_grouped,
        dayname(moment) AS day_of_week,
        hour(moment)::INT AS hour_of_day
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) week (moment)
)
SELECT
    slots.*,
    count(outage_id) AS outage_count,
    count(*) FILTER (NOT resolved) AS unresolved_count,
    avg(duration_hours) AS avg_duration_hours,
    avg(response_time_hrs) AS avg_response_time_hrs
FROM slots
LEFT JOIN $outage_facts facts
    ON facts.cause_grouped = slots.cause_grouped
    AND dayname(start_datetime) = day_of_week AND hour(start_datetime) = hour_of_day
GROUP BY ALL
