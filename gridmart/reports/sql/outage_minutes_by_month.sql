WITH pieces AS (
    SELECT *, (epoch_us(least(end_datetime, report_month + INTERVAL 1 MONTH))
        - epoch_us(greatest(start_datetime, report_month))) / 6e7 AS minutes
    FROM $outage_facts
    JOIN $calendar_months
        ON start_datetime < report_month + INTERVAL 1 MONTH AND end_datetime > report_month
    WHERE end_datetime > start_datetime
)
SELECT
    disco_name,
    report_month,
    count(*) AS outage_count,
    count(*) FILTER (start_datetime < report_month) AS carried_in_count,
    sum(minutes) AS outage_minutes,
    sum(minutes * coalesce(customers_affected, 0)) AS customer_minutes
FROM pieces
GROUP BY ALL
