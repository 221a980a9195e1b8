WITH days AS (
    SELECT disco_name, start_datetime::DATE AS outage_date, count(*) AS outage_count,
        sum(saidi_minutes) AS customer_minutes
    FROM $outage_facts
    WHERE saidi_minutes > 0
    GROUP BY ALL
),
thresholds AS (
    SELECT disco_name,
        exp(avg(ln(customer_minutes)) + 2.5 * stddev_samp(ln(customer_minutes)))
            AS threshold_minutes
    FROM days
    GROUP BY disco_name
    HAVING count(DISTINCT customer_minutes) > 1
)
SELECT days.*, threshold_minutes, coalesce(customer_minutes > threshold_minutes, FALSE)
    AS is_major_event
FROM days LEFT JOIN thresholds USING (disco_name)
