WITH delivered AS (
    SELECT
        dataset,
        sender,
        received_at::DATE AS received_on,
        reason IN ('missing_value', 'too_long', 'overflow')
            OR count(outage_id)
                OVER (PARTITION BY dataset, sender, received_at::DATE, outage_id) > 1
            AS is_bad
    FROM $judged_reports
    WHERE reason IS NULL OR reason NOT IN ('no_date', 'unknown_disco', 'unknown_type')
)
SELECT
    dataset,
    sender,
    received_on,
    count(*) AS row_count,
    count(*) FILTER (is_bad) AS bad_rows,
    count(*) FILTER (is_bad) = 0 AS accepted
FROM delivered
GROUP BY ALL
