SELECT
    disco_name,
    year,
    (row_number() OVER (PARTITION BY disco_name, year
        ORDER BY customer_minutes DESC, feeder_id))::INT
        AS feeder_rank,
    feeder_id,
    outage_count,
    customer_minutes,
    100 * customer_minutes::DOUBLE / sum(customer_minutes) OVER (PARTITION BY disco_name, year)
        AS share_pct
FROM (
    SELECT disco_name, year(start_datetime)::INT AS year, feeder_id, count(*) AS outage_count,
        sum(saidi_minutes) AS customer_minutes
    FROM $outage_facts
    WHERE feeder_id IS NOT NULL AND saidi_minutes > 0
    GROUP BY ALL
)
QUALIFY feeder_rank <= 10
