WITH edges AS (
    SELECT disco_name, unnest([start_datetime, end_datetime]) AS instant, unnest([1, -1]) AS change,
        coalesce(customers_affected, 0)::BIGINT AS customers
    FROM $outage_facts
    WHERE end_datetime > start_datetime
),
starts AS (
    SELECT disco_name, instant, sum(change) OVER so_far AS active,
        sum(change * customers) OVER so_far AS without_supply
    FROM edges
    WINDOW so_far AS (PARTITION BY disco_name ORDER BY instant)
    QUALIFY change = 1
)
SELECT
    disco_name,
    date_trunc('month', instant)::DATE AS report_month,
    max(active)::BIGINT AS peak_outages,
    first(instant ORDER BY active DESC, instant) AS peak_at,
    max(without_supply)::BIGINT AS peak_customers
FROM starts
GROUP BY ALL
