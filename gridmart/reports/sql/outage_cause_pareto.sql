SELECT
    disco_name,
    (row_number() OVER ranking)::INT AS cause_rank,
    cause_category,
    cause_grouped,
    outage_count,
    customer_minutes,
    100 * customer_minutes::DOUBLE / sum(customer_minutes) OVER whole AS share_pct,
    100 * (sum(customer_minutes) OVER ranking)::DOUBLE / sum(customer_minutes) OVER whole
        AS cumulative_pct
FROM (
    SELECT disco_name, cause_category, cause_grouped, count(*) AS outage_count,
        sum(saidi_minutes) AS customer_minutes
    FROM $outage_facts
    WHERE saidi_minutes > 0
    GROUP BY ALL
)
WINDOW
    whole AS (PARTITION BY disco_name),
    ranking AS (PARTITION BY disco_name ORDER BY customer_minutes DESC, cause_category NULLS LAST)
