WITH faults AS (
    SELECT disco_name, feeder_id, fault_location, cause_category, start_datetime::DATE AS day
    FROM $outage_facts
    WHERE cause_grouped = 'Technical' AND feeder_id IS NOT NULL AND fault_location <> ''
),
judged AS (
    SELECT *, EXISTS (
        FROM faults earlier
        WHERE earlier.disco_name = own.disco_name AND earlier.feeder_id = own.feeder_id
            AND earlier.fault_location = own.fault_location
            AND earlier.cause_category = own.cause_category AND own.day - earlier.day BETWEEN 1
                AND 30
    ) AS is_repeat
    FROM faults own
)
SELECT disco_name, year(day)::INT AS year, cause_category, count(*) AS fault_count,
    count(*) FILTER (is_repeat) AS repeat_count, 100 * avg(is_repeat::INT) AS repeat_pct
FROM judged
GROUP BY ALL
