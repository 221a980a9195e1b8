SELECT disco, fault_location, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM outages
WHERE disco IS NOT NULL AND fault_location <> ''
GROUP BY disco, fault_location
QUALIFY 1000 * approx_rows >= total_rows
