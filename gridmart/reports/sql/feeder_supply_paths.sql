WITH RECURSIVE links AS (
    SELECT own.feeder_id, above.feeder_id AS parent, coalesce(own.customers_connected, 0)
        AS customers
    FROM feeders own LEFT JOIN feeders above ON own.upstream_feeder_id = above.feeder_id
),
on_path (feeder_id, customers, visited) AS (
    SELECT feeder_id, customers, feeder_id FROM links
    UNION
    SELECT on_path.feeder_id, on_path.customers, parent
    FROM on_path JOIN links ON visited = links.feeder_id
    WHERE parent IS NOT NULL
),
supplied (feeder_id, source_feeder_id, hops) AS (
    SELECT feeder_id, feeder_id, 0 FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.feeder_id, source_feeder_id, hops + 1
    FROM supplied JOIN links ON parent = supplied.feeder_id
)
SELECT visited AS feeder_id, source_feeder_id, hops, hops IS NULL AS in_loop,
    count(*) AS dependent_feeders, sum(customers)::BIGINT AS dependent_customers
FROM on_path LEFT JOIN supplied ON visited = supplied.feeder_id
GROUP BY ALL
