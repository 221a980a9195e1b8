WITH RECURSIVE facts AS (SELECT outage_id, feeder_id, start_datetime FROM $outage_facts),
triggered AS (
    SELECT own.outage_id,
        first(above.outage_id ORDER BY above.start_datetime DESC, above.outage_id)
            AS trigger_outage_id
    FROM facts own
    LEFT JOIN feeders ON feeders.feeder_id = own.feeder_id AND upstream_feeder_id <> own.feeder_id
    LEFT JOIN facts above ON above.feeder_id = upstream_feeder_id
        AND above.start_datetime < own.start_datetime
        AND above.start_datetime >= own.start_datetime - INTERVAL 15 MINUTE
    GROUP BY own.outage_id
),
traced AS (
    SELECT *, outage_id AS root_outage_id, 0 AS depth FROM triggered WHERE trigger_outage_id IS NULL
    UNION ALL
    SELECT triggered.*, root_outage_id, depth + 1
    FROM traced JOIN triggered ON triggered.trigger_outage_id = traced.outage_id
)
SELECT *, count(*) OVER (PARTITION BY root_outage_id) AS cascade_size FROM traced
