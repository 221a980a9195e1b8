WITH marked AS (
    SELECT *, coalesce(start_datetime > max(end_datetime) OVER (
        PARTITION BY feeder_id ORDER BY start_datetime, outage_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), TRUE) AS opens_episode
    FROM $outage_facts
    WHERE feeder_id IS NOT NULL AND end_datetime > start_datetime
),
numbered AS (
    SELECT *,
        sum(opens_episode::INT) OVER (PARTITION BY feeder_id ORDER BY start_datetime) AS episode
    FROM marked
)
SELECT
    feeder_id,
    min(start_datetime) AS episode_start,
    max(end_datetime) AS episode_end,
    (epoch_us(episode_end) - epoch_us(episode_start)) / 3.6e9 AS episode_hours,
    count(*) AS outage_count,
    max(customers_affected) AS max_customers_affected
FROM numbered
GROUP BY feeder_id, episode
