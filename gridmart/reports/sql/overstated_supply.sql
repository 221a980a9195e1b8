WITH dark AS (
    SELECT feeder_id, report_month,
        sum(epoch_us(least(episode_end, report_month + INTERVAL 1 MONTH))
            - epoch_us(greatest(episode_start, report_month))) / 3.6e9 AS outage_hours
    FROM $feeder_outage_episodes
    JOIN $calendar_months ON episode_start < report_month + INTERVAL 1 MONTH
        AND episode_end > report_month
    GROUP BY ALL
),
claimed AS (
    SELECT feeder_id, date_trunc('month', full_date)::DATE AS report_month,
        avg(hours_of_supply) AS claimed_daily_hours
    FROM $current_claims
    GROUP BY ALL
)
SELECT *, 24 - outage_hours / day(last_day(report_month)) AS possible_daily_hours
FROM dark JOIN claimed USING (feeder_id, report_month)
WHERE claimed_daily_hours - possible_daily_hours > 0.05
