WITH short_months AS (
    SELECT feeder_id, contracted_band, date_trunc('month', full_date)::DATE AS report_month,
        avg(hours_of_supply) AS hours
    FROM $consumption_facts
    JOIN feeders USING (feeder_id)
    JOIN $band_promises ON band = contracted_band
    GROUP BY ALL
    HAVING sum(hours_of_supply - min_hours) < 0
),
runs AS (
    SELECT *, year(report_month) * 12 + month(report_month)
        - row_number() OVER (PARTITION BY feeder_id ORDER BY report_month) AS run
    FROM short_months
)
SELECT feeder_id, min(report_month) AS first_month, max(report_month) AS last_month,
    contracted_band, count(*)::INT AS month_count, min(hours) AS lowest_hours
FROM runs
GROUP BY feeder_id, contracted_band, run
HAVING count(*) >= 3
