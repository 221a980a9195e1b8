WITH facts AS (
    SELECT *, sum(hours_of_supply - min_hours)
        OVER (PARTITION BY feeder_id, date_trunc('month', full_date)) < 0 AS is_short
    FROM $current_claims
    JOIN feeders USING (feeder_id)
    JOIN $band_promises ON band = contracted_band
),
years AS (
    SELECT
        feeder_id,
        year(full_date)::INT AS year,
        contracted_band,
        count(DISTINCT month(full_date)) AS months_reported,
        count(DISTINCT month(full_date)) FILTER (is_short) AS short_months,
        sum(hours_of_supply)::DOUBLE / count(hours_of_supply) AS mean_hours,
        coalesce(sum(revenue_ngn_millions) FILTER (is_short), 0) AS revenue_while_short_ngn_m
    FROM facts
    WHERE is_short IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, CASE
    WHEN earned_band = contracted_band THEN 'keep'
    WHEN earned_band < contracted_band THEN 'upgrade'
    ELSE 'downgrade'
END AS verdict
FROM (SELECT *, (SELECT min(band) FROM $band_promises
    WHERE min_hours <= mean_hours) AS earned_band FROM years)
