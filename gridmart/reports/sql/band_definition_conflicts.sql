SELECT
    band_name AS assigned_band,
    dimension_band,
    coalesce(band_name = dimension_band, FALSE) AS bands_agree,
    count(*) AS fact_count,
    sum(revenue_ngn_millions) AS revenue_ngn_m
FROM (
    SELECT *, (SELECT min(band) FROM $band_promises
        WHERE min_hours <= hours_of_supply) AS dimension_band
    FROM $consumption_facts
)
GROUP BY ALL
