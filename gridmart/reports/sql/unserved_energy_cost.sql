WITH tariffs AS (
    SELECT feeder_id, full_date AS tariff_date, avg(tariff_rate_ngn_kwh) AS tariff_rate_ngn_kwh
    FROM $consumption_facts facts
    WHERE facts.tariff_rate_ngn_kwh IS NOT NULL AND feeder_id IS NOT NULL
    GROUP BY ALL
)
SELECT outage_id, facts.feeder_id, mwh_lost, tariff_date, tariff_rate_ngn_kwh,
    mwh_lost * tariff_rate_ngn_kwh / 1000 AS lost_revenue_ngn_m
FROM $outage_facts facts
ASOF LEFT JOIN tariffs ON facts.feeder_id = tariffs.feeder_id
    AND start_datetime::DATE >= tariff_date
