WITH months AS (
    SELECT feeder_id, date_trunc('month', full_date)::DATE AS report_month,
        sum(energy_injected_mwh) AS injected, sum(energy_injected_mwh - energy_billed_mwh) AS lost
    FROM $consumption_facts
    GROUP BY ALL
),
rolling AS (
    SELECT
        own.feeder_id,
        own.report_month,
        100 * own.lost::DOUBLE / nullif(own.injected, 0) AS month_loss_pct,
        100 * sum(past.lost)::DOUBLE / nullif(sum(past.injected), 0) AS rolling_loss_pct,
        count(*)::INT AS months_covered
    FROM months own
    JOIN months past ON past.feeder_id = own.feeder_id
        AND datediff('month', past.report_month, own.report_month) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT own.*, past.rolling_loss_pct AS year_ago_loss_pct
FROM rolling own
LEFT JOIN rolling past
    ON past.feeder_id = own.feeder_id AND past.report_month + INTERVAL 1 YEAR = own.report_month
