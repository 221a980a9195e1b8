SELECT
    feeder_id, customer_class, report_month, report_id, received_at, disco,
    energy_injected_mwh, energy_billed_mwh, revenue_ngn_millions,
    first_value(report_id) OVER versions AS first_report_id,
    first_value(energy_billed_mwh) OVER versions AS first_billed_mwh,
    first_value(report_id) OVER versions <> report_id AS restated
FROM (SELECT *, date_trunc('month', record_date)::DATE AS report_month FROM $consumption_numbers)
WHERE feeder_id IS NOT NULL AND customer_class IS NOT NULL AND report_month IS NOT NULL
WINDOW versions AS (PARTITION BY feeder_id, customer_class, report_month
    ORDER BY received_at, report_id)
QUALIFY row_number() OVER versions = count(*)
    OVER (PARTITION BY feeder_id, customer_class, report_month)
