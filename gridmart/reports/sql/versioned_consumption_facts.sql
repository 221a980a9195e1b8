-- Consumption facts, marked as current unless they are copies or were restated.
SELECT *, 1 = CASE
    WHEN feeder_id IS NULL OR class_key IS NULL THEN row_number() OVER (PARTITION BY report_id)
    ELSE row_number() OVER (
        PARTITION BY feeder_id, class_key, report_month ORDER BY received_at DESC, report_id DESC
    )
END AS is_current
FROM (SELECT *, date_trunc('month', full_date)::DATE AS report_month FROM $consumption_facts)
