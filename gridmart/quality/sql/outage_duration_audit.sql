WITH flagged AS (
    SELECT DISTINCT
        report_id,
        outage_id,
        duration_hours,
        (epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 / 3600 AS elapsed_hours,
        severity,
        CASE
            WHEN duration_hours > 24 THEN 'Critical'
            WHEN duration_hours > 8 THEN 'High'
            WHEN duration_hours <= 8 THEN 'Medium'
        END AS expected_severity,
        coalesce(elapsed_hours < 0, FALSE) AS ends_before_start,
        coalesce(abs(elapsed_hours - duration_hours) > 0.1e0, FALSE) AS duration_mismatch,
        coalesce(severity <> expected_severity, FALSE) AS severity_mismatch
    FROM $clean_outages
)
SELECT * FROM flagged WHERE ends_before_start OR duration_mismatch OR severity_mismatch
