SELECT
    report_id,
    outage_id,
    if(hours < 0, 0, if(hours > 72, 72, hours)) AS duration_hours,
    if(wait < 0.5, 0.5, if(wait > 12, 12, wait)) AS response_time_hrs,
    if(lost < 0, 0, if(lost > 5000, 5000, lost)) AS mwh_lost,
    if(hours NOT BETWEEN 0 AND 72, 1, 0) + if(wait NOT BETWEEN 0.5 AND 12, 1, 0)
        + if(lost NOT BETWEEN 0 AND 5000, 1, 0) AS cells_clipped
FROM (
    SELECT report_id, outage_id, duration_hours AS hours, response_time_hrs AS wait, mwh_lost
        AS lost
    FROM $clean_outages
)
