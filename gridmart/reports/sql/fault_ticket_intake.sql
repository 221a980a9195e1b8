SELECT DISTINCT
    ticket_ref,
    upper(left(ticket_ref, 12)) AS outage_id,
    disco,
    opened_at AS start_datetime,
    opened_at + to_seconds(round(hours * 3600)) AS end_datetime,
    hours AS duration_hours,
    CASE WHEN hours > 24 THEN 'Critical' WHEN hours > 8 THEN 'High'
        WHEN hours <= 8 THEN 'Medium' END
        AS severity,
    printf('Feeder %02d / %s', feeder_no, street) AS fault_location
FROM (
    SELECT *, CASE WHEN estimated_hours >= 0 AND NOT isnan(estimated_hours)
        THEN round_even(least(estimated_hours, 72) * 10, 0) / 10 END AS hours
    FROM fault_tickets
)
