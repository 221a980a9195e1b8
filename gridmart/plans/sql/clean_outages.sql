SELECT
    *,
    year(start_datetime)::INT AS year,
    month(start_datetime)::INT AS month,
    hour(start_datetime)::INT AS hour_of_day,
    dayname(start_datetime) AS day_of_week,
    round_even((epoch_us(end_datetime) - epoch_us(start_datetime)) / 1e6 / 3600 * 100, 0) / 100
        AS duration_hours_calc,
    round_even(duration_hours * 60 * customers_affected, 0) AS saidi_minutes,
    1 AS saifi_events,
    CASE
        WHEN cause_category IN ('Conductor Failure', 'Transformer Fault', 'Cable Fault',
            'Equipment Overload', 'Substation Tripping', 'Metering Fault') THEN 'Technical'
        WHEN cause_category IN ('Tree Contact', 'Storm Damage') THEN 'Environmental'
        WHEN cause_category IN ('Vandalism', 'Billing Disconnect') THEN 'Non-Technical'
        WHEN cause_category = 'Load Shedding (GENCO)' THEN 'System'
        ELSE 'Other'
    END AS cause_grouped
FROM (
    SELECT * REPLACE (
        if(isnan(duration_hours), NULL, duration_hours) AS duration_hours,
        if(isnan(mwh_lost), NULL, mwh_lost) AS mwh_lost,
        if(isnan(response_time_hrs), NULL, response_time_hrs) AS response_time_hrs
    )
    FROM outages
)
