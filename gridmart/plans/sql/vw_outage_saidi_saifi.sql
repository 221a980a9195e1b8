SELECT
    year(start_datetime)::SMALLINT AS year,
    monthname(start_datetime) AS month_name,
    disco_name,
    region,
    count(*) AS total_outages,
    sum(saidi_minutes) AS total_saidi_minutes,
    count(*) AS total_saifi_events,
    avg(duration_hours) AS avg_duration_hours,
    sum(customers_affected)::BIGINT AS total_customers_affected,
    sum(mwh_lost) AS total_mwh_lost,
    avg(response_time_hrs) AS avg_response_time_hrs
FROM $outage_facts JOIN discos USING (disco_name)
GROUP BY ALL
