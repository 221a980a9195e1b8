WITH outages_by_day AS (
    SELECT disco_name, start_datetime::DATE AS outage_date, year(start_datetime)::INT AS year,
        saidi_minutes, customers_affected
    FROM $outage_facts
    WHERE saidi_minutes > 0
)
SELECT
    disco_name,
    year,
    count(DISTINCT outage_date) FILTER (is_major_event) AS major_event_days,
    sum(saidi_minutes) FILTER (NOT is_major_event) / nullif(customers_served, 0) AS saidi,
    sum(customers_affected) FILTER (NOT is_major_event) / nullif(customers_served, 0) AS saifi,
    (sum(saidi_minutes) FILTER (NOT is_major_event))::DOUBLE
        / nullif(sum(customers_affected) FILTER (NOT is_major_event), 0) AS caidi,
    sum(if(is_major_event, saidi_minutes, 0)) / nullif(customers_served, 0) AS major_event_saidi
FROM outages_by_day
JOIN $major_event_days USING (disco_name, outage_date)
JOIN $reliability_indices USING (disco_name, year)
GROUP BY disco_name, year, customers_served
