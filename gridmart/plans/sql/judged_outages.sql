-- Outage reports, cleaned, keyed and typed, each with any reason to reject it.
WITH typed AS (
    SELECT
        received_at, disco, outage_id, report_id, feeder_id,
        (start_datetime::DATE - DATE '2018-12-31')::INT AS date_key,
        disco_key, start_datetime, end_datetime,
        TRY_CAST(duration_hours::VARCHAR AS DECIMAL(8, 2)) AS duration_hours,
        TRY_CAST(response_time_hrs::VARCHAR AS DECIMAL(6, 2)) AS response_time_hrs,
        TRY_CAST(round(customers_affected) AS INT) AS customers_affected,
        TRY_CAST(mwh_lost::VARCHAR AS DECIMAL(10, 2)) AS mwh_lost,
        TRY_CAST(saidi_minutes::VARCHAR AS DECIMAL(12, 0)) AS saidi_minutes,
        list_count([
            duration_hours, response_time_hrs, customers_affected, mwh_lost, saidi_minutes
        ]) AS numbers_reported,
        saifi_events, cause_category, cause_grouped, severity, affected_state, fault_location,
        resolved
    FROM $clean_outages LEFT JOIN $dim_disco ON disco = disco_name
),
screened AS (
    SELECT * EXCLUDE numbers_reported, CASE
        WHEN disco_key IS NULL THEN 'unknown_disco'
        WHEN outage_id IS NULL THEN 'missing_value'
        WHEN length(outage_id) > 20 OR length(cause_category) > 50 OR length(severity) > 10
            OR length(affected_state) > 40 OR length(fault_location) > 120 THEN 'too_long'
        WHEN numbers_reported > list_count([
            duration_hours, response_time_hrs, customers_affected, mwh_lost, saidi_minutes
        ]) THEN 'overflow'
    END AS fault
    FROM typed
)
SELECT *, CASE
    WHEN date_key IS NULL OR date_key NOT BETWEEN 1 AND 2192 THEN 'no_date'
    WHEN fault IS NOT NULL THEN fault
    WHEN row_number() OVER rivals > 1 THEN 'repeated_id'
END AS reason
FROM screened
WINDOW rivals AS (
    PARTITION BY outage_id, fault, date_key BETWEEN 1 AND 2192 ORDER BY received_at, report_id
)
