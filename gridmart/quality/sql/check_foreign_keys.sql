WITH named (table_name, report_id, column_name, key_value) AS (
    SELECT 'consumption', report_id, 'record_date', record_date::VARCHAR FROM consumption
    UNION SELECT 'consumption', report_id, 'disco', disco FROM consumption
    UNION SELECT 'consumption', report_id, 'customer_class', customer_class FROM consumption
    UNION SELECT 'consumption', report_id, 'feeder_id', feeder_id::VARCHAR FROM consumption
    UNION SELECT 'outages', report_id, 'start_datetime', start_datetime::DATE::VARCHAR FROM outages
    UNION SELECT 'outages', report_id, 'disco', disco FROM outages
    UNION SELECT 'outages', report_id, 'feeder_id', feeder_id::VARCHAR FROM outages
    UNION SELECT 'renewable', report_id, 'record_date', record_date::VARCHAR FROM renewable
    UNION SELECT 'renewable', report_id, 'renewable_type', renewable_type FROM renewable
    UNION SELECT 'renewable', report_id, 'site_id', site_id::VARCHAR FROM renewable
),
known (column_name, key_value) AS (
    SELECT unnest(['record_date', 'start_datetime']), day::DATE::VARCHAR
    FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
    UNION SELECT 'disco', disco_name FROM discos
    UNION SELECT 'customer_class',
        unnest(['Residential_LV', 'Commercial_LV', 'Industrial_HV', 'Special_Load_HV'])
    UNION SELECT 'renewable_type', unnest(['Solar_PV', 'Small_Hydro', 'Wind', 'Biomass'])
    UNION SELECT 'feeder_id', feeder_id::VARCHAR FROM feeders
    UNION SELECT 'site_id', site_id::VARCHAR FROM renewable_sites
)
SELECT * FROM named ANTI JOIN known USING (column_name, key_value) WHERE key_value IS NOT NULL
