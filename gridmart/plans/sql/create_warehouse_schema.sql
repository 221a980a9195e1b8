SELECT *
FROM (VALUES
    ('dim_date', 'dimension', 'date_key', 0),
    ('dim_disco', 'dimension', 'disco_key', (SELECT count(*) FROM discos)),
    ('dim_customer_class', 'dimension', 'class_key', 4),
    ('dim_tariff_band', 'dimension', 'band_key', 5),
    ('dim_renewable_type', 'dimension', 'type_key', 4),
    ('fact_consumption', 'fact', 'consumption_key', 0),
    ('fact_outages', 'fact', 'outage_key', 0),
    ('fact_renewable', 'fact', 'renewable_key', 0),
    ('vw_disco_performance_monthly', 'view', NULL, 0),
    ('vw_outage_saidi_saifi', 'view', NULL, 0),
    ('vw_renewable_summary', 'view', NULL, 0)
) objects (object_name, kind, key_column, row_count)
