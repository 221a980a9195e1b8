-- The rows of a table `batched`, cleaned, keyed and typed, each with any reason to reject it.
WITH typed AS (
    SELECT
        batch, received_at, record_date, disco, tariff_band, report_id, feeder_id,
        (record_date - DATE '2018-12-31')::INT AS date_key,
        disco_key,
        list_position(['Residential_LV', 'Commercial_LV', 'Industrial_HV', 'Special_Load_HV'],
            customer_class) AS class_key,
        list_position(['Band A', 'Band B', 'Band C', 'Band D', 'Band E'], tariff_band) AS band_key,
        TRY_CAST(energy_injected_mwh::VARCHAR AS DECIMAL(12, 2)) AS energy_injected_mwh,
        TRY_CAST(energy_billed_mwh::VARCHAR AS DECIMAL(12, 2)) AS energy_billed_mwh,
        TRY_CAST(system_loss_mwh::VARCHAR AS DECIMAL(12, 2)) AS system_loss_mwh,
        TRY_CAST(loss_rate_pct::VARCHAR AS DECIMAL(6, 2)) AS loss_rate_pct,
        TRY_CAST(atc_c_loss_pct::VARCHAR AS DECIMAL(6, 2)) AS atc_c_loss_pct,
        TRY_CAST(hours_of_supply::VARCHAR AS DECIMAL(4, 1)) AS hours_of_supply,
        TRY_CAST(collection_efficiency_pct::VARCHAR AS DECIMAL(6, 2)) AS collection_efficiency_pct,
        TRY_CAST(tariff_rate_ngn_kwh::VARCHAR AS DECIMAL(8, 2)) AS tariff_rate_ngn_kwh,
        TRY_CAST(revenue_ngn_millions::VARCHAR AS DECIMAL(12, 2)) AS revenue_ngn_millions,
        TRY_CAST(revenue_collected_ngn_m::VARCHAR AS DECIMAL(12, 2)) AS revenue_collected_ngn_m,
        TRY_CAST(round(customer_count) AS INT) AS customer_count,
        TRY_CAST(energy_per_customer_kwh::VARCHAR AS DECIMAL(10, 2)) AS energy_per_customer_kwh,
        list_count([
            energy_injected_mwh, energy_billed_mwh, system_loss_mwh, loss_rate_pct,
            atc_c_loss_pct, hours_of_supply, collection_efficiency_pct, tariff_rate_ngn_kwh,
            revenue_ngn_millions, revenue_collected_ngn_m, customer_count,
            energy_per_customer_kwh
        ]) AS numbers_reported,
        clean.energy_injected_mwh + clean.energy_billed_mwh + clean.system_loss_mwh IS NULL
            AS is_incomplete,
        state,
        clean.region
    FROM $clean_consumption_batches clean LEFT JOIN $dim_disco ON disco = disco_name
)
SELECT
    * EXCLUDE (numbers_reported, is_incomplete),
    CASE
        WHEN disco_key IS NULL THEN 'unknown_disco'
        WHEN is_incomplete THEN 'missing_value'
        WHEN length(state) > 40 OR length(region) > 30 THEN 'too_long'
        WHEN numbers_reported > list_count([
            energy_injected_mwh, energy_billed_mwh, system_loss_mwh, loss_rate_pct,
            atc_c_loss_pct, hours_of_supply, collection_efficiency_pct, tariff_rate_ngn_kwh,
            revenue_ngn_millions, revenue_collected_ngn_m, customer_count,
            energy_per_customer_kwh
        ]) THEN 'overflow'
    END AS fault,
    CASE WHEN date_key BETWEEN 1 AND 2192 THEN fault ELSE 'no_date' END AS reason
FROM typed
