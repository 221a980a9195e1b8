-- Consumption reports with their quarter, every number as a double, and NaN as null.
SELECT
    * REPLACE (
        year::DOUBLE AS year,
        month::DOUBLE AS month,
        if(isnan(energy_injected_mwh), NULL, energy_injected_mwh) AS energy_injected_mwh,
        if(isnan(energy_billed_mwh), NULL, energy_billed_mwh) AS energy_billed_mwh,
        if(isnan(system_loss_mwh), NULL, system_loss_mwh) AS system_loss_mwh,
        if(isnan(loss_rate_pct), NULL, loss_rate_pct) AS loss_rate_pct,
        if(isnan(tariff_rate_ngn_kwh), NULL, tariff_rate_ngn_kwh) AS tariff_rate_ngn_kwh,
        if(isnan(revenue_ngn_millions), NULL, revenue_ngn_millions) AS revenue_ngn_millions,
        customer_count::DOUBLE AS customer_count,
        if(isnan(collection_efficiency_pct), NULL, collection_efficiency_pct)
            AS collection_efficiency_pct,
        if(isnan(hours_of_supply), NULL, hours_of_supply) AS hours_of_supply
    ),
    quarter(record_date)::DOUBLE AS quarter,
    'Q' || quarter(record_date) || ' ' || consumption.year AS quarter_label
FROM consumption
