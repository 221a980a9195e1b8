-- One row per consumption row and numeric column, with the column's median and range rule.
WITH cells AS (
    SELECT report_id, column_name, value
    FROM $consumption_numbers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        year, month, energy_injected_mwh, energy_billed_mwh, system_loss_mwh, loss_rate_pct,
        tariff_rate_ngn_kwh, revenue_ngn_millions, customer_count, collection_efficiency_pct,
        hours_of_supply
    ))
),
medians AS (
    SELECT column_name, (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS median_value
    FROM cells
    GROUP BY column_name
)
SELECT * FROM cells JOIN medians USING (column_name)
    LEFT JOIN $consumption_ranges USING (column_name)
