SELECT
    column_name,
    count(value) AS value_count,
    count(report_id) - count(value) AS missing_count,
    median(value) AS median_value
FROM unnest([
    'year', 'month', 'energy_injected_mwh', 'energy_billed_mwh', 'system_loss_mwh', 'loss_rate_pct',
    'tariff_rate_ngn_kwh', 'revenue_ngn_millions', 'customer_count', 'collection_efficiency_pct',
    'hours_of_supply'
]) numeric_columns (column_name)
LEFT JOIN $consumption_cells USING (column_name)
GROUP BY column_name
