SELECT
    full_date,
    year(full_date)::SMALLINT AS year,
    monthname(full_date) AS month_name,
    'Q' || quarter(full_date) || ' ' || year(full_date) AS quarter_label,
    disco_name,
    region,
    sum(energy_injected_mwh) AS total_energy_injected_mwh,
    sum(energy_billed_mwh) AS total_energy_billed_mwh,
    avg(loss_rate_pct) AS avg_loss_rate_pct,
    sum(revenue_ngn_millions) AS gross_revenue_ngn_m,
    sum(revenue_collected_ngn_m) AS collected_revenue_ngn_m,
    avg(collection_efficiency_pct) AS avg_collection_efficiency,
    sum(customer_count)::BIGINT AS total_customers,
    avg(hours_of_supply) AS avg_hours_of_supply
FROM $consumption_facts
GROUP BY ALL
