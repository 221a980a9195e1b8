-- Inclusive bounds of a plausible monthly consumption figure.
SELECT column_name, low::DOUBLE AS min_value, high::DOUBLE AS max_value
FROM (VALUES
    ('energy_injected_mwh', 0, 200000),
    ('energy_billed_mwh', 0, 150000),
    ('loss_rate_pct', 0, 80),
    ('tariff_rate_ngn_kwh', 1, 200),
    ('hours_of_supply', 0, 24),
    ('collection_efficiency_pct', 0, 100)
) rules (column_name, low, high)
