SELECT
    *,
    quarter(record_date)::INT AS quarter,
    round_even(generation_mwh / 3200000 * 100 * 10000, 0) / 10000 AS grid_share_pct,
    CASE renewable_type
        WHEN 'Solar_PV' THEN 45 WHEN 'Small_Hydro' THEN 55 WHEN 'Wind' THEN 65
            WHEN 'Biomass' THEN 80
    END AS lcoe_estimate_usd_mwh
FROM (
    SELECT * REPLACE (
        if(isnan(installed_capacity_mw), NULL, installed_capacity_mw) AS installed_capacity_mw,
        if(isnan(generation_mwh), NULL, generation_mwh) AS generation_mwh,
        if(isnan(capacity_factor_pct), NULL, capacity_factor_pct) AS capacity_factor_pct,
        if(isnan(co2_avoided_tonnes), NULL, co2_avoided_tonnes) AS co2_avoided_tonnes,
        if(isnan(investment_usd_millions), NULL, investment_usd_millions) AS investment_usd_millions
    )
    FROM renewable
)
